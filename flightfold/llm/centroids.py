"""Centroid clustering of embeddings with exact integer results.

Vectors are scaled to integers and packed into blocks. Each vector carries bounds: how far its
centroid is at most, how near any other is at least, and which centroid was second-nearest. While
the bounds leave no doubt, a round costs it nothing. Otherwise the search starts from the closer of
the two remembered centroids and looks at the others in order of their distance from that one. It
ends at a ball that no nearer or second-nearest centroid can lie outside of, and each find shrinks
the ball. Distances that decide are compared in integers, and bounds are rounded to the safe side,
so the result is that of comparing everything with everything.

A round passes over the blocks once, on every executor, and brings one sum per centroid and
component to the driver, which is all that the next centroids need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from flightfold.session import new_work_dir
from flightfold.sources.tables import table_path

_LARGEST = 1 << 27  # components below this leave squared distances exact in 64 bits, up to 64 components
_SLACK = 1e-9
_BLOCK = "ids binary, vectors binary, nearest binary, second binary, above binary, below binary, sums array<bigint>"
_KINDS = {"ids": "i8", "vectors": "i4", "nearest": "i4", "second": "i4", "above": "f8", "below": "f8"}


class Centroids:
    """Centroids of one round, with each one's neighbours in ascending order of distance."""

    def __init__(self, places: np.ndarray, earlier: np.ndarray | None = None):
        self.places = places.astype(np.int64)
        apart = np.sqrt(((self.places[:, None] - self.places) ** 2).sum(-1))
        np.fill_diagonal(apart, -1)
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)
        moved = np.zeros(len(places)) if earlier is None else np.sqrt(((self.places - earlier) ** 2).sum(-1))
        self.moved = moved * (1 + _SLACK)
        most = np.argmax(moved)
        rest = np.delete(self.moved, most)
        self.others_moved = np.full(len(places), self.moved[most])
        self.others_moved[most] = rest.max() if len(rest) else 0

    def squared(self, vectors: np.ndarray, which: np.ndarray) -> np.ndarray:
        gap = vectors - self.places[which]
        return np.einsum("ij,ij->i", gap, gap)

    def assign(self, vectors: np.ndarray, nearest: np.ndarray, second: np.ndarray, above: np.ndarray, below: np.ndarray) -> None:
        """Bring each vector's nearest centroid (ties: smaller number) and its bounds up to date, in place."""
        above += self.moved[nearest]
        below -= self.others_moved[nearest]
        if len(self.places) == 1:
            return
        clear = np.maximum(below, self.apart[nearest, 1] * (0.5 - _SLACK))
        doubt = np.flatnonzero(above * (1 + _SLACK) >= clear)
        above[doubt] = np.sqrt(self.squared(vectors[doubt], nearest[doubt]))
        doubt = doubt[above[doubt] * (1 + _SLACK) >= clear[doubt]]
        if not len(doubt):
            return
        rows = vectors[doubt]
        best, other = nearest[doubt], second[doubt]
        near, far = self.squared(rows, best), self.squared(rows, other)
        swap = (far < near) | ((far == near) & (other < best))
        best, other = np.where(swap, other, best), np.where(swap, best, other)
        near, far = np.where(swap, far, near), np.where(swap, near, far)
        middle, radius = best.copy(), np.sqrt(near)
        searching = np.arange(len(doubt))
        for step in range(1, len(self.places)):
            reach = (radius[searching] + np.sqrt(far[searching])) * (1 + _SLACK)
            searching = searching[self.apart[middle[searching], step] <= reach]
            if not len(searching):
                break
            found = self.order[middle[searching], step]
            gap = self.squared(rows[searching], found)
            b, o, n, f = best[searching], other[searching], near[searching], far[searching]
            first = (gap < n) | ((gap == n) & (found < b))
            runner_up = ~first & (found != b) & ((gap < f) | ((gap == f) & (found < o)))
            best[searching] = np.where(first, found, b)
            near[searching] = np.where(first, gap, n)
            other[searching] = np.where(first, b, np.where(runner_up, found, o))
            far[searching] = np.where(first, n, np.where(runner_up, gap, f))
        nearest[doubt], second[doubt] = best, other
        above[doubt], below[doubt] = np.sqrt(near), np.sqrt(far) * (1 - _SLACK)


def _columns(block: dict, width: int) -> dict[str, np.ndarray]:
    columns = {name: np.frombuffer(block[name], kind).copy() for name, kind in _KINDS.items()}
    columns["vectors"] = columns["vectors"].reshape(-1, width).astype(np.int64)
    return columns


def _pack(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """Blocks of scaled vectors whose bounds know nothing yet."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(1).flatten().to_numpy().astype(np.float64)
            count = batch.num_rows
            columns = {
                "ids": batch.column(0).to_numpy(), "vectors": np.floor(values * scale),
                "nearest": np.zeros(count), "second": np.ones(count), "above": np.full(count, np.inf), "below": np.zeros(count),
            }
            packed = [pa.array([c.astype(_KINDS[name]).tobytes()], pa.binary()) for name, c in columns.items()]
            yield pa.RecordBatch.from_arrays([*packed, pa.array([[]], pa.list_(pa.int64()))], [*columns, "sums"])

    return vectors.mapInArrow(pack, _BLOCK)


def _round(blocks: DataFrame, centroids: Centroids, width: int) -> DataFrame:
    """Blocks with every vector assigned; ``sums`` holds each centroid's count and component sums."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                columns = _columns(block, width)
                vectors = columns.pop("vectors")
                centroids.assign(vectors, *(columns[c] for c in ("nearest", "second", "above", "below")))
                sums = np.zeros((len(centroids.places), width + 1), np.int64)
                order = np.argsort(columns["nearest"], kind="stable")
                present, starts = np.unique(columns["nearest"][order], return_index=True)
                sums[present, 0] = np.diff([*starts, len(order)])
                sums[present, 1:] = np.add.reduceat(vectors[order], starts)
                changed = {name: values.tobytes() for name, values in columns.items()}
                yield pa.RecordBatch.from_pylist(
                    [{**block, **changed, "sums": sums.ravel()}], pa.schema([*((n, pa.binary()) for n in _KINDS), ("sums", pa.list_(pa.int64()))])
                )

    return blocks.mapInArrow(assign, _BLOCK)


def _totals(blocks: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The blocks' sums added up, as whole numbers of any size."""
    sums = blocks.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum(F.col("value").cast("decimal(20,0)")))
    totals = np.zeros(shape[0] * shape[1], object)
    for place, value in sums.collect():
        totals[place] = int(value)
    return totals.reshape(shape)


def _members(blocks: DataFrame, centroids: Centroids, width: int) -> DataFrame:
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                columns = _columns(block, width)
                distance = centroids.squared(columns["vectors"], columns["nearest"])
                yield pa.RecordBatch.from_arrays([*map(pa.array, (columns["ids"], columns["nearest"], distance))], ["vec_id", "cluster", "distance"])

    return blocks.mapInArrow(members, "vec_id bigint, cluster int, distance bigint")


def cluster_embeddings(
    embeddings: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: str = "2:"
) -> DataFrame:
    """Cluster the rows of ``embeddings`` (vec_id, embedding): vec_id, cluster, distance, cluster_inertia,
    inertia and centroid_sha256 (of the final centroid's components, joined by commas).

    Components become floor(scale * x). The vectors with the smallest hashes of ``seed`` and vec_id
    are the first centroids (fewer vectors than ``clusters``: fewer centroids). Each round assigns
    all vectors to the nearest centroid by squared distance, the smaller number of equal ones, and
    moves each centroid to the floor of its vectors' mean; one without vectors stays. A last
    assignment follows. Rows are left out whose vector is null, has not ``width`` components, or has
    one that is null, not finite, or of 2^27 or more after scaling, where squared distances would
    no longer fit 64 bits. Rows that repeat count each; a null vec_id comes back as the
    smallest number. Other columns are ignored. ``clusters`` times ``width`` numbers reach the driver.
    """
    spark = embeddings.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < _LARGEST))
    kept = embeddings.where((F.size("embedding") == width) & usable).select(
        F.coalesce(F.col("vec_id").cast("bigint"), F.lit(-(1 << 63))).alias("vec_id"), F.col("embedding").cast("array<double>")
    )
    key = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(key, "embedding").limit(clusters).collect()
    folder = new_work_dir(spark, "clusters")
    if not first:
        return spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    places = np.floor(np.array([r.embedding for r in first]) * scale).astype(np.int64)
    blocks, earlier = _pack(kept, width, scale), None
    for _ in range(rounds):
        centroids = Centroids(places, earlier)
        assigned = _round(blocks, centroids, width).persist(StorageLevel.DISK_ONLY)
        totals = _totals(assigned, (len(places), width + 1))
        blocks.unpersist()
        counts = np.maximum(totals[:, :1], 1)
        earlier, places = places, np.where(totals[:, :1] > 0, totals[:, 1:] // counts, places).astype(np.int64)
        blocks = assigned
    centroids = Centroids(places, earlier)
    _members(_round(blocks, centroids, width), centroids, width).write.parquet(folder)
    blocks.unpersist()
    members = spark.read.parquet(folder)
    names = [hashlib.sha256(",".join(map(str, place)).encode()).hexdigest() for place in places.tolist()]
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(r.cluster_inertia for r in inertia)
    about = spark.createDataFrame(
        [(r.cluster, r.cluster_inertia, total, names[r.cluster]) for r in inertia],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    return members.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of all embeddings."""
    return cluster_embeddings(spark.read.parquet(table_path(data_dir, "embeddings")))
