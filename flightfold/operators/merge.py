"""The newest-observation-wins merge of flight rows into a history.

Rows carry the provenance columns of ``schemas.PROVENANCE``. The winner of a key is the row
that is greatest in one total order:

1. a row with a stamp beats a row without one;
2. a later stamp beats an earlier one;
3. on equal stamps an observed row beats an imported legacy row;
4. then a larger poll_id, then a larger file name (observed rows);
5. then an earlier listing in its reply (smaller src_pos);
6. then an earlier legacy row (smaller position in the export).

Because the order is total and does not depend on which rows are merged together, merging
is associative and commutative: merging all polls at once, in several runs, or one
micro-batch at a time gives the same history.

The merge is a grouped ``max_by``: Spark computes a partial winner per key on each map
partition before the shuffle, so a key held by a large share of all rows is reduced where it
lies and never gathered into one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from flightfold import schemas

PROVENANCE_NAMES = [f.name for f in schemas.PROVENANCE.fields]
_NO_STAMP = "0001-01-01 00:00:00"


def with_provenance(df: DataFrame, **values: Column) -> DataFrame:
    """Add the provenance columns, filling those not given (and not present) with nulls."""
    cols = {}
    for f in schemas.PROVENANCE.fields:
        if f.name in values:
            cols[f.name] = values[f.name].cast(f.dataType)
        elif f.name not in df.columns:
            cols[f.name] = F.lit(None).cast(f.dataType)
    return df.withColumns(cols)


def winner_order(stamp: str = "stamp") -> Column:
    """The merge's total order as one struct; the greatest struct wins."""
    return F.struct(
        F.col(stamp).isNotNull().alias("has_stamp"),
        F.coalesce(F.col(stamp), F.lit(_NO_STAMP).cast("timestamp_ntz")).alias("at"),
        F.coalesce(F.col("origin"), F.lit(0)).alias("origin"),
        F.coalesce(F.col("poll_id"), F.lit(-(2**63)).cast("bigint")).alias("poll_id"),
        F.coalesce(F.col("file_name"), F.lit("")).alias("file_name"),
        (-F.coalesce(F.col("src_pos"), F.lit(0))).alias("src_pos"),
        (-F.coalesce(F.col("hist_pos"), F.lit(0).cast("bigint"))).alias("hist_pos"),
    )


def merge_latest(rows: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per ``key`` (nulls equal): the whole winning row, as ``columns`` plus provenance.

    A newer row replaces the older one whole, so a newer null erases an older value.
    """
    value_cols = list(dict.fromkeys([*columns, *PROVENANCE_NAMES]))
    winner = F.max_by(F.struct(*[F.col(c) for c in value_cols]), winner_order())
    return (
        rows.groupBy(*[F.col(k) for k in key])
        .agg(winner.alias("w"))
        .select(*[F.col(f"w.{c}").alias(c) for c in value_cols])
    )


def union_with_history(new_rows: DataFrame, history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stack new rows on history rows by column name, keeping duplicates.

    A column missing on one side is null there. Provenance columns are carried along.
    """
    keep = list(dict.fromkeys([*columns, *PROVENANCE_NAMES]))
    a = with_provenance(new_rows).select(*[c for c in keep if c in with_provenance(new_rows).columns])
    b = with_provenance(history).select(*[c for c in keep if c in with_provenance(history).columns])
    return a.unionByName(b, allowMissingColumns=True).select(*keep)
