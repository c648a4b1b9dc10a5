"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects. The UTC session zone keeps casts between zoned and wall-clock
# timestamps exact; AQE re-plans joins and partition counts from real sizes at run time and
# splits skewed shuffle partitions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "flightfold",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the job settings.

    ``checkpoint_dir`` is used only when the cluster names none in ``spark.checkpoint.dir``.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**SESSION_SETTINGS, **(extra or {})}.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    apply_settings(spark)
    if checkpoint_dir and work_root(spark, required=False) is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for k, v in SESSION_SETTINGS.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v)


def work_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs keep their stores, checkpoints and quarantine there unless given other paths.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir, or pass explicit output paths"
        )
    return root.rstrip("/") if root else None


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared work folder, unique to this run."""
    return f"{work_root(spark)}/flightfold/{purpose}-{uuid.uuid4().hex[:12]}"
