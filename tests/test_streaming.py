"""Streaming upserts end where the batch merge ends, whatever the landing order."""

from __future__ import annotations

import os
from flightfold.sources.tables import read_table
from flightfold.streaming.alerts import stream_flight_alerts


def _land(df, folder: str, name: str) -> None:
    # One Parquet file per landing batch, so each file is one micro-batch.
    df.coalesce(1).write.parquet(os.path.join(folder, "tmp-" + name))
    src = os.path.join(folder, "tmp-" + name)
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.rename(os.path.join(src, part), os.path.join(folder, f"{name}.parquet"))


import pytest


def _folder_tables(spark, source: str, target: str) -> None:
    for name in ("landed_files", "polls"):
        read_table(spark, source, name).repartition(3).write.parquet(f"{target}/{name}.parquet")


def test_alerts_follow_a_table_stored_as_a_folder_of_files(spark, sf0001, scratch_dir):
    _folder_tables(spark, sf0001, scratch_dir)
    assert stream_flight_alerts(spark, scratch_dir).count() == stream_flight_alerts(spark, sf0001).count() > 0
