from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightfold.sources.store import VersionedStore


def test_versions_are_numbered_and_failed_writes_are_invisible(spark, scratch_dir):
    store = VersionedStore(spark, f"{scratch_dir}/store")
    assert store.latest() is None and store.read("t") is None
    v1, counts = store.publish({"t": spark.range(5)})
    assert (v1, counts) == (1, {"t": 5})
    broken = spark.range(10).withColumn("x", F.assert_true(F.col("id") < 3))
    with pytest.raises(Exception):
        store.publish({"t": spark.range(3), "u": broken})
    assert store.latest() == 1
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3, 4]
    v3, _ = store.publish({"t": spark.range(2)}, tag="batch-7")
    assert v3 == 3 and store.latest() == 3 and store.has_tag("batch-7") and not store.has_tag("batch-8")
    assert store.read("t", 1).count() == 5 and store.read("t").count() == 2
    store.publish({"t": spark.range(1)}, tag="batch-8")
    assert store.has_tag("batch-8") and not store.has_tag("batch-7")
    assert store.complete_versions() == [1, 3, 4]


def test_a_table_left_out_of_a_version_keeps_its_last_rows(spark, scratch_dir):
    store = VersionedStore(spark, f"{scratch_dir}/store")
    store.publish({"departures": spark.range(3), "arrivals": spark.range(4)})
    store.publish({"departures": spark.range(5)})
    assert (store.read("departures").count(), store.read("arrivals").count()) == (5, 4)
    assert store.read("departures", 1).count() == 3 and store.read("other") is None
