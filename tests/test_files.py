import pytest

from flightfold.plans import files, histories
from flightfold.sources.tables import with_file_position

HISTORY_QUERIES = {
    "arrivals_history": histories.arrivals_history,
    "history_as_of": files.history_as_of,
    "project_leading_columns": files.project_leading_columns,
    "scan_history": files.scan_history,
    "scan_arrival_history": files.scan_arrival_history,
    "write_history_versions": files.write_history_versions,
    "normalise_carrier_names": None,
    "dedupe_latest": files.dedupe_latest,
    "sort_history": files.sort_history,
    "export_history_csv": files.export_history_csv,
}


def test_export_positions_follow_paths_of_any_name(spark, scratch_dir):
    folder = f"{scratch_dir}/a b%20ü+x/t.parquet"
    spark.range(6, numPartitions=3).write.parquet(folder)
    rows = with_file_position(spark.read.parquet(folder)).orderBy("hist_pos").collect()
    assert [r.id for r in rows] == list(range(6)) and [r.hist_pos >> 40 for r in rows] == [0, 0, 1, 1, 2, 2]
