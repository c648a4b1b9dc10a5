"""Decoding landed replies: accepted shapes, rejects and their reasons.

Every body below is made up for the test; several are deliberately broken.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from flightfold import schemas
from flightfold.plans import files as file_queries
from flightfold.sources import landed
from flightfold.sources.store import VersionedStore
from flightfold.sources.tables import read_table

from tables import utc

ROW = {"airline_iata": "BA", "cs_airline_iata": None, "dep_iata": "JER", "dep_time": "2024-03-10 07:00",
       "arr_iata": "LHR", "status": "Landed ", "delayed": 5, "dep_actual": "2024-03-10 07:05"}


def _files(spark, bodies):
    rows = [(i, name, utc(f"2024-03-10 12:{i:02d}:00"), body) for i, (name, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.LANDED_FILES)


def name(direction, home, epoch):
    return f"direction={direction}/home_iata={home}/{epoch}.json"


def test_accepted_shapes_and_rejects(spark):
    pretty = json.dumps({"response": [ROW, dict(ROW, airline_iata="AA", cs_airline_iata="BA")]}, indent=2)
    files = _files(spark, [
        (name("departures", "JER", 1710072000), pretty),
        (name("departures", "JER", 1710075600), '{"response": []}'),
        (name("departures", "JER", 1710079200), '{"error": {"message": "Too many requests"}}'),
        (name("departures", "JER", 1710082800), '{"response": [{"airline_iata": "BA", "dep_t'),
        (name("departures", "JER", 1710086400), '{"response": "nothing"}'),
        (name("departures", "JER", 1710072000), pretty),
    ])
    rows = landed.decode_landed_files(files).orderBy("file_name", "src_pos").collect()
    assert [r.src_pos for r in rows] == [0, 1]
    assert rows[0].status == "Landed " and rows[0].delayed == 5 and rows[0].dep_estimated is None
    assert rows[1].airline_iata == "AA" and rows[1].cs_airline_iata == "BA"
    assert rows[0].home_iata == "JER" and rows[0].direction == "departures"
    assert rows[0].polled_at.timestamp() == 1710072000
    reasons = {r.file_name.split("/")[-1]: r.reason for r in landed.rejected_files(files).collect()}
    assert reasons == {
        "1710079200.json": "no_response",
        "1710082800.json": "invalid_json",
        "1710086400.json": "no_response",
    }
    empty = landed.accepted_replies(files).where(F.size("response") == 0).count()
    assert empty == 1


def test_missing_optional_keys_are_typed_nulls(spark):
    body = json.dumps({"response": [{"airline_iata": "BA", "dep_time": "2024-03-10 07:00"}]})
    rows = landed.decode_landed_files(_files(spark, [(name("arrivals", "JER", 1710072000), body)])).collect()
    assert len(rows) == 1
    for col in ("dep_estimated", "dep_actual", "arr_estimated", "arr_actual", "delayed"):
        assert getattr(rows[0], col) is None


def test_a_body_is_one_json_document(spark):
    bodies = ['{"response": []} {"x": 1}', '{"response": []}, {"x": 1}', "null", "42", '"Service unavailable"', "", '{"response": []}\n']
    files = _files(spark, [(name("departures", "JER", 1710072000 + i), body) for i, body in enumerate(bodies)])
    reasons = {r.file_id: r.reason for r in landed.rejected_files(files).collect()}
    bad, no_response = "invalid_json", "no_response"
    assert reasons == {0: bad, 1: bad, 2: no_response, 3: no_response, 4: no_response, 5: bad}


def test_strict_backfill_lists_every_rejected_file_and_fails(spark, monkeypatch, scratch_dir):
    broken = _files(spark, [(name("departures", "JER", 1710072000 + i), '{"response": [') for i in range(12)])
    monkeypatch.setattr(file_queries, "read_table", lambda *_: broken)
    with pytest.raises(file_queries.RejectedFilesError, match="^12 landed files") as error:
        file_queries.backfill_from_landed_files(spark, "", store_root=scratch_dir, strict=True)
    listed = spark.read.parquet(str(error.value).split(" listed in ")[1])
    assert {r.file_name for r in listed.collect()} == {r.file_name for r in broken.collect()}
    assert VersionedStore(spark, scratch_dir).latest() is None


def test_a_body_is_parsed_once_and_not_shuffled(spark, sf001):
    plan = landed.decode_landed_files(read_table(spark, sf001, "landed_files"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert not [line for line in plan.splitlines() if "Exchange" in line and "body" in line]
