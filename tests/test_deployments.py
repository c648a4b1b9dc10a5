"""Runs on a folder of made-up files, and histories of airports with any code."""

from __future__ import annotations

import glob
import json
import os

import pytest

from flightfold.operators.merge import with_provenance
from flightfold.plans import deployments
from flightfold.plans.deployments import airport_part, airport_store
from flightfold.plans.files import RejectedFilesError
from flightfold.schemas import ARRIVALS, DEPARTURES, WITHOUT_CARRIER_RULES
from flightfold.sources import landed
from flightfold.sources.lookups import read_airlines_csv, read_airports_csv, read_history_csv
from flightfold.sources.store import VersionedStore
from flightfold.streaming.upsert import stream_history_upsert

LISTING = {
    "airline_iata": "ZZ", "dep_iata": "J R", "arr_iata": "QQQ", "dep_time": "2024-03-10 07:00", "dep_estimated": "2024-03-10 07:05",
    "status": "active, \"late\"", "dep_terminal": "T\n1",
}


@pytest.fixture()
def folder(scratch_dir):
    """A made-up deployment: two replies, one of them broken, and lookups with awkward text."""
    replies = f"{scratch_dir}/in/replies/direction=departures/home_iata=J R+ü"
    os.makedirs(replies)
    for seconds, body in ((1710072000, json.dumps({"response": [LISTING]}, indent=2)), (1710072001, '{"response": [')):
        with open(f"{replies}/{seconds}.json", "w") as out:
            out.write(body)
    texts = {
        "airports": 'iata_code,name,country_code\nQQQ,"Far, ""away""\nfield",NA\n',
        "airlines": ',iata_code,name,icao_code\n1,ZZ,"",ZZZ\n2,YY,,YYY\n',
        "departure_history": ",".join(DEPARTURES.history_names) + '\nOld,"Far, ""away""\nfield",YY,J R,NA,2024-03-09 07:00,NA,NA,QQQ,landed,3,2024-03-09 08:00:00.5\n',
        "arrival_history": ",".join(ARRIVALS.history_names) + "\n",
    }
    for name, text in texts.items():
        with open(f"{scratch_dir}/in/{name}.csv", "w") as out:
            out.write(text)
    return f"{scratch_dir}/in"


def test_values_come_through_files_unchanged(spark, folder, scratch_dir):
    counts = deployments.merge_folder(spark, folder, f"{scratch_dir}/store", WITHOUT_CARRIER_RULES)
    assert counts == {"departures": 2, "arrivals": 0}
    old, new = VersionedStore(spark, f"{scratch_dir}/store").read("departures").orderBy("dep_time").collect()
    assert (old.airport_name, old.delayed, old.dep_terminal, old.stamp.microsecond) == ('Far, "away"\nfield', 3, None, 500000)
    assert (new.airline_name, new.airport_name, new.status, new.dep_terminal) == ("", old.airport_name, 'active, "late"', "T\n1")
    assert new.file_name == "direction=departures/home_iata=J R+ü/1710072000.json"
    with pytest.raises(RejectedFilesError, match="^1 landed"):
        deployments.merge_folder(spark, folder, f"{scratch_dir}/strict", strict=True)
    assert VersionedStore(spark, f"{scratch_dir}/strict").latest() is None


def test_a_run_reads_each_reply_once(spark, folder, scratch_dir, monkeypatch):
    set_aside = deployments.set_aside_rejects

    def emptied_after(*args):
        found = set_aside(*args)
        for reply in glob.glob(f"{folder}/replies/*/*/*.json"):
            open(reply, "w").close()
        return found

    monkeypatch.setattr(deployments, "set_aside_rejects", emptied_after)
    assert deployments.merge_folder(spark, folder, f"{scratch_dir}/store") == {"departures": 2, "arrivals": 0}
    assert os.listdir(f"{scratch_dir}/store/_landed") == []


def test_the_same_folder_serves_a_stream(spark, folder, scratch_dir):
    deployments.merge_folder(spark, folder, f"{scratch_dir}/batch")
    lookups = [read(spark, f"{folder}/{name}.csv", quoted_empty=True) for read, name in ((read_airports_csv, "airports"), (read_airlines_csv, "airlines"))]
    history = with_provenance(read_history_csv(spark, f"{folder}/departure_history.csv", DEPARTURES))
    stream_history_upsert(
        spark, landed.reply_files(spark, f"{folder}/replies", stream=True), DEPARTURES, *lookups, f"{scratch_dir}/stream",
        f"{scratch_dir}/progress", initial_history=history,
    ).awaitTermination()
    rows = [sorted(map(tuple, VersionedStore(spark, f"{scratch_dir}/{s}").read("departures").select(*DEPARTURES.history_names).collect()), key=repr)
            for s in ("batch", "stream")]
    assert rows[0] == rows[1] and len(rows[0]) == 2


def test_one_airport_is_run_and_read_without_the_others(spark, sf0001, scratch_dir):
    rules = spark.createDataFrame([("none", True)], "home_iata string, carrier_rules boolean")
    deployments.merge_airports(spark, sf0001, rules, scratch_dir)
    every = deployments.airport_histories(spark, scratch_dir)
    home = every.where("direction = 'departures' and dep_iata is not null").groupBy("dep_iata").count().orderBy("count").first().dep_iata
    one = deployments.airport_histories(spark, scratch_dir, only=[home])
    assert one.inputFiles() and all(f"/airport={home}/" in path for path in one.inputFiles())
    of_home = f"(direction = 'departures' and dep_iata = '{home}') or (direction = 'arrivals' and arr_iata = '{home}')"
    rows = lambda frame: sorted(map(tuple, frame.collect()), key=repr)
    before = rows(one)
    assert before == rows(every.where(of_home))
    others = {p: run for p, run in airport_store(spark, scratch_dir).manifest("departures").items() if p != home}
    deployments.merge_airports(spark, sf0001, rules, scratch_dir, only=[home])
    after = airport_store(spark, scratch_dir).manifest("departures")
    assert others.items() <= after.items() and rows(deployments.airport_histories(spark, scratch_dir, only=[home])) == before


def test_airports_of_any_code_are_stored_and_read_back(spark, scratch_dir):
    codes = ["JER", "jer", "", None, "a/b=c", "..", "é" * 300, "__HIVE_DEFAULT_PARTITION__", "01"]
    rows = spark.createDataFrame([(c,) for c in codes], "dep_iata string")
    store = airport_store(spark, scratch_dir)
    store.publish({"departures": rows.withColumn("airport", airport_part("dep_iata"))})
    for code in codes:
        one = deployments.airport_histories(spark, scratch_dir, only=[code]).collect()
        assert [r.dep_iata for r in one] == [code]
