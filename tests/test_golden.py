"""Hand-made golden cases for both directions, with every tricky rule exercised.

All codes, names and times are made up for the test. Home airport JER, one poll at
2024-03-10 12:00 UTC (London wall clock 12:00), carrier rules on.
"""

from __future__ import annotations

import datetime as dt

import pytest

from flightfold.plans import histories

from tables import csv_rows, utc, write_table

AIRPORTS = """
dim_pos,iata_code,name,country_code
0,JER,Jersey,JE
1,LGW,Gatwick,GB
2,LHR,Heathrow,GB
3,GCI,Guernsey,GG
4,SOU,Southampton,GB
"""
AIRLINES = """
dim_pos,iata_code,name,icao_code
0,BA,British Airways,BAW
1,AA,American Airlines,AAL
2,QR,Qatar Airways,QTR
3,JL,Japan Airlines,JAL
4,LM,Loganair,LOG
5,GR,Aurigny,AUR
6,GR,A Second GR,XGR
"""
DEP_SNAPSHOT = """
src_pos,airline_iata,cs_airline_iata,arr_iata,dep_time,dep_estimated,dep_actual,note
0,AA,BA,LHR,2024-03-10 07:00,,2024-03-10 07:05,marketing row loses
1,BA,,LHR,2024-03-10 07:00,2024-03-10 07:03,2024-03-10 07:06,operator wins and keeps its own actual
2,LM,,SOU,2024-03-10 08:00,2024-03-10 08:20,,actual imputed and name recoded
3,QR,BA,LGW,2024-03-10 09:00,,,no operator row so the first row wins
4,JL,BA,LGW,2024-03-10 09:00,,,loses
5,,,SOU,2024-03-10 10:00,,,wins its group and is then dropped
6,LM,,SOU,2024-03-10 10:00,,,lost with it
7,BA,,XXA,2024-03-10 10:30,,,unknown airport
8,BA,,XXB,2024-03-10 10:30,,,second unknown airport must also survive
9,U2,,LHR,2024-03-10 11:00,,,a running window frame would wrongly pick this
10,BA,,LHR,2024-03-10 11:00,,,wins through a value filled from a later row
11,AA,BA,LHR,2024-03-10 11:00,,,supplies the fill
12,U2,,LGW,2024-03-10 11:50,2024-03-10 12:00,,estimate equals as_of so not imputed; default name
13,GR,,GCI,2024-03-10 12:00,,,scheduled equals as_of so kept; duplicate lookup key
14,GR,,GCI,2024-03-10 12:01,,,future so dropped
15,BA,,LHR,,,,null schedule so dropped
"""
DEP_HISTORY = """
airline_name,airport_name,airline_iata,arr_iata,dep_time,dep_actual,stamp,note
American Airlines,Heathrow,AA,LHR,2024-03-09 07:00,2024-03-09 07:15,NA,kept and recoded
British Airways,Heathrow,BA,LHR,2024-03-10 07:00,NA,2024-03-10 12:00:00.000000,equal stamp so the new row wins
Blue Islands,Southampton,LM,SOU,2024-03-10 08:00,NA,NA,null stamp loses
British Airways,Gatwick,BA,LGW,2024-03-10 09:00,2024-03-10 09:10,2024-03-10 09:30:00.000000,replaced whole so its actual is lost
"""
DEP_EXPECTED = """
airline_name,airport_name,airline_iata,arr_iata,dep_time,dep_actual,stamp
British Airways,Heathrow,AA,LHR,2024-03-09 07:00,2024-03-09 07:15,
British Airways,Heathrow,BA,LHR,2024-03-10 07:00,2024-03-10 07:06,2024-03-10 12:00
Blue Islands,Southampton,LM,SOU,2024-03-10 08:00,2024-03-10 08:20,2024-03-10 12:00
British Airways,Gatwick,QR,LGW,2024-03-10 09:00,,2024-03-10 12:00
British Airways,,BA,XXA,2024-03-10 10:30,,2024-03-10 12:00
British Airways,,BA,XXB,2024-03-10 10:30,,2024-03-10 12:00
British Airways,Heathrow,BA,LHR,2024-03-10 11:00,,2024-03-10 12:00
EasyJet,Gatwick,U2,LGW,2024-03-10 11:50,,2024-03-10 12:00
Aurigny,Guernsey,GR,GCI,2024-03-10 12:00,,2024-03-10 12:00
"""
ARR_SNAPSHOT = """
src_pos,airline_iata,cs_airline_iata,dep_iata,dep_time,arr_time,arr_estimated,arr_actual,note
0,JL,BA,LHR,2024-03-10 08:00,2024-03-10 09:00,,,marketing row loses
1,BA,,LHR,2024-03-10 08:00,2024-03-10 09:00,2024-03-10 09:12,,operator wins; actual imputed
2,GR,,GCI,2024-03-10 08:15,2024-03-10 08:35,,2024-03-10 08:33,lands earlier but sorts later
3,LM,,SOU,2024-03-10 11:30,2024-03-10 12:15,,,departed but not yet due so dropped
"""
ARR_HISTORY = """
airline_name,airport_name,airline_iata,dep_iata,dep_time,arr_time,arr_actual,stamp,note
Japan Airlines,Heathrow,JL,LHR,2024-03-10 08:00,2024-03-10 08:55,NA,NA,different arr_time so it survives
Aurigny,Guernsey,GR,GCI,2024-03-10 08:15,2024-03-10 08:35,NA,NA,replaced
"""
ARR_EXPECTED = """
airline_name,airport_name,airline_iata,dep_iata,dep_time,arr_time,arr_actual,stamp
British Airways,Heathrow,BA,LHR,2024-03-10 08:00,2024-03-10 09:00,2024-03-10 09:12,2024-03-10 12:00
British Airways,Heathrow,JL,LHR,2024-03-10 08:00,2024-03-10 08:55,,
Aurigny,Guernsey,GR,GCI,2024-03-10 08:15,2024-03-10 08:35,2024-03-10 08:33,2024-03-10 12:00
"""


def _lookups(folder: str) -> None:
    write_table(folder, "airports", [dict(r, dim_pos=int(r["dim_pos"])) for r in csv_rows(AIRPORTS)])
    write_table(folder, "airlines", [dict(r, dim_pos=int(r["dim_pos"])) for r in csv_rows(AIRLINES)])


def _poll(folder: str, direction: str) -> None:
    write_table(folder, "polls", [{
        "poll_id": 1, "home_iata": "JER", "direction": direction, "polled_at": utc("2024-03-10 12:00:00"),
        "landed_at": utc("2024-03-10 12:00:30"), "file_name": f"direction={direction}/home_iata=JER/1710072000.json",
        "http_status": 200,
    }])


def _expected(text: str) -> list[tuple]:
    def conv(k, v):
        if v is None:
            return None
        if k in ("dep_time", "arr_time", "dep_actual", "arr_actual", "stamp"):
            return dt.datetime.fromisoformat(v)
        return v
    return sorted([tuple(conv(k, v) for k, v in r.items()) for r in csv_rows(text)], key=repr)


@pytest.fixture()
def golden_dir(scratch_dir):
    _lookups(scratch_dir)
    return scratch_dir


def test_departures_golden(spark, golden_dir):
    listings = [dict(r, poll_id=1, src_pos=int(r["src_pos"]), dep_iata="JER") for r in csv_rows(DEP_SNAPSHOT)]
    write_table(golden_dir, "listings", listings)
    _poll(golden_dir, "departures")
    hist = [dict(r, dep_iata="JER") for r in csv_rows(DEP_HISTORY)]
    write_table(golden_dir, "departure_history", hist)
    write_table(golden_dir, "arrival_history", [])
    cols = ["airline_name", "airport_name", "airline_iata", "arr_iata", "dep_time", "dep_actual", "stamp"]
    got = histories.departures_history(spark, golden_dir).select(*cols).collect()
    assert sorted([tuple(r) for r in got], key=repr) == _expected(DEP_EXPECTED)


def test_arrivals_golden(spark, golden_dir):
    listings = [dict(r, poll_id=1, src_pos=int(r["src_pos"]), arr_iata="JER") for r in csv_rows(ARR_SNAPSHOT)]
    write_table(golden_dir, "listings", listings)
    _poll(golden_dir, "arrivals")
    hist = [dict(r, arr_iata="JER") for r in csv_rows(ARR_HISTORY)]
    write_table(golden_dir, "arrival_history", hist)
    write_table(golden_dir, "departure_history", [])
    cols = ["airline_name", "airport_name", "airline_iata", "dep_iata", "dep_time", "arr_time", "arr_actual", "stamp"]
    got = histories.arrivals_history(spark, golden_dir).select(*cols).collect()
    assert sorted([tuple(r) for r in got], key=repr) == _expected(ARR_EXPECTED)
