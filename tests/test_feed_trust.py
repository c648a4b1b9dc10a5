"""Feed reports against plain Python over the same flights, and cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict
from statistics import correlation, fmean, linear_regression, median

from pytest import approx

from flightfold.plans import feed_trust, flights, performance
from flightfold.plans.histories import compute_history
from flightfold.plans.steps import fill_codeshare_carrier, local_cutoff, physical_flights, poll_listings, stamp_observation
from flightfold.schemas import ARRIVALS, DEPARTURES
from flightfold.sources.tables import read_table, valid_polls

HOUR = dt.timedelta(hours=1)
TIME = re.compile(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?")


def parse(text):
    text = (text or "").replace("/", "-")
    try:
        return dt.datetime.fromisoformat(text) if TIME.fullmatch(text) else None
    except ValueError:
        return None


def same(got, want, width):
    """Rows by their first ``width`` columns, the rest compared as numbers."""
    got = {tuple(r)[:width]: tuple(r)[width:] for r in got.collect()}
    assert got.keys() == want.keys() and got
    numbers = lambda values: [math.nan if v is None else v for v in values]
    for key, values in want.items():
        assert numbers(got[key]) == approx(numbers(values), rel=1e-9, abs=1e-9, nan_ok=True), key


def side(row, column):
    return parse(row[("dep_" if row.direction == "departures" else "arr_") + column])


def home_listings(spark, tables):
    columns = [f"{side}_{c}" for side in ("dep", "arr") for c in ("time_utc", "actual", "estimated")]
    return physical_flights(spark, tables, *columns).collect()


def test_estimates_are_held_against_the_time_learned_last(spark, tables):
    polls = defaultdict(dict)
    for r in home_listings(spark, tables):
        if sched := parse(r.sched_text):
            group = polls[r.home_iata, r.direction, r.far_iata, sched]
            at = (r.polled_at, r.poll_id)
            group[at] = min(group.get(at, r), r, key=lambda x: x.src_pos)
    errors = defaultdict(list)
    for (home, direction, _, sched), seen in polls.items():
        known = [at for at, r in seen.items() if side(r, "actual")]
        last = seen[max(known)] if known else None
        if last and side(last, "time_utc"):
            true_utc = side(last, "actual") + (side(last, "time_utc") - sched)
            for (polled_at, _), r in seen.items():
                if side(r, "estimated") and polled_at < true_utc:
                    late = (side(r, "estimated") - side(last, "actual")).total_seconds() / 60
                    errors[home, direction, (true_utc - polled_at) // HOUR].append(late)
    want = {k: (len(e), fmean(e), median(map(abs, e)), sum(abs(x) <= 15 for x in e) / len(e)) for k, e in errors.items()}
    same(feed_trust.estimate_accuracy(spark, tables), want, 3)


def test_premature_flights_count_by_true_instants(spark, tables):
    cutoffs = {r.poll_id: r.as_of for r in local_cutoff(spark, tables).collect()}
    rows = defaultdict(list)
    for r in home_listings(spark, tables):
        sched, sched_utc, as_of = parse(r.sched_text), side(r, "time_utc"), cutoffs[r.poll_id]
        if r.airline_iata is not None and sched and sched <= as_of and sched_utc:
            early = (sched_utc - r.polled_at.replace(second=0, microsecond=0)).total_seconds() / 60
            imputed = side(r, "actual") is None and side(r, "estimated") is not None and side(r, "estimated") < as_of
            rows[r.home_iata, r.direction].append((early, imputed))
    want = {}
    for key, seen in rows.items():
        early = [(e, i) for e, i in seen if e > 0]
        middle = median(e for e, _ in early) if early else None
        want[key] = (len(seen), len(early), len(early) / len(seen), sum(i for _, i in early), middle)
    same(feed_trust.premature_due_flights(spark, tables), want, 2)


def test_stale_flights_and_the_polls_after_them(spark, tables):
    stamps = {r.poll_id: r.stamp for r in stamp_observation(spark, tables).collect()}
    lanes, now = defaultdict(list), dt.datetime.min
    cutoffs = {r.poll_id: r.as_of for r in local_cutoff(spark, tables).collect()}
    for r in valid_polls(read_table(spark, tables, "polls")).collect():
        lanes[r.direction, r.home_iata].append(stamps[r.poll_id])
        now = max(now, cutoffs[r.poll_id])
    want = []
    for d in (DEPARTURES, ARRIVALS):
        for r in compute_history(spark, tables, d).collect():
            sched = r[d.sched]
            if (r.status or "").strip(" ").lower() in ("scheduled", "active") and sched and now - sched > 24 * HOUR:
                later = [s for s in lanes[d.name, r[d.home]] if r.stamp and s > r.stamp and sched <= s <= sched + 24 * HOUR]
                want.append((d.name, r[d.home], r[d.far], sched, r.dep_time, r.airport_name, r.airline_iata, r.status, r.stamp,
                             (now - sched) // HOUR, len(later) if r.stamp else None))
    assert sorted(map(tuple, feed_trust.stale_flights(spark, tables).collect()), key=repr) == sorted(want, key=repr) and want


def test_polls_at_the_ends_of_a_range_count(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2026-03-{text}")
    polls = [("01 09:59",), ("01 10:00",), ("01 23:59",), ("02 00:00",), ("02 10:00",), ("02 10:01",)]
    lane = ("'departures' as direction", "'JER' as home_iata")
    frame = spark.createDataFrame([(at(t),) for (t,) in polls], "stamp timestamp_ntz").selectExpr(*lane, "stamp")
    cases = {"01 09:00": 4, "01 10:00": 3, "01 12:00": 3, "02 00:00": 1, "02 10:00": 0, "03 00:00": 0, None: None}
    rows = [(at("01 10:00"), at(stamp) if stamp else None) for stamp in cases]
    flights = spark.createDataFrame(rows, "sched timestamp_ntz, stamp timestamp_ntz").selectExpr(*lane, "sched", "stamp")
    got = {r.stamp: r.later_polls for r in feed_trust.count_polls_between(flights, frame).collect()}
    assert got == {at(s) if s else None: n for s, n in cases.items()}


def test_late_arrivals_and_the_next_hours_departures(spark, tables):
    hours = {}
    for d in (ARRIVALS, DEPARTURES):
        groups = hours[d.name] = defaultdict(list)
        for r in compute_history(spark, tables, d).collect():
            sched, actual = r[d.sched], r[d.actual]
            if r[d.home] is not None and sched and actual and (r.status or "").strip(" ").lower() != "cancelled":
                groups[r[d.home], sched.replace(minute=0, second=0, microsecond=0)].append(math.trunc((actual - sched).total_seconds() / 60))
    pairs = defaultdict(list)
    for (home, hour), arrivals in hours["arrivals"].items():
        if departures := hours["departures"].get((home, hour + HOUR)):
            pairs[home].append((fmean(arrivals), fmean(departures)))
    want = {}
    for home, points in pairs.items():
        x, y = zip(*points)
        both = len(set(x)) > 1 and len(set(y)) > 1
        slope = linear_regression(x, y).slope if len(set(x)) > 1 else None
        want[home,] = (len(x), fmean(x), fmean(y), correlation(x, y) if both else None, slope)
    same(performance.knock_on_delay(spark, tables), want, 1)


def test_a_flight_has_a_partner_if_any_listing_sells_it(spark, tables):
    filled = {(r.poll_id, r.src_pos): r.cs_filled for r in fill_codeshare_carrier(spark, tables).collect()}
    partner = defaultdict(bool)
    for r in poll_listings(spark, tables).collect():
        if sched := parse(r.sched_text):
            operator = filled[r.poll_id, r.src_pos]
            partner[r.home_iata, r.direction, r.far_iata, sched] |= None not in (r.airline_iata, operator) and r.airline_iata != operator
    months = defaultdict(list)
    for (home, _, _, sched), sold in partner.items():
        months[home, sched.date().replace(day=1)].append(sold)
    same(flights.codeshare_coverage(spark, tables), {k: (len(v), sum(v), sum(v) / len(v)) for k, v in months.items()}, 2)
