"""Held-out accuracy of the learned models: trained on earlier flights, scored on later ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightfold.plans import models


def _split(df, column: str):
    t = df.select(F.percentile_approx(F.unix_micros(F.col(column).cast("timestamp")), 0.8).alias("t")).first().t
    moment = F.timestamp_micros(F.lit(t)).cast("timestamp_ntz")
    return df.where(F.col(column) < moment), df.where(F.col(column) >= moment)


def test_delay_model_beats_the_mean_on_later_flights(spark, sf001):
    rows = models.delay_training_rows(spark, sf001).cache()
    train, test = _split(rows, "sched")
    model = models.fit_delay_model(train)
    mean = train.agg(F.avg("delay_min")).first()[0]
    scored = models.predict_delay(model, test)
    err = scored.agg(
        F.avg(F.abs(F.col("predicted_delay_min") - F.col("delay_min"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("delay_min"))).alias("mean"),
    ).first()
    assert test.count() > 100
    rows.unpersist()
    assert err.model < err.mean


def test_cancellation_model_beats_the_base_rate_on_later_flights(spark, sf001):
    rows = models.cancellation_training_rows(spark, sf001).cache()
    train, test = _split(rows, "sched")
    model = models.fit_cancellation_model(train)
    rate = train.agg(F.avg("cancelled")).first()[0]
    scored = models.predict_cancellation(model, test)

    def logloss(p):
        p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
        y = F.col("cancelled")
        return F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))

    loss = scored.agg(logloss(F.col("cancel_probability")).alias("model"), logloss(F.lit(rate)).alias("base")).first()
    assert scored.where((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0
    rows.unpersist()
    assert loss.model < loss.base


def test_models_score_in_a_session_that_tracks_observed_metrics(spark, sf0001):
    from flightfold.plans import steps

    steps.parse_flight_times(spark, sf0001).count()
    assert models.cancellation_risk(spark, sf0001).count() > 0
    assert models.predict_departure_delay(spark, sf0001).where("predicted_delay_min IS NULL").count() == 0


def test_each_flight_is_told_what_became_of_the_one_before(spark, sf0001):
    flights = models.flights_with_outcome(spark, sf0001).collect()
    assert len({(r.home_iata, r.direction, r.far_iata, r.sched) for r in flights}) == len(flights)
    last = {}
    for r in sorted(flights, key=lambda r: r.sched):
        route = (r.direction, r.home_iata, r.far_iata, r.airline_iata)
        assert r.last_outcome == last.get(route)
        if r.cancelled is not None:
            last[route] = "cancelled" if r.cancelled else "operated"
    assert "cancelled" in last.values() and any(r.last_outcome for r in flights)
