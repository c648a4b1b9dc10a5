"""Learned models over the histories: departure delay and cancellation risk.

Both are Spark ML pipelines over categorical flight attributes (airports, airline,
direction) one-hot encoded, plus the scheduled hour and weekday. Fitting is distributed:
the category lists are small and bounded by the lookups, and the regressions aggregate
their statistics over the partitions. Predictions are plain DataFrame transforms.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from flightfold.plans.flights import FLIGHT, latest_observation_per_flight
from flightfold.session import new_work_dir
from flightfold.plans.performance import departures_with_delay, normalised_status
from flightfold.schemas import ARRIVALS, DEPARTURES
from flightfold.sources.tables import read_legacy_history

CATEGORIES = ("home_iata", "far_iata", "airline_iata", "direction")
NOT_DEPARTED = ("scheduled", "active")


def flight_features(df: DataFrame, sched: str = "sched") -> DataFrame:
    """Add the numeric time features of a flight: scheduled hour and weekday (as text)."""
    return df.withColumn("hour", F.hour(sched).cast("string")).withColumn(
        "weekday", F.dayofweek(sched).cast("string")
    )


def _encoder(categories: tuple[str, ...], estimator) -> Pipeline:
    cats = [f"f_{c}" for c in (*categories, "hour", "weekday")]
    index = StringIndexer(
        inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep", stringOrderType="alphabetAsc"
    )
    onehot = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_vec" for c in cats], outputCol="features")
    return Pipeline(stages=[index, onehot, assemble, estimator])


def _stored(model: PipelineModel, spark: SparkSession, name: str) -> PipelineModel:
    """Write a fitted model to the shared work folder and score with the copy read back.

    A freshly fitted model keeps its training summary, which refers to the session and
    cannot be shipped to executors once the session tracks observed metrics; the stored
    copy carries only the fitted parameters. It also leaves the model on shared storage.
    """
    path = new_work_dir(spark, f"model-{name}")
    model.write().save(path)
    return PipelineModel.load(path)


def _fill_categories(df: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    """Feature copies of the category columns; a missing value is a category of its own."""
    cols = (*categories, "hour", "weekday")
    return df.withColumns({f"f_{c}": F.coalesce(F.col(c), F.lit("(none)")) for c in cols})


# ------------------------------------------------------------------ departure delay


def delay_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged departure history rows with a known delay, as (features..., delay_min)."""
    rows = departures_with_delay(spark, data_dir).where(F.col("delay_min").isNotNull())
    return flight_features(
        rows.select(
            F.col("dep_iata").alias("home_iata"), F.col("arr_iata").alias("far_iata"), "airline_iata",
            F.lit("departures").alias("direction"), F.col("dep_time").alias("sched"),
            F.col("delay_min").cast("double").alias("delay_min"),
        )
    )


def shrinkage(train: DataFrame, pseudo_count: float) -> float:
    """L2 strength that shrinks a category seen ``pseudo_count`` times halfway to the mean.

    Spark scales the data term by 1/n, so the same shrinkage needs a strength of k/n.
    """
    n = train.count()
    return pseudo_count / max(n, 1)


def fit_delay_model(train: DataFrame, pseudo_count: float = 20.0) -> PipelineModel:
    """Fit a shrunken additive model of delay minutes on the flight's categories and time.

    Huber loss keeps the rare very late flights from dragging the estimates, and the L2
    penalty on unstandardised one-hot columns shrinks rarely seen categories to the mean.
    The training rows are persisted while fitting, since every optimiser pass reads them.
    """
    train = _fill_categories(train, CATEGORIES).persist()
    try:
        lr = LinearRegression(
            featuresCol="features", labelCol="delay_min", loss="huber", epsilon=1.35,
            regParam=shrinkage(train, pseudo_count), elasticNetParam=0.0, standardization=False,
            maxIter=50, tol=1e-4,
        )
        return _stored(_encoder(CATEGORIES, lr).fit(train), train.sparkSession, "delay")
    finally:
        train.unpersist()


def predict_delay(model: PipelineModel, flights: DataFrame) -> DataFrame:
    out = model.transform(_fill_categories(flights, CATEGORIES))
    return out.withColumnRenamed("prediction", "predicted_delay_min")


def predict_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted departure delay of each flight not yet departed at its latest poll."""
    model = fit_delay_model(delay_training_rows(spark, data_dir))
    latest = latest_observation_per_flight(spark, data_dir).where(
        (F.col("direction") == DEPARTURES.name) & F.col("actual").isNull()
        & F.coalesce(normalised_status() == "scheduled", F.lit(False))
    )
    scored = predict_delay(model, flight_features(latest))
    return scored.select(
        "home_iata", "far_iata", "sched", "airline_iata", "poll_id", "stamp", "status",
        F.round("predicted_delay_min", 1).alias("predicted_delay_min"),
    )


# ------------------------------------------------------------------ cancellation risk


# What became of the carrier's last flight on the route is a category besides the flight's own.
RISK_CATEGORIES = (*CATEGORIES, "last_outcome")


def flights_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight of the legacy histories and polls once, with ``cancelled`` (0 or 1) once that is settled.

    A flight is settled when its status is neither scheduled nor active. Polls are newer than the
    histories, so their word counts. ``last_outcome`` tells what became of the carrier's last settled
    flight before it on the same route.
    """
    dep = read_legacy_history(spark, data_dir, DEPARTURES).select(
        F.col("dep_iata").alias("home_iata"), F.col("arr_iata").alias("far_iata"), "airline_iata",
        F.lit("departures").alias("direction"), F.col("dep_time").alias("sched"), "status", "stamp",
    )
    arr = read_legacy_history(spark, data_dir, ARRIVALS).select(
        F.col("arr_iata").alias("home_iata"), F.col("dep_iata").alias("far_iata"), "airline_iata",
        F.lit("arrivals").alias("direction"), F.col("arr_time").alias("sched"), "status", "stamp",
    )
    polled = latest_observation_per_flight(spark, data_dir).select(
        "home_iata", "far_iata", "airline_iata", "direction", "sched", "status", "stamp", "poll_id"
    )
    rows = polled.unionByName(dep.unionByName(arr), allowMissingColumns=True).where("sched is not null")
    newest = F.max_by(
        F.struct("airline_iata", "status", "stamp", "poll_id"),
        F.struct(F.col("poll_id").isNotNull(), F.col("stamp"), F.col("status"), F.col("airline_iata")),
    )
    flights = rows.groupBy(*FLIGHT).agg(newest.alias("f")).select(*FLIGHT, "f.*")
    settled = ~F.coalesce(normalised_status().isin(*NOT_DEPARTED), F.lit(True))
    flights = flights.withColumn("cancelled", F.when(settled, (normalised_status() == "cancelled").cast("double")))
    route = Window.partitionBy("direction", "home_iata", "far_iata", "airline_iata").orderBy("sched")
    last = F.last("cancelled", ignorenulls=True).over(route.rowsBetween(Window.unboundedPreceding, -1))
    return flight_features(flights.withColumn("last_outcome", F.when(last == 1, "cancelled").when(last == 0, "operated")))


def cancellation_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settled flights."""
    return flights_with_outcome(spark, data_dir).where("cancelled is not null")


def fit_cancellation_model(train: DataFrame, pseudo_count: float = 50.0) -> PipelineModel:
    """Fit a shrunken logistic model of cancellation on the flight's categories and time."""
    train = _fill_categories(train, RISK_CATEGORIES).persist()
    try:
        lr = LogisticRegression(
            featuresCol="features", labelCol="cancelled", regParam=shrinkage(train, pseudo_count),
            elasticNetParam=0.0, standardization=False, maxIter=50, tol=1e-4,
        )
        return _stored(_encoder(RISK_CATEGORIES, lr).fit(train), train.sparkSession, "cancellation")
    finally:
        train.unpersist()


def predict_cancellation(model: PipelineModel, flights: DataFrame) -> DataFrame:
    out = model.transform(_fill_categories(flights, RISK_CATEGORIES))
    return out.withColumn("cancel_probability", vector_to_array("probability")[1])


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of cancellation of every flight still scheduled at its latest poll."""
    flights = flights_with_outcome(spark, data_dir)
    model = fit_cancellation_model(flights.where("cancelled is not null"))
    scored = predict_cancellation(model, flights.where((normalised_status() == "scheduled") & F.col("poll_id").isNotNull()))
    return scored.select(
        "direction", "home_iata", "far_iata", "sched", "airline_iata", "poll_id", "stamp",
        F.round("cancel_probability", 4).alias("cancel_probability"),
    )
