"""Fare prediction and buy-or-wait advice.

``fare_prediction`` fits a multiplicative model: the route's median fare times
one factor per feature (cabin class, lead-time bucket, weekend departure), each
factor the median ratio of fare to the prediction so far.  Medians target the
absolute error; every statistic is a ``percentile_approx`` aggregate with a
partial step per task, and the fitted tables hold one row per route or feature
value, so scoring is a few joins with small tables.

``buy_or_wait`` learns, per route and lead-time bucket, what a shopper saves who
waits for the first cheaper search of the same flight date and buys at the last
one otherwise, and advises waiting when that saves money on average.  ``buy_or_wait_backtest`` replays the advice on later flights
with odds learned from earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens import workspace
from farelens.functions.money import cents
from farelens.operators.cleaning import clean_itineraries
from farelens.operators.routes import ROUTE
from farelens.sources.tables import read_table

TRAIN_BEFORE = dt.date(2022, 9, 1)
QUANTILE_ACCURACY = 10_000


def lead_bucket(lead_days: Column) -> Column:
    """Days booked ahead, grouped: 0-3, 4-7, 8-14, 15-21, 22 and more."""
    return (
        F.when(lead_days <= 3, F.lit(0))
        .when(lead_days <= 7, F.lit(1))
        .when(lead_days <= 14, F.lit(2))
        .when(lead_days <= 21, F.lit(3))
        .otherwise(F.lit(4))
    )


def fare_features(rows: DataFrame) -> DataFrame:
    """Feature columns: cabin class (nonstop, basic economy), lead-time
    bucket and weekend departure (Friday to Sunday)."""
    lead = F.datediff("flightDate", "searchDate")
    return rows.withColumns(
        {
            "_class": F.concat(
                F.coalesce(F.col("isNonStop"), F.lit(False)).cast("string"),
                F.lit("/"),
                F.coalesce(F.col("isBasicEconomy"), F.lit(False)).cast("string"),
            ),
            "_lead": lead_bucket(lead),
            "_weekend": F.weekday("flightDate") >= 4,
        }
    )


FACTORS = ("_class", "_lead", "_weekend")


def _median(column) -> Column:
    return F.percentile_approx(column, 0.5, QUANTILE_ACCURACY)


def _with_base(rows: DataFrame, routes: DataFrame, overall: float | None) -> DataFrame:
    joined = rows.join(routes, ROUTE, "left")
    return joined.withColumn("_pred", F.coalesce(F.col("_route"), F.lit(overall).cast("double")))


def fit_fare_model(train: DataFrame) -> tuple[DataFrame, float | None, list[DataFrame]]:
    """Route medians, the overall median (one number, the fallback for routes
    without training rows), and one multiplicative factor table per feature:
    the median ratio of fare to the prediction so far."""
    routes = train.groupBy(*ROUTE).agg(_median("totalFare").alias("_route"))
    overall = train.agg(_median("totalFare")).first()[0]
    rows = _with_base(train, routes, overall)
    factors = []
    for feature in FACTORS:
        name = f"_f{feature}"
        ratio = _median(F.col("totalFare") / F.col("_pred")).alias(name)
        table = rows.where(F.col("_pred") > 0).groupBy(feature).agg(ratio)
        factor = F.coalesce(F.col(name), F.lit(1.0))
        rows = rows.join(table, feature, "left").withColumn("_pred", F.col("_pred") * factor)
        factors.append(table)
    return routes, overall, factors


def predict_fares(rows: DataFrame, model: tuple[DataFrame, float | None, list[DataFrame]]) -> DataFrame:
    """Adds ``predictedFare`` (never NULL, never negative)."""
    routes, overall, factors = model
    scored = _with_base(rows, routes, overall)
    for feature, table in zip(FACTORS, factors):
        name = f"_f{feature}"
        scored = scored.join(table, feature, "left").withColumn(
            "_pred", F.col("_pred") * F.coalesce(F.col(name), F.lit(1.0))
        )
    return scored.withColumn("predictedFare", F.greatest(F.coalesce(F.col("_pred"), F.lit(0.0)), F.lit(0.0)))


SCORED_COLUMNS = ["legId", "searchDate", "flightDate", *ROUTE, "totalFare"]


def feature_rows(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """Clean rows narrowed to the key, label and feature columns, written once
    below the shared folder: fitting reads them several times and scoring once
    more, and none of those passes repeats the cleaning."""
    rows = fare_features(clean_itineraries(itineraries, prepared=prepared))
    return workspace.materialize(rows.select(*SCORED_COLUMNS, *FACTORS))


def _model_scores(clean: DataFrame, train_before: dt.date) -> DataFrame:
    train = clean.where(F.col("searchDate") < F.lit(train_before))
    score = clean.where(F.col("searchDate") >= F.lit(train_before))
    scored = predict_fares(score, fit_fare_model(train))
    return scored.select(*SCORED_COLUMNS, "predictedFare")


def _baseline_scores(clean: DataFrame, train_before: dt.date) -> DataFrame:
    train = clean.where(F.col("searchDate") < F.lit(train_before))
    score = clean.where(F.col("searchDate") >= F.lit(train_before))
    route_means = train.groupBy(*ROUTE).agg(F.avg("totalFare").alias("_route"))
    overall = train.agg(F.avg("totalFare")).first()[0]
    joined = score.join(route_means, ROUTE, "left").withColumn("_all", F.lit(overall).cast("double"))
    return joined.select(*SCORED_COLUMNS, F.coalesce("_route", "_all").alias("predictedFare"))


def fare_prediction(
    itineraries: DataFrame, train_before: dt.date = TRAIN_BEFORE, prepared: bool = False
) -> DataFrame:
    """Predicted total fare for every clean row searched on or after
    ``train_before``, from a model fitted on the rows searched before it."""
    return _model_scores(feature_rows(itineraries, prepared), train_before)


def route_mean_baseline(
    itineraries: DataFrame, train_before: dt.date = TRAIN_BEFORE, prepared: bool = False
) -> DataFrame:
    """The baseline to beat: the training mean fare of the row's route, the
    overall training mean for routes without training rows."""
    return _baseline_scores(feature_rows(itineraries, prepared), train_before)


def mean_absolute_error(scored: DataFrame) -> DataFrame:
    """One row, ``mae``: mean absolute difference of fare and prediction."""
    return scored.agg(F.avg(F.abs(F.col("totalFare") - F.col("predictedFare"))).alias("mae"))


def _daily_offers(itineraries: DataFrame, prepared: bool) -> DataFrame:
    """Lowest clean fare per route, flight date and search day, with the lead
    time and its bucket, and the fare that waiting brings (``_waited``): that of
    the first cheaper later search, else of the last search.  Windows see one row
    per search day."""
    clean = clean_itineraries(itineraries, distinct=False, prepared=prepared)
    rows = clean.select(*ROUTE, "flightDate", "searchDate", "totalFare")
    daily = rows.groupBy(*ROUTE, "flightDate", "searchDate").agg(F.min("totalFare").alias("fare"))
    later = Window.partitionBy(*ROUTE, "flightDate").orderBy("searchDate").rowsBetween(1, Window.unboundedFollowing)
    daily = daily.withColumn("_later", F.collect_list("fare").over(later))
    cheaper = F.filter("_later", lambda fare: fare < F.col("fare"))
    return daily.withColumns(
        {
            "leadDays": F.datediff("flightDate", "searchDate"),
            "_lead": lead_bucket(F.datediff("flightDate", "searchDate")),
            "_waited": F.coalesce(F.get(cheaper, F.lit(0)), F.try_element_at("_later", F.lit(-1))),
            "_is_latest": F.max("searchDate").over(Window.partitionBy(*ROUTE, "flightDate")) == F.col("searchDate"),
            "_is_first": F.min("searchDate").over(Window.partitionBy(*ROUTE, "flightDate")) == F.col("searchDate"),
        }
    )


GROUP_WEIGHT = 20


def drop_odds(observed: DataFrame) -> DataFrame:
    """Per route and lead-time bucket, from searches with a later search of the
    same flight date: how often waiting found a lower fare, and the mean saving
    (negative when fares rose).

    A route with few observations says little, so all routes' mean of the same
    lead-time bucket joins each estimate with the weight of ``GROUP_WEIGHT``
    observations.  Savings are summed in cents."""
    history = observed.where(F.col("_waited").isNotNull())
    saving = cents("fare") - cents("_waited")
    parts = history.groupBy(*ROUTE, "_lead").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(F.when(saving > 0, F.lit(1))).alias("_drops"),
        F.sum(saving).alias("_saved"),
    )
    group = parts.groupBy("_lead").agg(
        (F.sum("_drops") / F.sum("observations")).alias("_group_drops"),
        (F.sum("_saved") / F.sum("observations")).alias("_group_saved"),
    )
    blend = lambda total, mean: (F.col(total) + GROUP_WEIGHT * F.col(mean)) / (F.col("observations") + GROUP_WEIGHT)
    return parts.join(group, "_lead").select(
        *ROUTE,
        "_lead",
        blend("_drops", "_group_drops").alias("dropProbability"),
        (blend("_saved", "_group_saved") / 100).alias("expectedSaving"),
        "observations",
    )


def _advice(expected_saving: Column) -> Column:
    """``wait`` when waiting is expected to save money, else ``buy``."""
    return F.when(F.coalesce(expected_saving, F.lit(0.0)) > 0, F.lit("wait")).otherwise(F.lit("buy"))


def buy_or_wait(itineraries: DataFrame, prepared: bool = False) -> DataFrame:
    """Advice per route and flight date for its latest search day."""
    observed = _daily_offers(itineraries, prepared)
    odds = drop_odds(observed)
    latest = observed.where(F.col("_is_latest")).select(
        *ROUTE, "flightDate", "searchDate", "leadDays", "_lead", F.col("fare").alias("currentFare")
    )
    advised = latest.join(odds, [*ROUTE, "_lead"], "left")
    return advised.select(
        *ROUTE,
        "flightDate",
        "searchDate",
        "leadDays",
        "currentFare",
        "dropProbability",
        "expectedSaving",
        F.coalesce(F.col("observations"), F.lit(0)).alias("observations"),
        _advice(F.col("expectedSaving")).alias("advice"),
    )


def buy_or_wait_backtest(
    itineraries: DataFrame, flights_from: dt.date = TRAIN_BEFORE, prepared: bool = False
) -> DataFrame:
    """Replays the advice on flights departing on or after ``flights_from``,
    with odds learned only from flights that departed before it.  At the first
    search of each flight date, ``wait`` buys at the first cheaper later search,
    else at the last one, and ``buy`` pays the current fare.  Per
    route: flights, waits, and the saving against always buying at once."""
    observed = _daily_offers(itineraries, prepared)
    odds = drop_odds(observed.where(F.col("flightDate") < F.lit(flights_from)))
    first = observed.where(F.col("_is_first") & (F.col("flightDate") >= F.lit(flights_from)))
    decided = first.join(odds, [*ROUTE, "_lead"], "left")
    wait = _advice(F.col("expectedSaving")) == "wait"
    paid = F.when(wait, F.coalesce(F.col("_waited"), F.col("fare"))).otherwise(F.col("fare"))
    outcomes = decided.select(*ROUTE, wait.alias("_wait"), (F.col("fare") - paid).alias("_saving"))
    return outcomes.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("_wait"), F.lit(1))).alias("waits"),
        F.sum("_saving").alias("totalSaving"),
        F.avg("_saving").alias("averageSaving"),
    )


def fare_prediction_quality(
    itineraries: DataFrame, train_before: dt.date = TRAIN_BEFORE, prepared: bool = False
) -> DataFrame:
    """Held-out mean absolute error per route of ``fare_prediction`` and of the
    route-mean baseline, to watch where the model helps."""
    clean = feature_rows(itineraries, prepared)
    error = F.abs(F.col("totalFare") - F.col("predictedFare")).alias("_e")
    model = _model_scores(clean, train_before).select(*ROUTE, error)
    base = _baseline_scores(clean, train_before).select(*ROUTE, error)
    model_stats = model.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("rows"), F.avg("_e").alias("modelError"))
    base_stats = base.groupBy(*ROUTE).agg(F.avg("_e").alias("baselineError"))
    joined = model_stats.join(base_stats, ROUTE)
    return joined.withColumn("improvement", F.col("baselineError") - F.col("modelError"))


def run_fare_prediction_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_prediction_quality(read_table(spark, tables_dir, "itineraries"))


def run_fare_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_prediction(read_table(spark, tables_dir, "itineraries"))


def run_buy_or_wait_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buy_or_wait_backtest(read_table(spark, tables_dir, "itineraries"))


def run_buy_or_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buy_or_wait(read_table(spark, tables_dir, "itineraries"))
