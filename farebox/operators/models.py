"""Predictive models for payments and travel. Each is trained only on data before its cutoff."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, expr, lit

from farebox.functions.dates import (
    START_DAY,
    billed_on_or_after,
    date_literal,
    is_weekend,
)
from farebox.operators.ridership import ROUTE_KEY, filter_known_stations, daily_arrivals
from farebox.plans.joins import lookup
from farebox.plans.scratch import materialize
from farebox.tables import Tables

# Start-time categories; a traveler's profile is the share of their journeys in each.
RIDE_TIME_FEATURES = {
    "weekend_share": is_weekend(START_DAY),
    "morning_share": "hour(start_time) BETWEEN 6 AND 9",
    "midday_share": "hour(start_time) BETWEEN 10 AND 15",
    "night_share": "hour(start_time) NOT BETWEEN 6 AND 19",
}


def _with_features(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*columns)))


def predict_unpaid_bills(tables: Tables, first_month: date) -> DataFrame:
    """Predict the probability (`risk`) that each bill from `first_month` onward remains unpaid.

    Fits a logistic regression on the traveler's prior payment history and the bill amount.
    Features are rounded so that the training set aggregates to a small table of counts, and the
    solver's iterations never scan the bills.
    """
    month_key = ["traveler_id", "bill_year", "bill_month"]
    in_scoring_period = billed_on_or_after(first_month)
    bills = tables.billing.selectExpr(
        "*", f"IF({in_scoring_period}, NULL, int(NOT is_paid)) AS label"
    )
    history_window = """OVER (PARTITION BY traveler_id ORDER BY bill_year, bill_month
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    odds = " / ".join(
        f"(coalesce(sum({column}) {history_window}, 0) + 0.5D)"
        for column in ("unpaid", "paid")
    )
    payment_history = (
        bills.groupBy(*month_key)
        .agg(expr("count_if(label = 1) AS unpaid"), expr("count_if(label = 0) AS paid"))
        .selectExpr(*month_key, f"round(ln({odds}), 2) AS record")
    )
    log_amount = expr("round(log1p(least(greatest(amount, 0), 1e12)), 1)")
    bill_features = lookup(bills, payment_history, month_key).withColumn(
        "size", log_amount
    )

    # One pseudo-observation per class keeps the fit defined when history lacks one or both classes.
    prior = bills.sparkSession.range(2).selectExpr("0D", "0D", "int(id)", "1L")
    counts = (
        bill_features.where("label IS NOT NULL")
        .groupBy("record", "size", "label")
        .count()
    )
    training = materialize(counts.union(prior).orderBy(*counts.columns))
    model = LogisticRegression(weightCol="count", regParam=1e-3).fit(
        _with_features(training, ["record", "size"])
    )
    history_coef, amount_coef = model.coefficients
    log_odds = (
        col("record") * float(history_coef)
        + col("size") * float(amount_coef)
        + model.intercept
    )
    risk = F.round(1 / (1 + exp(-log_odds)), 6).alias("risk")
    bills_to_score = bill_features.where(in_scoring_period).withColumnRenamed(
        "id", "bill_id"
    )
    return bills_to_score.select("bill_id", "traveler_id", "is_paid", risk)


def forecast_station_arrivals(
    tables: Tables, first_day: date, last_day: date, lookback_weeks: int = 8
) -> DataFrame:
    """Return actual and forecast daily arrivals per station, trained on data before `first_day`.

    The forecast is the network-wide level for that weekday times the station's share. The level is
    a median over recent weeks, which tracks growth and is robust to holidays. The share uses all
    history, split into weekdays and weekends, because individual stations are noisy.
    """
    start_date = date_literal(first_day)
    arrivals = materialize(
        filter_known_stations(tables, daily_arrivals(tables), "station_id")
    )
    history = arrivals.where(f"day < {start_date}").withColumn(
        "weekend", expr(is_weekend("day"))
    )
    weeks_back = expr("row_number() OVER (PARTITION BY weekday(day) ORDER BY day DESC)")
    weekday_levels = (
        history.groupBy("day")
        .agg(expr("sum(arrivals) AS network"))
        .withColumn("weeks_back", weeks_back)
        .where(f"weeks_back <= {lookback_weeks}")
        .groupBy(expr("weekday(day) AS weekday"))
        .agg(expr("median(network) AS level"))
    )
    station_totals = history.groupBy("station_id", "weekend").agg(
        expr("sum(arrivals) AS own")
    )
    network_totals = history.groupBy("weekend").agg(expr("sum(arrivals) AS network"))
    day_offsets = f"explode(sequence(0, {(last_day - first_day).days})) AS ahead"
    return (
        tables.station.selectExpr("id AS station_id", day_offsets)
        .selectExpr("station_id", f"date_add({start_date}, ahead) AS day")
        .selectExpr("*", "weekday(day) AS weekday", f"{is_weekend('day')} AS weekend")
        .join(arrivals, ["station_id", "day"], "left")
        .join(
            station_totals.join(network_totals, "weekend"),
            ["station_id", "weekend"],
            "left",
        )
        .join(weekday_levels, "weekday", "left")
        .selectExpr(
            "station_id",
            "day",
            "coalesce(arrivals, 0) AS arrivals",
            "coalesce(level * own / network, 0) AS forecast",
        )
    )


def infer_missing_exits(tables: Tables, cutoff: date) -> DataFrame:
    """Predict the end station of journeys with no exit and, for evaluation, those from `cutoff` on.

    The prediction is the traveler's most frequent destination from that start station, falling back
    to the most frequent for the traveler, then the station, then the whole network.
    """
    before_cutoff = f"start_time < TIMESTAMP_NTZ '{cutoff.isoformat()}'"
    training = tables.distinct_journeys("traveler_id", *ROUTE_KEY, where=before_cutoff)
    route_counts = training.groupBy("traveler_id", *ROUTE_KEY).agg(
        expr("count(*) AS n")
    )
    route_counts = materialize(
        filter_known_stations(tables, route_counts, "end_station")
    )

    groupings = {
        "by_habit": ("traveler_id", "start_station"),
        "by_traveler": ("traveler_id",),
        "by_station": ("start_station",),
    }

    def get_top_destination(name: str, *group_keys: str) -> DataFrame:
        counts = route_counts
        if group_keys != groupings["by_habit"]:
            counts = route_counts.groupBy(*group_keys, "end_station").agg(
                expr("sum(n) AS n")
            )
        top_destination = expr("min_by(end_station, struct(-n, end_station))")
        return counts.groupBy(*group_keys).agg(top_destination.alias(name))

    predictions = tables.distinct_journeys(
        "traveler_id", *ROUTE_KEY, where=f"end_station IS NULL OR NOT {before_cutoff}"
    )
    for name, group_keys in groupings.items():
        predictions = lookup(
            predictions, get_top_destination(name, *group_keys), group_keys
        )
    fallbacks = (
        get_top_destination("overall").scalar(),
        tables.station.selectExpr("min(id)").scalar(),
    )
    return predictions.select(
        col("id").alias("journey_id"),
        "end_station",
        coalesce(*groupings, *fallbacks).alias("predicted_station"),
    )


def segment_travelers(
    tables: Tables, num_segments: int = 4, min_rides: int = 10, num_restarts: int = 2
) -> DataFrame:
    """Cluster regular travelers with k-means on their share of journeys per start-time category."""
    feature_columns = list(RIDE_TIME_FEATURES)
    profiles = (
        tables.distinct_journeys(
            "traveler_id",
            *(
                f"{condition} AS {name}"
                for name, condition in RIDE_TIME_FEATURES.items()
            ),
        )
        .groupBy("traveler_id")
        .agg(
            expr("count(*) AS rides"),
            *(expr(f"avg(int({c})) AS {c}") for c in feature_columns),
        )
        .where(f"rides >= {min_rides}")
        .join(
            tables.traveler.selectExpr("id AS traveler_id"), "traveler_id", "left_semi"
        )
    )
    profiles = materialize(profiles)
    if len(profiles.select(*feature_columns).distinct().take(2)) < 2:
        return profiles.withColumn("segment", lit(0))
    training = _with_features(profiles, feature_columns)
    models = (
        KMeans(
            k=num_segments, seed=seed, maxIter=200, tol=1e-6, predictionCol="segment"
        ).fit(training)
        for seed in range(num_restarts)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    # Assign segment ids in centroid order so they are stable across runs.
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return (
        best_model.transform(training)
        .withColumn("segment", segment_ids[col("segment")])
        .drop("features")
    )
