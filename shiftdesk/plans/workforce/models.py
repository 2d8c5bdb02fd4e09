"""Models trained on half-hourly totals: call volume forecast, abandon rate and intraday profile clustering."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftdesk.dates import DateRange
from shiftdesk.functions.numbers import null_to_zero
from shiftdesk.operators.joins import join_lookup
from shiftdesk.operators.learning import SEED, build_tree_features, fit_and_predict
from shiftdesk.plans.workforce.intervals import join_actuals_with_plan
from shiftdesk.plans.workforce.star import (
    LOCAL_TIME_KEY,
    SLOT_SKILL_NAME_KEY,
    SKILL_COLUMNS,
    StarSchema,
)
from shiftdesk.session import materialize

# Pseudo-count that shrinks each weekday factor toward 1, which stabilizes it for low-volume skills.
_PRIOR_CALLS = 20


def forecast_calls(
    star: StarSchema, first_day: date, horizon_days: int = 7, min_history_days: int = 14
) -> DataFrame:
    """Forecast offered calls per skill and interval starting on `first_day`, training only on earlier days.

    The forecast is the interval's level multiplied by the skill's day-of-week factor. The factor is pooled across
    all intervals of the day, which keeps it stable with only a few weeks of history. The output also includes the
    historical mean as `baseline`, and the `actual` value where available.
    """
    series_key = [*SKILL_COLUMNS, "interval_name"]
    start_date, end_date = DateRange(
        first_day, first_day + timedelta(days=horizon_days - 1)
    ).bounds()
    actuals = materialize(
        star.without_day_level()
        .call_totals()
        .select(*series_key, "local_date", "offered")
        .dropna()
    )
    series_window = Window.partitionBy(*series_key)
    weekday_window = Window.partitionBy(*SKILL_COLUMNS, "weekday")

    def smoothed_weekday_sum(calls: Column) -> Column:
        return F.greatest(F.sum(calls).over(weekday_window), F.lit(0)) + _PRIOR_CALLS

    history = (
        actuals.where(F.col("local_date") < start_date)
        .groupBy(*series_key, F.weekday("local_date").alias("weekday"))
        .agg(F.sum("offered").alias("calls"), F.count("*").alias("days"))
        .repartition(*SKILL_COLUMNS)
        .withColumn("all_days", F.sum("days").over(series_window))
        .withColumn("baseline", F.sum("calls").over(series_window) / F.col("all_days"))
        .where(F.col("all_days") >= min_history_days)
        .withColumn(
            "factor",
            smoothed_weekday_sum(F.col("calls"))
            / smoothed_weekday_sum(F.col("baseline") * F.col("days")),
        )
    )
    predicted = F.greatest(
        F.col("level") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0)
    )
    return (
        history.groupBy(*series_key, "baseline")
        .agg((F.sum("calls") / F.sum(F.col("factor") * F.col("days"))).alias("level"))
        .withColumn("local_date", F.explode(F.sequence(start_date, end_date)))
        .withColumn("weekday", F.weekday("local_date"))
        .join(
            history.select(*SKILL_COLUMNS, "weekday", "factor").distinct(),
            [*SKILL_COLUMNS, "weekday"],
            "left",
        )
        .join(
            actuals.where(F.col("local_date").between(start_date, end_date)),
            [*series_key, "local_date"],
            "left",
        )
        .select(
            *series_key,
            "local_date",
            "baseline",
            F.col("offered").alias("actual"),
            predicted.alias("predicted"),
        )
    )


def predict_abandon_rates(star: StarSchema, first_day: date) -> DataFrame:
    """Return the predicted and `actual` abandon rate for each staffed interval from `first_day` onward.

    A regression tree is trained on earlier days using load-to-staff ratios, with samples weighted by offered calls.
    """
    offered = F.col("offered")
    forecast = F.col("calls")
    on_shift = F.col("on_shift")
    handle_s = F.col("talk_s_per_call") + F.col("after_call_s_per_call")
    loads_per_agent = (
        load / on_shift
        for load in (forecast * handle_s, offered * handle_s, F.col("required"))
    )
    features = build_tree_features(*loads_per_agent, offered / forecast, on_shift)
    # The tree samples rows by position to choose split thresholds, so row order must not depend on the shuffle.
    samples = materialize(
        join_actuals_with_plan(star.without_day_level())
        .where(
            (offered > 0)
            & F.col("abandoned").isNotNull()
            & (forecast > 0)
            & (on_shift > 0)
        )
        .sortWithinPartitions(*SLOT_SKILL_NAME_KEY, "skill_id")
        .select(
            *SKILL_COLUMNS,
            *LOCAL_TIME_KEY,
            offered,
            (F.col("abandoned") / offered).alias("actual"),
            features,
        )
    )
    is_holdout = DateRange(first_day).holds(F.col("local_date"))
    tree = DecisionTreeRegressor(
        weightCol="offered",
        maxDepth=7,
        maxBins=64,
        minWeightFractionPerNode=0.005,
        seed=SEED,
    )
    return (
        fit_and_predict(
            samples.where(is_holdout),
            tree,
            samples.where(~is_holdout).withColumn(
                "label", _clamp_to_unit_interval("actual")
            ),
        )
        .withColumn("predicted", _clamp_to_unit_interval("prediction"))
        .drop("features", "prediction")
    )


def cluster_profiles(star: StarSchema, num_clusters: int = 6) -> DataFrame:
    """Cluster skills with k-means on the share of their calls in each interval of the day.

    `distance` is the Euclidean distance from a skill's profile to its cluster centroid.
    """
    profiles = materialize(_build_daily_profiles(star)).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    # Spark's k-means fails with fewer than two distinct points, and there is nothing to fit in that case.
    has_distinct_profiles = profiles.select("profile").distinct().count() > 1
    assignments = fit_and_predict(
        profiles,
        KMeans(k=num_clusters, seed=SEED),
        profiles.where(F.lit(has_distinct_profiles)),
    )
    centroids = assignments.groupBy("prediction").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    )
    squared_diffs = F.zip_with("profile", "centre", lambda x, mean: (x - mean) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return join_lookup(assignments, centroids, "prediction").select(
        "skill_id",
        "offered",
        "peak_interval",
        F.col("prediction").alias("cluster"),
        distance.alias("distance"),
    )


def _build_daily_profiles(star: StarSchema) -> DataFrame:
    """Return each skill's call distribution as an array with one share per interval of the day."""
    intraday = star.without_day_level()
    calls = null_to_zero("offered")
    shares = F.transform(
        "intervals",
        lambda name: null_to_zero(F.try_element_at("day", name)) / F.col("offered"),
    )
    return (
        intraday.call_totals(["interval_name"], ["skill_id"])
        .groupBy("skill_id")
        .agg(
            F.min_by("interval_name", F.struct(-calls, "interval_name")).alias(
                "peak_interval"
            ),
            F.map_from_entries(F.collect_list(F.struct("interval_name", calls))).alias(
                "day"
            ),
            F.sum(calls).alias("offered"),
        )
        .where(F.col("offered") > 0)
        .withColumn(
            "intervals",
            intraday.calendar.agg(
                F.sort_array(F.collect_set("interval_name"))
            ).scalar(),
        )
        .select("skill_id", "offered", "peak_interval", shares.alias("profile"))
    )


def _clamp_to_unit_interval(col_name: str) -> Column:
    return F.least(F.greatest(col_name, F.lit(0.0)), F.lit(1.0))
