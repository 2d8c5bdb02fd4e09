"""Predict an incident's impact level from its metrics."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.clock import duration_minutes, timestamp_literal
from shiftdesk.operators.learning import SEED, build_tree_features, fit_and_predict
from shiftdesk.plans.incidents.downtime import deduplicate_incidents
from shiftdesk.session import materialize

IMPACT_LEVELS = ["low", "medium", "high", "maximum"]


def predict_impact(incidents: DataFrame, train_cutoff: date) -> DataFrame:
    """Return a `predicted` impact level for each incident that is unlabelled or started on or after `train_cutoff`.

    The model is a random forest trained on labelled incidents from before the cutoff.
    """
    impact_levels = F.lit(IMPACT_LEVELS)
    feature_columns = map(
        F.col, ("affected_staff", "contact_count", "worst_sl", "worst_lcr")
    )
    is_training_row = F.col("impact").isin(IMPACT_LEVELS) & (
        F.col("started_at") < timestamp_literal(train_cutoff)
    )
    features_df = materialize(
        deduplicate_incidents(incidents.dropna(subset="started_at")).select(
            "incident_id",
            "impact",
            build_tree_features(
                duration_minutes(F.col("started_at"), F.col("ended_at")),
                *feature_columns,
            ),
            F.when(
                is_training_row, F.array_position(impact_levels, F.col("impact")) - 1
            ).alias("label"),
        )
    )
    classifier = RandomForestClassifier(numTrees=20, maxDepth=6, seed=SEED)
    return fit_and_predict(
        features_df.where(F.col("label").isNull()),
        classifier,
        features_df.dropna(subset="label"),
    ).select(
        "incident_id",
        "impact",
        F.get(impact_levels, F.col("prediction").cast("int")).alias("predicted"),
    )
