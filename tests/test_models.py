"""Tests for the ML jobs: holdout accuracy, data leakage and cold-start behaviour."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftdesk.catalog import discover_queries
from shiftdesk.plans.incidents.models import IMPACT_LEVELS, predict_impact
from shiftdesk.plans.mail.models import (
    learn_word_weights,
    predict_request_probabilities,
)
from shiftdesk.plans.statements import statement
from shiftdesk.plans.tickets.models import suggest_assignees
from shiftdesk.plans.workforce.models import (
    cluster_profiles,
    forecast_calls,
    predict_abandon_rates,
)
from shiftdesk.plans.workforce.star import STORED_TIME_KEY, StarSchema
from shiftdesk.sources.tables import FileSource
from tests.support.frames import (
    InMemorySource,
    assert_matches_sql,
    assert_same_rows,
    database,
    day,
    frame,
    lookup,
    collect_sorted_rows,
)
from tests.support.samples import (
    BRIDGE,
    make_queue_fact,
    make_incident,
    link,
    mail,
    make_plan_fact,
    make_snapshot,
)


@pytest.fixture
def result_of(spark, data_dir):
    return lambda query_name: discover_queries()[query_name](spark, data_dir).toPandas()


@pytest.fixture(scope="module")
def offered(data_dir):
    service_levels = database(data_dir).sql(statement("interval_service_level"))
    return service_levels.filter(
        "interval_name <> 'Unassigned' AND offered IS NOT NULL"
    ).df()


def area_under_curve(labels, scores):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def test_call_forecast_outperforms_mean_baseline(result_of, offered):
    forecast = result_of("call_volume_forecast")
    series_keys = ["skill_id", "skill_name", "interval_name"]
    history = (
        offered[offered.local_date < "2025-01-25"]
        .groupby(series_keys)
        .offered.agg(["mean", "size"])
    )
    baselines = forecast.groupby(series_keys).baseline.agg(["first", "size"])
    assert baselines["first"].to_dict() == pytest.approx(
        history["mean"][history["size"] >= 14].to_dict()
    )
    assert set(baselines["size"]) == {7} and forecast.predicted.between(0, 1e9).all()
    observed = forecast.dropna()
    assert (observed.predicted - observed.actual).abs().sum() < 0.75 * (
        observed.baseline - observed.actual
    ).abs().sum()


def test_call_forecast_has_no_leakage_from_holdout_week(spark, data_dir):
    star = StarSchema.read(FileSource(spark, data_dir))
    holdout_start = day("2025-01-25")
    train_star = replace(
        star, calendar=star.calendar.where("local_date < '2025-01-25'")
    )
    assert_same_rows(
        *(
            collect_sorted_rows(forecast_calls(dataset, holdout_start).drop("actual"))
            for dataset in (star, train_star)
        )
    )


def test_abandon_model_outperforms_best_constant_baseline(result_of):
    rates = result_of("abandon_rate_model")
    baseline = np.average(rates.actual, weights=rates.offered)
    errors = [
        np.average((rates.actual - prediction) ** 2, weights=rates.offered)
        for prediction in (rates.predicted, baseline)
    ]
    assert errors[0] < 0.8 * errors[1]
    assert rates.predicted.between(0, 1).all() and rates.local_date.min() == day(
        "2025-01-25"
    )


def test_abandon_model_reports_actual_rates_without_label_leakage(spark, data_dir):
    star = StarSchema.read(FileSource(spark, data_dir))
    holdout_start = day("2025-01-25")
    rates_df = predict_abandon_rates(star, holdout_start)
    assert_matches_sql(
        rates_df.drop("predicted"), database(data_dir), statement("abandon_rates")
    )
    facts_df = star.queue_facts.join(
        star.calendar.where("local_date >= '2025-01-25'"), STORED_TIME_KEY, "left"
    )
    masked_abandoned = F.col("abandoned") * F.isnull("local_date").cast("int")
    masked_star = replace(
        star,
        queue_facts=facts_df.withColumn("abandoned", masked_abandoned).to(
            star.queue_facts.schema
        ),
    )
    assert_same_rows(
        collect_sorted_rows(
            predict_abandon_rates(masked_star, holdout_start).drop("actual")
        ),
        collect_sorted_rows(rates_df.drop("actual")),
    )


def test_suggests_assignee_from_correct_team_when_teams_are_large():
    teams = ["sales", "billing", "roster", "outage"]
    train_examples = [
        (f"{team} {member}", f"please {team}")
        for team in teams
        for member in range(25)
        for _ in range(2)
    ]
    train_date = "2025-01-01"
    issues = [
        make_snapshot(i, str(i), created=train_date, assignee=assignee, summary=text)
        for i, (assignee, text) in enumerate(train_examples)
    ]
    issues += [
        make_snapshot(999, team, created="2025-01-10", summary=f"{team}, please")
        for team in teams
    ]
    suggestions = lookup(
        suggest_assignees(frame("issues", issues), day("2025-01-10")),
        "ticket_id",
        "suggested",
    )
    assert {team: analyst.split()[0] for team, analyst in suggestions.items()} == dict(
        zip(teams, teams)
    )


def test_clusters_have_low_inertia_and_exact_centroid_distances(result_of, offered):
    clusters = result_of("intraday_profile_clusters").set_index("skill_id").sort_index()
    calls = offered.pivot_table(
        "offered", "skill_id", "interval_name", aggfunc="sum", fill_value=0
    )
    profiles = calls.div(calls.sum(axis=1), axis=0)
    distances = np.linalg.norm(
        profiles - profiles.groupby(clusters.cluster).transform("mean"), axis=1
    )
    assert clusters.distance.tolist() == pytest.approx(distances.tolist(), abs=1e-9)
    assert clusters.peak_interval.to_dict() == calls.idxmax(axis=1).to_dict()
    assert set(clusters.cluster) <= set(range(6))
    assert (distances**2).sum() < 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_learned_weights_outperform_lexicon_on_auc(result_of):
    scores = result_of("learned_request_scores")
    assert scores.probability.between(0, 1).all() and scores.message_id.is_unique
    labelled = scores.dropna()
    labels = labelled.is_request.astype(bool)
    assert area_under_curve(labels, labelled.probability) > max(
        0.9, area_under_curve(labels, labelled.lexicon_score)
    )


def test_assignee_suggestions_outperform_majority_class_baseline(result_of):
    tickets = result_of("assignee_suggestion")
    assert tickets.suggested.notna().all() and tickets.ticket_id.is_unique
    assigned = tickets.dropna()
    baseline_accuracy = max(Counter(assigned.assignee).values()) / len(assigned)
    assert (assigned.suggested == assigned.assignee).mean() > baseline_accuracy + 0.2


def test_impact_model_outperforms_majority_class_baseline(result_of):
    incidents = result_of("incident_impact_model")
    assert (
        incidents.predicted.isin(IMPACT_LEVELS).all()
        and incidents.incident_id.is_unique
    )
    labelled = incidents[incidents.impact.isin(IMPACT_LEVELS)]
    assert (labelled.predicted == labelled.impact).mean() > max(
        Counter(labelled.impact).values()
    ) / len(labelled) + 0.2


def test_call_forecast_captures_weekly_seasonality():
    dates = [day("2025-01-06") + timedelta(offset) for offset in range(28)]
    bridge = [
        (date_id, 0, "MSK", date, 0, "00:00-00:30")
        for date_id, date in enumerate(dates)
    ]
    facts = [
        make_queue_fact(offered=900 if i % 7 < 5 else 100, overflow_in=0)
        | {"date_id": i}
        for i in range(28)
    ]
    facts[3]["offered"] = None
    star = StarSchema.read(
        InMemorySource(fact_queue=facts, queue_skills=[link()], bridge_time_zone=bridge)
    )
    actual, predicted = zip(
        *collect_sorted_rows(forecast_calls(star, dates[21]), "actual", "predicted")
    )
    assert len(actual) == 7 and predicted == pytest.approx(actual, abs=10)


def test_predictive_words_generalise_to_unseen_mail_and_tickets():
    holdout_start = day("2025-01-10")
    train_date = "2025-01-01"
    labels = {
        "need a report": True,
        "report please": True,
        "lunch please": False,
        None: False,
        "a report": None,
    }
    messages = [
        mail(i, None, body, train_date, is_request=label)
        for i, (body, label) in enumerate(labels.items())
    ]
    weights = learn_word_weights(frame("messages", messages * 2), holdout_start)
    new_mail_df = frame(
        "messages",
        [
            mail(1, body="Report now"),
            mail(2, body="lunch now"),
            mail(3, body="now report."),
        ],
    )
    probabilities = lookup(
        predict_request_probabilities(new_mail_df, weights), "message_id", "probability"
    )
    assert probabilities[3] == probabilities[1] > 0.5 > probabilities[2]

    train_examples = [
        ("Ann", "sales chart"),
        ("Ann", "sales table"),
        ("Ann", None),
        ("Bo", "отчёт table"),
        (None, "отчёт"),
    ]
    issues = [
        make_snapshot(i, str(i), created=train_date, assignee=assignee, summary=text)
        for i, (assignee, text) in enumerate(train_examples)
    ]
    issues += [
        make_snapshot(9, text, created="2025-01-10", description=text)
        for text in ("ОТЧЁТ", "Sales!", "unheard")
    ]
    suggestions = lookup(
        suggest_assignees(frame("issues", issues), holdout_start),
        "ticket_id",
        "suggested",
    )
    assert suggestions == {"ОТЧЁТ": "Bo", "Sales!": "Ann", "unheard": "Ann"}


def test_workforce_models_handle_cold_start():
    plan_facts = [
        make_plan_fact("workload", 3, calls=4.0, talk_s=float("nan")),
        make_plan_fact("staffing", 2, scheduled_m=30.0),
    ]
    queue_facts = [make_queue_fact(offered=4, overflow_in=0, abandoned=1)]
    star = StarSchema.read(
        InMemorySource(
            fact_queue=queue_facts,
            fact_plan=plan_facts,
            queue_skills=[link()],
            bridge_time_zone=BRIDGE,
        )
    )
    assert forecast_calls(star, day("2025-01-25")).count() == 0
    assert collect_sorted_rows(
        predict_abandon_rates(star, day("2025-01-25")), "actual", "predicted"
    ) == [(0.25, 0.0)]
    assert collect_sorted_rows(cluster_profiles(star)) == [
        (1, 4, "00:00-00:30", 0, 0.0)
    ]


def test_holdout_labels_are_excluded_from_training():
    holdout_start = day("2025-01-10")
    messages_df = frame("messages", [mail(1, is_request=True), mail(2, body=None)])
    probabilities_df = predict_request_probabilities(
        messages_df, learn_word_weights(messages_df, holdout_start)
    )
    assert collect_sorted_rows(probabilities_df) == [(1, 0.5), (2, 0.5)]

    issues_df = frame(
        "issues",
        [make_snapshot(1, "A", created="2025-01-10", assignee="Bo", summary="sales")],
    )
    assert collect_sorted_rows(suggest_assignees(issues_df, holdout_start)) == [
        ("A", "Bo", None)
    ]

    past_incidents = [
        make_incident(1, "2025-01-09", impact="high", worst_sl=float("nan")),
        make_incident(2, "2025-01-09", impact="Low"),
    ]
    predictions_df = predict_impact(
        frame(
            "incidents", [*past_incidents, make_incident(3, "2025-01-10", impact="low")]
        ),
        holdout_start,
    )
    assert lookup(predictions_df, "incident_id", "predicted") == {2: "high", 3: "high"}
