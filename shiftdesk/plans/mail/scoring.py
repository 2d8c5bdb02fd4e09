"""Keyword scoring of mail bodies, and reports for tuning the lexicon and the acceptance threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftdesk.functions.numbers import floor_div, safe_ratio, total
from shiftdesk.functions.text import tokenize
from shiftdesk.operators.joins import join_lookup
from shiftdesk.plans.mail.rules import lexicon
from shiftdesk.plans.mail.screening import deduplicate_messages
from shiftdesk.session import materialize
from shiftdesk.settings import DESK, Desk


def tokenize_mail(mail: DataFrame, *columns: str, desk: Desk = DESK) -> DataFrame:
    """Explode bodies into one row per `token` and `position`, keeping `columns`. A body with no words yields a null token."""
    return mail.select(
        *columns,
        F.posexplode_outer(tokenize(F.col("body"), desk.sign_off)).alias(
            "position", "token"
        ),
    )


def compute_keyword_scores(
    mail: DataFrame, rules: DataFrame, *columns: str, desk: Desk = DESK
) -> DataFrame:
    """Return each message's number of `tokens` and their summed weight as `score`, along with any extra `columns`.

    Totals are divided by the number of copies of a message instead of deduplicating first, which avoids shuffling bodies.
    """
    copy_count = F.count_if(F.col("position").isNull() | (F.col("position") == 0))
    return (
        join_lookup(
            tokenize_mail(mail, "message_id", *columns, desk=desk),
            lexicon(rules),
            "token",
            "left",
        )
        .groupBy("message_id", *columns)
        .agg(
            floor_div(F.count("token"), copy_count).alias("tokens"),
            floor_div(total("weight"), copy_count).alias("score"),
        )
        .withColumn("accepted", F.col("score") >= desk.minimum_score)
    )


def with_scores(
    mail: DataFrame, rules: DataFrame, should_score: Column, desk: Desk = DESK
) -> DataFrame:
    """Deduplicate messages and add a `score` where `should_score` is true. Other bodies are not tokenised.

    The full message is attached to its first token's row, so a single shuffle both sums weights and drops duplicates.
    """
    tokens = F.when(should_score, tokenize(F.col("body"), desk.sign_off)).otherwise(
        F.array()
    )
    exploded = mail.select(
        "message_id",
        F.inline(F.arrays_zip(F.array(F.struct("*")), tokens)).alias("mail", "token"),
    )
    return (
        join_lookup(exploded, lexicon(rules), "token", "left")
        .dropna("all", subset=["mail", "weight"])
        .groupBy("message_id")
        .agg(
            F.first("mail", True).alias("mail"),
            floor_div(total("weight"), F.count("mail")).alias("score"),
        )
        .select("mail.*", "score")
        .withColumn("score", F.when(should_score, F.col("score")))
    )


def compute_lexicon_usage(
    mail: DataFrame, rules: DataFrame, desk: Desk = DESK
) -> DataFrame:
    """Count each lexicon word's matches and the messages that would not be accepted without it."""
    weights = lexicon(rules)
    contribution = F.col("hits") * F.col("weight")
    is_decisive = (F.col("score") >= desk.minimum_score) & (
        F.col("score") - contribution < desk.minimum_score
    )
    usage = (
        join_lookup(tokenize_mail(mail, "message_id", desk=desk), weights, "token")
        .groupBy("message_id", "token", "weight")
        .agg(F.count_distinct("position").alias("hits"))
        .withColumn("score", F.sum(contribution).over(Window.partitionBy("message_id")))
        .groupBy("token")
        .agg(
            F.sum("hits").alias("hits"),
            F.count("*").alias("mails"),
            F.count_if(is_decisive).alias("decisive"),
        )
    )
    return (
        weights.join(usage, "token", "left")
        .fillna(0)
        .withColumnRenamed("token", "entry")
    )


def evaluate_thresholds(
    mail: DataFrame,
    rules: DataFrame,
    min_threshold: int = 0,
    max_threshold: int = 30,
    desk: Desk = DESK,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall per threshold from one score histogram of labelled mail."""
    histogram = (
        compute_keyword_scores(
            mail.dropna(subset="is_request"), rules, "is_request", desk=desk
        )
        .groupBy("score", "is_request")
        .count()
    )
    # A zero-count bin keeps every threshold in the report when no mail is labelled.
    empty_bin = mail.sparkSession.range(1).select(F.lit(0).alias("count"))
    is_accepted = F.col("score") >= F.col("threshold")
    is_request = F.col("is_request")
    conditions = {
        "true_accepts": is_accepted & is_request,
        "false_accepts": is_accepted & ~is_request,
        "false_rejects": ~is_accepted & is_request,
        "true_rejects": ~is_accepted & ~is_request,
    }
    return (
        histogram.unionByName(empty_bin, allowMissingColumns=True)
        .withColumn(
            "threshold",
            F.explode(F.sequence(F.lit(min_threshold), F.lit(max_threshold))),
        )
        .groupBy("threshold")
        .agg(
            *(
                total(F.when(condition, F.col("count"))).alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn(
            "precision",
            safe_ratio("true_accepts", F.col("true_accepts") + F.col("false_accepts")),
        )
        .withColumn(
            "recall",
            safe_ratio("true_accepts", F.col("true_accepts") + F.col("false_rejects")),
        )
    )


def find_frequent_unscored_words(
    mail: DataFrame, rules: DataFrame, one_in_n: int = 1_000, desk: Desk = DESK
) -> DataFrame:
    """Return exact counts of the non-lexicon words that make up at least 1/`one_in_n` of all non-lexicon occurrences."""
    counts = materialize(
        tokenize_mail(deduplicate_messages(mail), desk=desk)
        .dropna(subset="token")
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"))
        .join(lexicon(rules), "token", "left_anti")
    )
    return counts.where(
        F.col("occurrences") * one_in_n >= counts.agg(F.sum("occurrences")).scalar()
    )
