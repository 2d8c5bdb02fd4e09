"""Naive Bayes request classifier, trained on token counts from manually labelled mail and applied with a join."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.clock import timestamp_literal
from shiftdesk.functions.numbers import total
from shiftdesk.functions.text import tokenize
from shiftdesk.operators.joins import join_lookup
from shiftdesk.plans.mail.screening import deduplicate_messages
from shiftdesk.session import materialize
from shiftdesk.settings import DESK, Desk

# Added to every message; its weight is the prior log odds. Real tokens are never empty, so it cannot collide with one.
BIAS_TOKEN = ""

# Additive smoothing: the pseudo-count of messages per word, split by the overall class distribution.
_PRIOR_MAILS = 2


def learn_word_weights(
    mail: DataFrame, learn_before: date, desk: Desk = DESK
) -> DataFrame:
    """Learn each `token`'s `weight`, its contribution to the log odds of a request, from mail before `learn_before`."""
    labelled = mail.where(F.col("sent_at") < timestamp_literal(learn_before)).dropna(
        subset="is_request"
    )
    positives = F.col("requests")
    negatives = F.col("others")
    is_word = F.col("token") != BIAS_TOKEN
    counts = materialize(
        _words(labelled, desk)
        .groupBy("token")
        .agg(
            F.count_if("is_request").alias("requests"),
            F.count_if(~F.col("is_request")).alias("others"),
        )
    )
    positive_total, negative_total = (
        counts.where(is_word).agg(total(positives) + 1, total(negatives) + 1).first()
    )
    positive_rate = positive_total / (positive_total + negative_total)
    odds = (positives + _PRIOR_MAILS * positive_rate) / (
        negatives + _PRIOR_MAILS * (1 - positive_rate)
    )
    ratio = F.when(is_word, odds * negative_total / positive_total).otherwise(
        (positives + 1) / (negatives + 1)
    )
    return counts.select("token", F.log(ratio).alias("weight"))


def predict_request_probabilities(
    mail: DataFrame, weights: DataFrame, desk: Desk = DESK
) -> DataFrame:
    """Predict the `probability` that each message is a request.

    Words in a message are not independent, so the summed weights are divided by the square root of the token count.
    Weights are summed as decimals so that the result is deterministic regardless of row order.
    """
    log_odds = total(F.col("weight").cast("decimal(8,6)")).cast("double") / F.sqrt(
        F.count("*")
    )
    weighted_tokens = join_lookup(_words(mail, desk), weights, "token", "left")
    return weighted_tokens.groupBy("message_id").agg(
        (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def _words(mail: DataFrame, desk: Desk) -> DataFrame:
    tokens = F.array_union(tokenize(F.col("body"), desk.sign_off), F.lit([BIAS_TOKEN]))
    return deduplicate_messages(mail).select(
        "message_id", "is_request", F.explode(tokens).alias("token")
    )
