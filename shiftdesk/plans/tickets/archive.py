"""The ticket archive, which stores each ticket's customer and the state last sent to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.operators.joins import join_lookup
from shiftdesk.settings import DESK, Desk
from shiftdesk.sinks.table import Table
from shiftdesk.sources.schemas import SCHEMAS

# Many tickets can share a summary, so rows are clustered by summary, with open and closed tickets stored separately.
# Each ticket id is in a single row group, which is located by its Bloom filter.
TICKET_ARCHIVE = Table(
    "ticket_archive",
    SCHEMAS["ticket_archive"],
    key="ticket_id",
    lookups=("summary", "ticket_id"),
    kinds=("status",),
)


def is_open(closed_statuses: Sequence[str]) -> Column:
    """Return whether `status` is non-null and not in `closed_statuses`."""
    return F.col("status").isNotNull() & ~F.col("status").isin(*closed_statuses)


def filter_open_tickets(
    archive: DataFrame, closed_statuses: Sequence[str]
) -> DataFrame:
    """Return the archive rows with an open status."""
    return archive.where(is_open(closed_statuses))


def build_initial_archive_rows(new_tickets: DataFrame, desk: Desk = DESK) -> DataFrame:
    """Build archive rows for new tickets. `comments` is null so that the first sync notifies the customer."""
    null_columns = dict.fromkeys(
        ("description", "created", "resolutiondate", "assignee", "comments"),
        F.lit(None),
    )
    return new_tickets.withColumns({"status": F.lit(desk.first_status), **null_columns})


def find_shadowed_tickets(archive: DataFrame, desk: Desk = DESK) -> DataFrame:
    """Find open tickets whose replies are routed to another open ticket with the same summary and a lower id.

    A ticket shares a customer with the receiving ticket if and only if the receiver is also the first ticket of one
    of its customers, which avoids a pairwise comparison of tickets.
    """
    open_tickets = filter_open_tickets(archive, desk.closed_to_replies).dropna(
        subset="summary"
    )
    summary_groups = open_tickets.groupBy("summary").agg(
        F.min("ticket_id").alias("receiver"),
        F.count_distinct("ticket_id").alias("tickets"),
    )
    first_per_customer = open_tickets.groupBy("summary", "customer").agg(
        F.min("ticket_id").alias("customers_first")
    )
    return (
        join_lookup(open_tickets, first_per_customer, ["summary", "customer"], "left")
        .groupBy("summary", "ticket_id")
        .agg(F.min("customers_first").alias("customers_first"))
        .transform(join_lookup, summary_groups.where(F.col("tickets") > 1), "summary")
        .where(F.col("ticket_id") != F.col("receiver"))
        .withColumn(
            "same_customer", F.col("customers_first").eqNullSafe(F.col("receiver"))
        )
        .drop("customers_first")
    )
