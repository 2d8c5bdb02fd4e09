"""Tests that a batch reads only the tickets it references. All tickets and mail are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shiftdesk.operators.pruning import MAX_PUSHDOWN_KEY_BYTES, Keys
from shiftdesk.plans.mail.continuous import record_desk_cycles, record_mail_cycles
from shiftdesk.plans.mail.jobs import NEW_TICKETS, TRIAGE_LOG, run_desk_cycle
from shiftdesk.plans.tickets.archive import TICKET_ARCHIVE
from shiftdesk.plans.tickets.jobs import LAST_FETCHED, TICKET_CHANGES, record_snapshots
from shiftdesk.settings import DESK
from shiftdesk.sinks.table import LOOKUP_ROW_GROUP_ROWS, Table
from shiftdesk.sinks.warehouse import Warehouse
from tests.support.frames import frame, collect_sorted_rows
from tests.support.samples import RULES, mail, make_snapshot
from tests.support.work import recorded_work

ITEMS = Table("items", "id bigint, name string", key="id", lookups=("name", "id"))
HISTORY_SIZES = (10 * LOOKUP_ROW_GROUP_ROWS, 100 * LOOKUP_ROW_GROUP_ROWS)


@pytest.fixture(scope="module")
def desks(spark):
    """Build two warehouses whose history sizes differ by 10x. Half the tickets came from mail and 10% have updates."""

    def build_warehouse(size):
        ticket_id = F.format_string(
            "BI-%s%d", F.when(F.col("id") % 2 == 1, "MAIL-").otherwise(""), "id"
        )
        history_df = spark.range(size, numPartitions=2).select(
            ticket_id.alias("ticket_id"),
            F.col("id").alias("message_id"),
            F.md5(F.col("id").cast("string")).alias("description"),
            F.format_string("%d of the figures", F.col("id") * 7_919 % 1_000_003).alias(
                "summary"
            ),
            F.lit("Open").alias("status"),
            *(
                F.expr("TIMESTAMP_NTZ '2025-01-01'").alias(name)
                for name in ("fetched_at", "sent_at")
            ),
        )
        warehouse = Warehouse.scratch(spark)
        with warehouse.update() as txn:
            for table in (TICKET_ARCHIVE, LAST_FETCHED, TRIAGE_LOG):
                txn.append(table, history_df.to(frame(table.schema).schema))
            txn.append(
                NEW_TICKETS,
                history_df.where("message_id % 2 = 1").to(
                    frame(NEW_TICKETS.schema).schema
                ),
            )
            txn.amend(
                TICKET_ARCHIVE,
                history_df.where("message_id % 10 = 4").to(
                    frame("ticket_archive").schema
                ),
            )
        return warehouse

    return [build_warehouse(size) for size in HISTORY_SIZES]


def assert_cost_independent_of_history(warehouses, write_batch):
    def job(warehouse):
        with warehouse.update() as txn:
            write_batch(txn)

    assert_job_cost_independent_of_history(warehouses, job)


def assert_job_cost_independent_of_history(warehouses, job):
    run_metrics = []
    for warehouse in warehouses:
        with recorded_work() as metrics:
            job(warehouse)
        run_metrics.append(metrics)
    small, large = run_metrics
    assert (
        0 < large.read_rows < 1.5 * small.read_rows
        and large.read_rows < 16 * LOOKUP_ROW_GROUP_ROWS
    )
    assert large.shuffled_rows < 500


def test_snapshot_read_cost_is_independent_of_archive_size(desks):
    issues_df = frame("issues", [make_snapshot(1, "BI-12346", says=["#S news"])])
    assert_cost_independent_of_history(
        desks, lambda txn: record_snapshots(txn, issues_df)
    )
    assert collect_sorted_rows(
        desks[1].read(TICKET_CHANGES).where("snapshot_id = 1"), "ticket_id"
    ) == [("BI-12346",)]


def test_mail_cycle_reads_only_tickets_with_matching_subjects(desks):
    subjects = [f"RE: {7_919 * i} of the figures" for i in (2, 3, 4)] + [
        "Something new"
    ]
    messages_df = frame(
        "messages", [mail(10**6 + i, subject) for i, subject in enumerate(subjects)]
    )
    rules_df = frame("desk_rules", RULES)
    assert_cost_independent_of_history(
        desks, lambda txn: record_mail_cycles(txn, messages_df, rules_df, 300)
    )
    triaged = collect_sorted_rows(
        desks[1].read(TRIAGE_LOG).where("message_id DIV 1000000 = 1"),
        "reply_to",
        "opened_by",
    )
    assert triaged == [(None, None), ("BI-2", None), ("BI-4", None), ("BI-MAIL-3", 3)]


def test_desk_cycle_reads_only_tickets_referenced_by_mail_and_snapshots(desks):
    messages_df = frame("messages", [mail(2 * 10**6, f"{7_919 * 6} of the figures")])
    rules_df = frame("desk_rules", RULES)
    issues_df = frame(
        "mail_issues",
        [make_snapshot(2, "BI-new", says=["#S news"]) | {"message_id": 77}],
    )
    assert_cost_independent_of_history(
        desks,
        lambda txn: record_desk_cycles(txn, messages_df, issues_df, rules_df, 300),
    )
    ticket_keys = Keys(
        frame("ticket_id string", [("BI-new",), ("BI-MAIL-77",)]), "ticket_id"
    )
    assert collect_sorted_rows(
        desks[1].latest().lookup(TICKET_ARCHIVE, ticket_keys), "ticket_id"
    ) == [("BI-new",)]


def test_incremental_desk_cycle_reads_only_tickets_referenced_by_exports(desks):
    source = {
        "messages": frame(
            "messages", [mail(3 * 10**6, f"RE: {7_919 * 8} of the figures")]
        ),
        "issues": frame("issues", [make_snapshot(3, "BI-12348", says=["#S news"])]),
        "desk_rules": frame("desk_rules", RULES),
        "ticket_archive": frame("ticket_archive"),
    }
    assert_job_cost_independent_of_history(
        desks, lambda warehouse: run_desk_cycle(source, warehouse)
    )
    assert collect_sorted_rows(
        desks[1].read(TRIAGE_LOG).where("message_id = 3000000"), "reply_to"
    ) == [("BI-8",)]
    [(comments,)] = collect_sorted_rows(
        desks[1].read(TICKET_ARCHIVE).where("ticket_id = 'BI-12348'"), "comments"
    )
    assert "news" in comments


def test_closed_tickets_are_pruned_for_high_frequency_subject(spark):
    def build_warehouse(size):
        history_df = spark.range(size, numPartitions=1).selectExpr(
            "concat('BI-', id) AS ticket_id",
            "if(id % 3 = 0, 'Daily figures', string(id)) AS summary",
            "CASE WHEN id IN (3, 9) THEN 'Open' WHEN id % 2 = 0 THEN 'Done' ELSE 'Closed' END AS status",
        )
        updates = [
            ("BI-3", "Daily figures", "Done"),
            ("BI-6", "Daily figures", "Reopened"),
        ]
        updates = frame("ticket_id string, summary string, status string", updates)
        warehouse = Warehouse.scratch(spark)
        schema = frame("ticket_archive").schema
        with warehouse.update() as txn:
            txn.append(TICKET_ARCHIVE, history_df.to(schema))
            txn.amend(TICKET_ARCHIVE, updates.to(schema))
        return warehouse

    warehouses = [build_warehouse(size) for size in HISTORY_SIZES]
    desk_config = replace(DESK, closed_to_replies=("Done", "Closed"))
    messages_df = frame("messages", [mail(1, "RE: Daily figures")])
    rules_df = frame("desk_rules", RULES)
    assert_cost_independent_of_history(
        warehouses,
        lambda txn: record_mail_cycles(txn, messages_df, rules_df, 300, desk_config),
    )
    assert [
        collect_sorted_rows(warehouse.read(TRIAGE_LOG), "reply_to")
        for warehouse in warehouses
    ] == [[("BI-6",)]] * 2


def test_sparse_key_lookup_reads_one_row_group_per_key(desks):
    ids = [(f"BI-{10_000 * i}",) for i in range(1, 21)] + [
        (f"BI-absent-{i}",) for i in range(60)
    ]
    with recorded_work() as metrics:
        matched_df = (
            desks[1]
            .latest()
            .lookup(TICKET_ARCHIVE, Keys(frame("ticket_id string", ids), "ticket_id"))
        )
        assert collect_sorted_rows(matched_df, "ticket_id") == sorted(ids[:20])
    assert metrics.read_rows <= 21 * LOOKUP_ROW_GROUP_ROWS


def test_lookup_reflects_updates_and_handles_arbitrary_strings_via_pushdown_or_join(
    warehouse,
):
    edge_case_names = ["", "it's", "back\\", "${env:HOME}", "\0я😀"]
    with warehouse.update() as txn:
        txn.append(
            ITEMS,
            frame(
                ITEMS.schema,
                enumerate(["old", "old", "old", None, "x" * 5_000, *edge_case_names]),
            ),
        )
        txn.amend(
            ITEMS,
            frame(ITEMS.schema, [(0, "new"), (3, "old"), (20, "old")]),
            frame("id bigint", [(1,)]),
        )
    with warehouse.update() as txn:
        txn.amend(ITEMS, frame(ITEMS.schema, [(20, "newer")]))
    stored_rows = collect_sorted_rows(warehouse.read(ITEMS))
    missing_names = list(map(str, range(200)))
    assert MAX_PUSHDOWN_KEY_BYTES < 5_000
    for names in (
        ["old", None],
        [*edge_case_names, *missing_names[:20]],
        ["old", "x" * 5_000],
        ["old", *missing_names],
        [],
    ):
        matched_df = warehouse.latest().lookup(
            ITEMS, Keys(frame("name string", zip(names)), "name")
        )
        assert collect_sorted_rows(matched_df) == [
            row for row in stored_rows if row[1] in names
        ]
    matched_df = warehouse.latest().lookup(
        ITEMS, Keys(frame("id bigint", zip([-(2**63), 0, 1, 2, 20])), "id")
    )
    assert collect_sorted_rows(matched_df) == [(0, "new"), (2, "old"), (20, "newer")]
