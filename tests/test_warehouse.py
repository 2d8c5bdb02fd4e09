"""Tests for warehouse tables: atomic updates, partition-level upserts and lossless CSV round trips."""

from itertools import product
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftdesk.dates import DateRange
from shiftdesk.sinks.outbox import OUTBOX, confirm_notices, fetch_notices
from shiftdesk.sinks.table import Table
from shiftdesk.sinks.warehouse import (
    CHANGE_MERGE_MIN_FOLDERS,
    COMPACTION_MIN_FOLDERS,
    Warehouse,
)
from tests.support.frames import at, day, frame, sort_rows, collect_sorted_rows

NOTES = Table("notes", "id int, note string")
OTHER = Table("other", NOTES.schema)


def notes(*rows):
    return frame(NOTES.schema, rows)


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    assert warehouse.read(NOTES).dtypes == [("id", "int"), ("note", "string")]
    assert warehouse.read(NOTES).count() == 0


def test_changes_are_visible_only_after_commit(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/with a space")
    with warehouse.update() as txn:
        txn.append(NOTES, notes((1, "a")))
        txn.append(OTHER, txn.read(NOTES))
        assert warehouse.read(NOTES).count() == 0
    assert collect_sorted_rows(warehouse.read(OTHER)) == [(1, "a")]


def test_failed_write_rolls_back_all_tables(warehouse):
    with warehouse.update() as txn:
        txn.append(NOTES, notes((1, "a")))
    with pytest.raises(Exception, match="made-up failure"), warehouse.update() as txn:
        txn.append(
            OTHER, txn.read(NOTES).withColumn("note", F.raise_error("made-up failure"))
        )
        txn.replace(NOTES, notes((2, "b")))
    assert collect_sorted_rows(warehouse.read(NOTES)) == [(1, "a")]


def test_later_of_two_concurrent_commits_is_rejected(warehouse):
    with pytest.raises(FileExistsError), warehouse.update() as slow_txn:
        slow_txn.append(NOTES, notes((1, "slow")))
        with warehouse.update() as fast_txn:
            fast_txn.append(NOTES, notes((2, "fast")))
    assert collect_sorted_rows(warehouse.read(NOTES)) == [(2, "fast")]


def test_seed_append_and_upsert(warehouse):
    with warehouse.update() as txn:
        txn.seed(NOTES, notes((1, "a"), (2, "b"), (2, "b")))
    snapshot_df = warehouse.read(NOTES)
    with warehouse.update() as txn:
        txn.seed(NOTES, notes((9, "ignored")))
        txn.append_new(NOTES, notes((1, "ignored"), (3, "c")), ["id"])
        txn.upsert(NOTES, notes((2, "B")), ["id"])
    assert collect_sorted_rows(warehouse.read(NOTES)) == [(1, "a"), (2, "B"), (3, "c")]
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b"), (2, "b")]


@pytest.mark.parametrize("period", ["day", "week", "month"])
def test_upsert_rewrites_only_affected_partitions(warehouse, period):
    table = Table("dated", "date date, value int", "date", period)
    early_date = day("2024-12-15")
    late_date = day("2025-01-15")
    next_day = day("2025-01-16")
    with warehouse.update() as txn:
        txn.append(
            table,
            frame(
                table.schema,
                [(None, 0), (early_date, 1), (late_date, 2), (next_day, 3)],
            ),
        )
    unaffected_paths = warehouse.latest().paths(table, DateRange(last=early_date))
    with warehouse.update() as txn:
        txn.upsert(table, frame(table.schema, [(late_date, 20)]), ["date"])
        txn.upsert(table, frame(table.schema), ["date"])
    assert len(unaffected_paths) == 1 and unaffected_paths[
        0
    ] in warehouse.latest().paths(table)
    assert collect_sorted_rows(warehouse.read(table)) == [
        (None, 0),
        (early_date, 1),
        (late_date, 20),
        (next_day, 3),
    ]
    assert collect_sorted_rows(warehouse.read(table, DateRange(next_day))) == [
        (next_day, 3)
    ]


def test_upsert_of_distant_dates_skips_intermediate_partitions(warehouse):
    table = Table("dated", "date date, value int", "date", "month")
    monthly_rows = [(day(f"2024-{month:02}-15"), month) for month in range(1, 13)]
    with warehouse.update() as txn:
        txn.append(table, frame(table.schema, monthly_rows))
    initial_paths = set(warehouse.latest().paths(table))
    with warehouse.update() as txn:
        first_and_last_df = frame(table.schema, monthly_rows[::11])
        assert len(txn.unseen(table, first_and_last_df, ["date"]).inputFiles()) == 2
        txn.upsert(table, first_and_last_df, ["date"])
    assert (
        len(initial_paths & set(warehouse.latest().paths(table))) == 10
        and collect_sorted_rows(warehouse.read(table)) == monthly_rows
    )


def test_small_appends_are_compacted_and_preserve_row_versions(warehouse):
    versioned_table = Table("stamped", NOTES.schema, stamped=True)
    partitioned_table = Table("dated", "id int, date date", "date", "month")
    num_appends = COMPACTION_MIN_FOLDERS + 3
    for n in range(1, num_appends + 1):
        with warehouse.update() as txn:
            txn.append(versioned_table, notes((n, "a")))
            txn.append(
                partitioned_table,
                frame(partitioned_table.schema, [(n, day("2025-01-15"))]),
            )
            txn.append(NOTES, notes())
        assert (
            max(map(len, warehouse.latest().listing().values()))
            < COMPACTION_MIN_FOLDERS
        )
    assert (
        warehouse.latest().paths(NOTES) == []
        and warehouse.read(partitioned_table).count() == num_appends
    )
    assert collect_sorted_rows(
        warehouse.latest().added_since(versioned_table, 5), "id"
    ) == [(n,) for n in range(6, num_appends + 1)]


def test_amending_keyed_table_writes_only_deltas_until_compaction(warehouse):
    table = Table("keyed", NOTES.schema, key="id")
    expected = dict.fromkeys(range(50), "old")
    with warehouse.update() as txn:
        txn.append(table, notes(*expected.items(), (0, "copy")))
    initial_paths = warehouse.latest().paths(table)
    for n in range(CHANGE_MERGE_MIN_FOLDERS + 1):
        assert warehouse.latest().paths(table) == initial_paths
        with warehouse.update() as txn:
            txn.amend(
                table, notes((n % 3, str(n)), (39 + n, "back")), notes((40 + n, None))
            )
        expected |= {n % 3: str(n), 39 + n: "back"}
        del expected[40 + n]
        assert collect_sorted_rows(warehouse.read(table)) == sorted(expected.items())
    assert len(warehouse.latest().paths(table.changes)) == 1


def test_each_channel_fetches_only_its_unconfirmed_notices(spark, warehouse):
    def enqueue_notices(source_id):
        notices = [
            {"kind": channel, "source_id": source_id, "channel": channel}
            for channel in ("chat", "mail")
        ]
        with warehouse.update() as txn:
            txn.append(OUTBOX, frame(OUTBOX.schema, notices).coalesce(1))

    enqueue_notices("1")
    first_chat_batch = fetch_notices(warehouse, "chat")
    failed_mail_batch = fetch_notices(warehouse, "mail")
    enqueue_notices("2")
    with warehouse.update() as concurrent_txn:
        concurrent_txn.append(NOTES, notes((1, "a")))
        confirm_notices(warehouse, "chat", first_chat_batch.receipt)
    reopened_warehouse = Warehouse(spark, warehouse.root.path)
    second_chat_batch = fetch_notices(reopened_warehouse, "chat")
    retried_mail_batch = fetch_notices(reopened_warehouse, "mail")
    assert (
        collect_sorted_rows(second_chat_batch.notices, "source_id") == [("2",)]
        and len(second_chat_batch.notices.inputFiles()) == 1
    )
    assert (
        collect_sorted_rows(retried_mail_batch.notices)[:1]
        == collect_sorted_rows(failed_mail_batch.notices)
        and retried_mail_batch.notices.count() == 2
    )
    for receipt in (second_chat_batch.receipt, first_chat_batch.receipt):
        confirm_notices(reopened_warehouse, "chat", receipt)
        assert fetch_notices(reopened_warehouse, "chat").notices.count() == 0
    with pytest.raises(ValueError, match="receipt"):
        confirm_notices(reopened_warehouse, "mail", retried_mail_batch.receipt + 1)
    assert warehouse.read(OUTBOX).count() == 4


@settings(max_examples=6, deadline=None, database=None)
@given(
    texts=st.lists(
        st.none() | st.text(',"\\\r\n\t #яa', max_size=6) | st.text(), min_size=60
    )
)
@example(
    texts=[
        None,
        "",
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "\r\n",
        "\n",
        " ",
        " a ",
        "null",
        "\\N",
        "\0",
        "﻿a",
    ]
)
@example(
    texts=['"\0', 'say "x"\0 more', *map("".join, product('",\0\\\r\n a', repeat=3))]
)
def test_csv_round_trip_preserves_all_values(spark, texts):
    table = Table(
        "export",
        "first string, time timestamp_ntz, number double, last string",
        format="csv",
    )
    rows = [(text, at("2025-03-09 02:30:00.000001"), 1e-7 / 3, text) for text in texts]
    warehouse = Warehouse.scratch(spark)
    with warehouse.update() as txn:
        txn.append(table, frame(table.schema, rows))
    assert collect_sorted_rows(warehouse.read(table)) == sort_rows(rows)


def test_ordered_table_is_sorted_across_files(spark, warehouse, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = Table("sorted", "id bigint", order=("-id",), format="csv")
    with warehouse.update() as txn:
        txn.append(table, spark.range(100))
    files = sorted(
        Path(warehouse.latest().paths(table)[0].removeprefix("file:")).glob("*.csv")
    )
    assert len(files) > 1
    assert [
        int(line) for file in files for line in file.read_text().split()[1:]
    ] == list(range(99, -1, -1))
