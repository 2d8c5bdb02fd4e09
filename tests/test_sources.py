"""Tests for reading source tables, exports, chat polls and XLSX files. All malformed input is synthetic."""

import json
import random
from decimal import Decimal
from types import SimpleNamespace
from zipfile import BadZipFile

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.pandas.types import from_arrow_schema

from shiftdesk.plans.extracts.jobs import (
    PULL_LOG,
    RowCountMismatchError,
    extract_tables,
    land_pull,
    read_landed_pulls,
    get_landing_table,
)
from shiftdesk.plans.extracts.queries import NEWLY_LOADED_FACTS
from shiftdesk.plans.mail.jobs import (
    BROKEN_EXPORT_LINES,
    LANDED_MESSAGES,
    import_mail_export,
)
from shiftdesk.plans.mail.traffic import flatten_messages
from shiftdesk.session import get_shared_dir
from shiftdesk.sinks.table import Table
from shiftdesk.sources.chat import (
    parse_chat_updates,
    get_latest_update,
    unreadable_polls,
)
from shiftdesk.sources.parameters import MissingParameterError, inline_parameters
from shiftdesk.sources.splitting import build_quantile_query, build_range_predicates
from shiftdesk.sources.tables import FileSource, JdbcSource, SchemaMismatchError
from shiftdesk.stores import make_filesystem_factory
from tests.support.frames import (
    InMemorySource,
    make_arrow_table,
    at,
    day,
    frame,
    lookup,
    collect_sorted_rows,
)
from tests.support.samples import (
    RULES,
    make_queue_fact,
    make_incident,
    mail,
    poll,
    make_raw_poll,
    read_sheets,
    make_snapshot,
    make_workbook,
)


def test_extract_overwrites_landing_table_unless_row_counts_mismatch(
    warehouse, monkeypatch
):
    extract_tables(InMemorySource(desk_rules=RULES), warehouse, ["desk_rules"])
    extract_tables(InMemorySource(desk_rules=RULES[:2]), warehouse, ["desk_rules"])
    original_write = Table.write
    monkeypatch.setattr(
        Table, "write", lambda table, df, path: original_write(table, df.limit(1), path)
    )
    with pytest.raises(RowCountMismatchError):
        extract_tables(InMemorySource(desk_rules=RULES), warehouse, ["desk_rules"])
    assert (
        collect_sorted_rows(warehouse.read(get_landing_table("desk_rules")))
        == RULES[:2]
    )


def test_extract_raises_on_schema_mismatch(spark, warehouse, tmp_path):
    frame("seq string, entry string", [("1", "a")]).write.parquet(
        f"{tmp_path}/desk_rules.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="list_name"):
        extract_tables(FileSource(spark, str(tmp_path)), warehouse, ["desk_rules"])


def test_extract_reads_json_source_and_validates_schema(spark, warehouse, tmp_path):
    rows = [make_incident(1, "2025-01-10 09:00", worst_sl=1), make_incident(2, None)]
    (tmp_path / "incidents.json").write_text(
        "\n".join(json.dumps(row, default=str) for row in rows)
    )
    (tmp_path / "desk_rules.json").write_text('{"seq": 1, "list": "allow"}')
    extract_tables(FileSource(spark, str(tmp_path), "json"), warehouse, ["incidents"])
    assert collect_sorted_rows(
        warehouse.read(get_landing_table("incidents"))
    ) == collect_sorted_rows(frame("incidents", rows))
    with pytest.raises(SchemaMismatchError, match="list"):
        extract_tables(
            FileSource(spark, str(tmp_path), "json"), warehouse, ["desk_rules"]
        )


@pytest.mark.parametrize(
    "entry", ["report", "x' OR 'a' = 'a", "{desk_rules} :lowest --", None]
)
def test_query_parameters_prevent_sql_injection(entry):
    rules = [*RULES, (9, "{a :b}", entry, 2)]
    statement = "SELECT seq FROM desk_rules WHERE list_name = '{a :b}' AND entry = :entry AND seq > 0-:lowest -- :not"
    params = {"entry": entry, "lowest": -3}
    expected = [(9,)] if entry else []
    assert (
        collect_sorted_rows(InMemorySource(desk_rules=rules).query(statement, params))
        == expected
    )
    connection = duckdb.connect().register(
        "desk_rules", make_arrow_table("desk_rules", rules)
    )
    assert connection.sql(inline_parameters(statement, params)).fetchall() == expected
    with pytest.raises(ValueError, match="literal"):
        inline_parameters(statement, params | {"entry": "\\' OR 1 = 1"})


def test_rerun_or_failed_pull_does_not_affect_other_pulls(warehouse):
    source = InMemorySource(desk_rules=RULES)
    statement = "SELECT seq, 1 / (seq - :bad) AS x FROM desk_rules WHERE seq <= :until"
    for pull_no, until in ((1, 1), (2, 5), (2, 2)):
        land_pull(
            source, warehouse, "rules", pull_no, statement, {"until": until, "bad": 0}
        )
    listing_before = warehouse.latest().listing()
    with pytest.raises(MissingParameterError, match="bad"):
        land_pull(source, warehouse, "rules", 3, statement, {"until": 9})
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        land_pull(source, warehouse, "rules", 2, statement, {"until": 9, "bad": 3})
    assert warehouse.latest().listing() == listing_before
    assert collect_sorted_rows(
        read_landed_pulls(warehouse, "rules"), "pull_no", "seq"
    ) == [(1, 1), (2, 1), (2, 2)]
    assert lookup(warehouse.read(PULL_LOG), "pull_no", "parameters", "landed_rows")[
        2
    ] == ('{"bad": 0, "until": 2}', 2)


def test_pull_bounds_are_pushed_down_to_scan(spark, data_dir):
    df = FileSource(spark, data_dir).query(
        NEWLY_LOADED_FACTS, {"after": at("2025-01-20"), "until": None}
    )
    assert (
        "GreaterThan(loaded_at,2025-01-20"
        in df._jdf.queryExecution().executedPlan().toString()
    )


def test_filesystem_factory_uses_hadoop_s3a_config_and_rejects_unknown_schemes():
    # Dummy credentials.
    hadoop_conf = {
        "fs.s3a.access.key": "made-up",
        "fs.s3a.secret.key": "made-up",
        "fs.s3a.endpoint.region": "eu-west-1",
    }
    filesystem, root = make_filesystem_factory(
        "s3a://bucket/drop%20folder", hadoop_conf.get
    )()
    assert (filesystem.type_name, filesystem.region, root) == (
        "s3",
        "eu-west-1",
        "bucket/drop folder",
    )
    with pytest.raises(ValueError, match="not to ftp"):
        make_filesystem_factory("ftp://host/folder", hadoop_conf.get)


def test_json_export_is_read_with_nested_schema(spark, tmp_path):
    (tmp_path / "issues.json").write_text(
        json.dumps(make_snapshot(1, "BI-1", says=["hi"]) | {"extra": 1}, default=str)
    )
    issues_df = FileSource(spark, str(tmp_path), "json")["issues"]
    actual = collect_sorted_rows(
        issues_df, "fetched_at", "issue.status.name", "comments.body"
    )
    assert actual == [(at("2025-01-10 09:00"), "Open", ["hi"])]


@pytest.mark.parametrize(
    "values",
    [
        [-5, 0, 3, 3, 90],
        [1, 2],
        [day("2025-01-01"), day("2025-01-02"), day("2025-03-01")],
        [at("2025-01-01 10:00:00.5"), at("2025-01-01 10:00:01"), at("2025-01-09")],
        ["a", "b' OR 'a' = 'a", "c\\", "d"],
        [Decimal("-0.5"), Decimal("1.25")],
    ],
)
def test_range_predicates_match_each_row_exactly_once(values):
    connection = duckdb.connect().register(
        "items", pa.table({"value": [None, *values]})
    )
    predicates = build_range_predicates(
        ["value"],
        connection.sql(build_quantile_query("items", ["value"], 4)).fetchall(),
    )
    partitions = [
        connection.sql(f"FROM items WHERE {predicate}").fetchall()
        for predicate in predicates
    ]
    assert len(partitions) > 1
    assert [value for partition in partitions for (value,) in partition] == [
        None,
        *values,
    ]


@pytest.fixture
def stand_in(spark, monkeypatch):
    """Mock JDBC reads with in-process DuckDB. `fetched` holds the per-partition row counts of the latest read."""
    database = SimpleNamespace(connection=duckdb.connect(), fetched=[])

    def fake_jdbc(reader, url, table, predicates=None):
        statements = (
            f"SELECT * FROM {table} WHERE {predicate}"
            for predicate in predicates or ["true"]
        )
        partitions = [
            database.connection.sql(statement).to_arrow_table()
            for statement in statements
        ]
        database.fetched = [len(partition) for partition in partitions]
        schema = from_arrow_schema(partitions[0].schema, prefer_timestamp_ntz=True)
        return spark.createDataFrame(pa.concat_tables(partitions), schema)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    return database


def test_jdbc_table_is_range_partitioned_and_cast_to_declared_schema(spark, stand_in):
    source_rows = [(3, seq, "lexicon", "report") for seq in (1, 2, 3, 1_000)]
    table = make_arrow_table(
        "WEIGHT int, SEQ int, LIST_NAME string, ENTRY string", source_rows
    )
    stand_in.connection.register("desk_rules", table)
    rules_df = JdbcSource(
        spark, {"url": "jdbc:none:"}, 2, {"desk_rules": ["seq"]}
    ).checked("desk_rules")
    assert stand_in.fetched == [2, 2]
    assert (rules_df.dtypes, collect_sorted_rows(rules_df)) == (
        frame("desk_rules").dtypes,
        [(*row[1:], row[0]) for row in source_rows],
    )


def test_pull_partitions_are_disjoint_complete_and_balanced_on_skewed_column(
    spark, warehouse, stand_in
):
    rng = random.Random(1)
    date_ids = rng.choices([None, 1, 2, 7, 10**15], [2, 1, 1, 12, 1], k=4_000)
    facts = [
        make_queue_fact(
            30 - i % 2, rng.choice([None, 1, 2]), rng.randrange(900), answered=i
        )
        | {"date_id": date_id}
        for i, date_id in enumerate(date_ids)
    ]
    stand_in.connection.register("fact_queue", make_arrow_table("fact_queue", facts))
    source = JdbcSource(spark, {"url": "jdbc:none:"}, 8)
    bounds = {"after": at("2025-01-30"), "until": None}
    land_pull(
        source, warehouse, "facts", 1, f"{NEWLY_LOADED_FACTS} -- a comment", bounds
    )
    assert (
        len(stand_in.fetched) == 8
        and max(stand_in.fetched) - min(stand_in.fetched) <= 6
    )
    assert collect_sorted_rows(
        read_landed_pulls(warehouse, "facts").drop("pull_no")
    ) == collect_sorted_rows(frame("fact_queue", facts[::2]))


def test_jdbc_query_uses_explicit_inferred_or_no_partition_columns(spark, stand_in):
    stand_in.connection.register("desk_rules", make_arrow_table("desk_rules", RULES))
    source = JdbcSource(spark, {"url": "jdbc:none:"}, 4)
    statement = "SELECT * FROM desk_rules WHERE seq > :last"
    cases = [
        (None, 0, [2, 2, 2, 2]),
        (["weight"], 0, [6, 2]),
        ([], 0, [8]),
        (None, 7, [1]),
        (None, 8, [0]),
    ]
    for split_by, last_seq, expected_sizes in cases:
        source.query(statement, {"last": last_seq}, split_by)
        assert stand_in.fetched == expected_sizes
    with pytest.raises(ValueError, match="plain names"):
        source.query(statement, {"last": 0}, ["seq; DROP TABLE desk_rules"])


def test_jdbc_source_repr_hides_credentials(spark):
    # Dummy URL and password.
    assert "made-up-secret" not in repr(
        JdbcSource(spark, {"url": "jdbc:none:", "password": "made-up-secret"})
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_mail_import_deduplicates_messages_and_quarantines_malformed_lines(
    warehouse, tmp_path
):
    attachments = [{"filename": "a", "content": "AAEC"}, {"filename": None}]
    first = json.dumps(
        mail(
            1,
            "",
            "две\r\nстроки",
            "2025-01-10 09:00:00.000123",
            attachments=attachments,
        ),
        default=str,
    )
    second = json.dumps(mail(2, None, folder="Junk", sender_type="EX"), default=str)
    malformed_lines = sorted(
        [
            '{"message_id": "three"}',
            '{"message_id": 4, "subj',
            "{}",
            first + second,
            first + second[:30],
        ]
    )
    for folder, lines in {
        "Inbox": [first, *malformed_lines, first],
        "Junk": [second],
    }.items():
        (tmp_path / f"export/folder={folder}").mkdir(parents=True)
        (tmp_path / f"export/folder={folder}/mail.json").write_text("\n".join(lines))
    import_mail_export(f"{tmp_path}/export", warehouse, "Junk")
    assert collect_sorted_rows(warehouse.read(LANDED_MESSAGES), "message_id") == [(2,)]
    import_mail_export(f"{tmp_path}/export", warehouse)
    assert warehouse.read(LANDED_MESSAGES).count() == 2
    assert collect_sorted_rows(
        flatten_messages(warehouse.read(LANDED_MESSAGES)).drop("folder", "recipients")
    ) == [
        (
            1,
            at("2025-01-10 09:00:00.000123"),
            "ann@corp.example",
            "",
            "две\r\nстроки",
            ["a", None],
            3,
        ),
        (2, at("2025-01-10 09:00"), None, None, "report report", [], 0),
    ]
    assert collect_sorted_rows(warehouse.read(BROKEN_EXPORT_LINES), "line") == [
        (line,) for line in malformed_lines
    ]


def test_chat_parsing_skips_malformed_polls_and_keeps_first_delivery():
    mixed_elements = '[5, {"update_id": "4"}, {"update_id": 4.5}, null, {"update_id": 3, "message": "gone"}]'
    double_encoded = json.dumps(
        [json.dumps({"update_id": 11}), "\\", json.dumps({"update_id": 12})]
    )
    messages_df = frame(
        "messages",
        [
            poll(1, {1: "again"}, "2025-01-10 10:00"),
            poll(2, {1: "первый", 2**40: None}),
            make_raw_poll(3, f'{{"result": {mixed_elements}}}'),
            make_raw_poll(4, '{"result": [{"update_id": 8}, {"upd'),
            make_raw_poll(5, '{"result": [{"update_id": 9}]} and more'),
            make_raw_poll(6, '{"ok": false, "result": "error"}'),
            make_raw_poll(7, '[{"result": [{"update_id": 10}]}]'),
            make_raw_poll(8, None),
            make_raw_poll(9, f'{{"result": {double_encoded}}}'),
            make_raw_poll(10, r'{"result": ["{\u0022update_id\u0022: 13}"]}'),
            poll(11, {14: 'a "quote" \\'}),
        ],
    )
    texts = lookup(parse_chat_updates(messages_df), "update_id", "text")
    assert texts == {1: "первый", 3: None, 14: 'a "quote" \\', 2**40: None}
    assert collect_sorted_rows(unreadable_polls(messages_df), "message_id") == [
        (4,),
        (5,),
        (8,),
    ]
    assert collect_sorted_rows(
        get_latest_update(parse_chat_updates(messages_df)), "next_offset"
    ) == [(2**40 + 1,)]
    assert get_latest_update(parse_chat_updates(frame("messages"))).count() == 0


def test_xlsx_reader_returns_raw_cell_values():
    shared_strings = "<si><t> padded </t></si><si><r><t>two </t></r><r><t>runs</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    rows_xml = """
        <row r="2"><c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="E2" t="s"><v>2</v></c></row>
        <row r="3"><c r="A3"/></row>
        <row><c><v>1.50E2</v></c><c t="e"><f>1/0</f><v>#DIV/0!</v></c><c r="AA4"><v>45662</v></c></row>"""
    assert read_sheets(
        make_workbook({"notes": "", "staff": rows_xml}, shared_strings),
        ["source", "staff"],
    ) == {
        "staff": [
            (2, [None, " padded ", "two runs"]),
            (4, ["1.50E2", "#DIV/0!", *[None] * 24, "45662"]),
        ]
    }


def test_xlsx_reader_raises_on_corrupt_file():
    with pytest.raises(BadZipFile):
        read_sheets(make_workbook({"staff": ""})[:100], ["staff"])
    with pytest.raises(ValueError, match="outside the grid"):
        read_sheets(
            make_workbook({"staff": '<row><c r="ZZZZZZ1"><v>1</v></c></row>'}),
            ["staff"],
        )
