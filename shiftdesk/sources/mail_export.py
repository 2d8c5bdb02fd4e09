"""Reader for mail exports: JSON Lines with one message per line, partitioned by mail folder (`folder=Inbox`)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftdesk.functions.json_text import is_json
from shiftdesk.operators.relational import with_columns_once
from shiftdesk.sources.schemas import SCHEMAS

_REQUIRED_FIELDS = ("message_id", "folder", "sent_at")


class MailExport(NamedTuple):
    """The parsed `messages` of an export, and its corrupt records (`broken`) as (`file_path`, `line`)."""

    messages: DataFrame
    broken: DataFrame


def read_mail_export(
    spark: SparkSession, path: str, folder: str | None = None
) -> MailExport:
    """Parse a mail export, optionally restricted to one mail folder.

    A line is corrupt if it is not exactly one JSON value, does not match the schema, or lacks an ID, folder or timestamp.
    """
    if folder is None:
        raw_df = spark.read.text(path, recursiveFileLookup=True)
    else:
        raw_df = (
            spark.read.schema("value string, folder string")
            .text(path)
            .where(F.col("folder") == folder)
        )
    lines_df = raw_df.select("_metadata.file_path", F.col("value").alias("line")).where(
        F.col("line") != ""
    )
    parsed = F.from_json(
        "line",
        f"{SCHEMAS['messages']}, unparsed string",
        {"columnNameOfCorruptRecord": "unparsed"},
    )
    records_df = with_columns_once(lines_df, message=parsed)
    is_valid = is_json(F.col("line")) & F.col("message.unparsed").isNull()
    for name in _REQUIRED_FIELDS:
        is_valid &= F.col("message")[name].isNotNull()
    return MailExport(
        messages=records_df.where(is_valid).select("message.*").drop("unparsed"),
        broken=records_df.where(~is_valid).select("file_path", "line"),
    )
