"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output, and the table directory, from which it may read labels
or a benchmark. All stages except the last preserve the input columns. Edge cases are handled as documented by each
stage's operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftdesk.llm.bpe import encode_and_verify
from shiftdesk.llm.decontamination import drop_contaminated
from shiftdesk.llm.line_dedup import remove_repeated_lines
from shiftdesk.llm.queries import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    read_documents,
    read_table,
    load_byte_tokenizer,
)
from shiftdesk.llm.simhash import drop_near_duplicates
from shiftdesk.session import make_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`. Null text is treated as empty."""
    return docs.where(
        fit_quality_model(spark, sf_dir).score(F.col("text").cast("string"))
        >= QUALITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and recompute `n_chars`. Drop documents this leaves blank."""
    has_removed_lines = F.size("removed_lines") > 0
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        new_n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars",
            F.when(has_removed_lines, new_n_chars).otherwise(F.col("document.n_chars")),
        )
    deduped_df = remove_repeated_lines(docs).where(
        ~has_removed_lines | F.col("text").rlike(r"\S")
    )
    return deduped_df.select(document.alias("document")).select("document.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash near-duplicate cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the benchmark in `sf_dir`, or its remainder after line deduplication.

    Null and empty texts never match.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    original_df = read_documents(spark, sf_dir)
    return drop_contaminated(docs, benchmark_df, originals=original_df)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and token count, with digests that verify the encode/decode round trip.

    Null text produces no tokens. The output has one row per input row.
    """
    encoded_df = encode_and_verify(docs, load_byte_tokenizer())
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        "decoded_sha256",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output to shared scratch space as Parquet."""
    docs = read_documents(spark, sf_dir)
    output_dir = make_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = read_table(spark, output_dir, name)
    return docs
