"""Queries that run each operator on a full table with default settings. Each takes a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftdesk.files import HadoopDirectory
from shiftdesk.llm import bpe
from shiftdesk.llm.decontamination import find_contamination
from shiftdesk.llm.licences import scan_licences, train_licence_model
from shiftdesk.llm.line_dedup import remove_repeated_lines
from shiftdesk.llm.quality import QualityModel, train_quality_model
from shiftdesk.llm.simhash import find_near_duplicate_groups
from shiftdesk.llm.substring_dedup import remove_repeated_windows
from shiftdesk.llm.suffix_dedup import remove_repeats
from shiftdesk.llm.surrogates import replace_entities
from shiftdesk.llm.token_files import read_token_files, write_token_files
from shiftdesk.llm.top_k import quantize_vector, top_inner_products
from shiftdesk.session import make_scratch_path

QUALITY_THRESHOLD = 0.7
QUERY_STRIDE = 50
ROW_GROUP_BYTES = 128 << 20
BYTE_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_VOCAB_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
# Spark config key for the secret used to generate PII surrogates. The demo key is public and offers no protection.
SURROGATE_KEY_SETTING = "spark.shiftdesk.surrogates.secret"
DEMO_SECRET_KEY = "trial"


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans of 100 bytes or more that duplicate earlier text, returning counts and a digest of the remainder."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted class and whether its label was held out from training."""
    score = fit_quality_model(spark, folder).score("text")
    scored = read_documents(spark, folder).select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Match each benchmark item to the documents that contain at least 80% of its five-word shingles."""
    return find_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines that span at least three lines or contain a long or frequent line."""
    cleaned = remove_repeated_lines(
        read_documents(spark, folder).select("doc_id", "text")
    )
    counts = F.size("removed_lines").alias("n_removed"), F.size("removed_runs").alias(
        "n_runs"
    )
    return cleaned.select("document.doc_id", "n_lines", *counts, "text")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    encoded = bpe.encode_and_verify(
        read_documents(spark, folder), load_byte_tokenizer()
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        "decoded_sha256",
    )


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantised inner product, excluding itself."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize_vector("embedding").alias("vector")
    )
    return top_inner_products(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove words covered by duplicate 35-word windows, returning counts and a digest of the remaining text."""
    return remove_repeated_windows(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence family, predicted by a classifier and confirmed by template matching."""
    documents = read_documents(spark, folder)
    return scan_licences(documents, train_licence_model(documents))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance at most 3)."""
    groups = find_near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in each document with surrogate values."""
    return replace_entities(
        read_documents(spark, folder),
        spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SECRET_KEY),
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, token count and token id checksum."""
    output_path = make_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"),
        output_path,
        load_word_tokenizer(),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_path, packed=True).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table. A single small file is read by one task, so it is repartitioned to use all cores."""
    documents = read_table(spark, folder, "documents")
    if (
        HadoopDirectory(spark, folder).size("documents.parquet") < ROW_GROUP_BYTES
        and len(documents.inputFiles()) == 1
    ):
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def fit_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the labels in `folder`, holding out a quarter of them for evaluation."""
    labels = read_table(spark, folder, "labels").where(~_is_held_out())
    return train_quality_model(read_table(spark, folder, "documents"), labels)


def load_byte_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual byte-level BPE tokenizer from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return bpe.Tokenizer(
        bpe.read_ranks(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_VOCAB_FILE)
        )
    )


def load_word_tokenizer(folder: str | None = None) -> Tokenizer:
    """Load the BPE tokenizer with end-of-word markers from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Tokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCAB_FILE)
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, span: acc + span["length"]
    )
