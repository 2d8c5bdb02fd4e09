"""Tests for encoding token ids and for writing and reading token files. All corruption is simulated."""

import io
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shiftdesk.llm import queries, rans
from shiftdesk.llm.rans import BLOCK_TOKENS, FrequencyTable
from shiftdesk.llm.texts import TextBatch
from shiftdesk.llm.token_files import (
    CorruptTokenFileError,
    TokenFile,
    verify_token_files,
    serialize_token_file,
    read_token_files,
    write_token_files,
)
from shiftdesk.llm.word_cache import WordCache
from tests.llm.corpora import documents, make_random_text, load_sample_documents
from tests.support.frames import collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_word_tokenizer()


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_skewed_ids(count):
    return (
        np.random.default_rng(count).zipf(1.3, count).clip(0, 49_000).astype(np.uint32)
    )


def reference_decode(block, frequencies, count):
    """Decode a rANS block one id at a time using Python integers."""
    starts, ids = [0, *accumulate(frequencies)], []
    states = np.frombuffer(block, "<u8", rans.NUM_LANES).tolist()
    words = iter(np.frombuffer(block, "<u4", offset=8 * rans.NUM_LANES).tolist())
    for i in range(count):
        quotient, slot = divmod(states[i % rans.NUM_LANES], rans.SCALE)
        ids.append(int(np.searchsorted(starts, slot, "right")) - 1)
        state = frequencies[ids[-1]] * quotient + slot - starts[ids[-1]]
        states[i % rans.NUM_LANES] = (
            state if state >= 2**31 else state << 32 | next(words)
        )
    assert states == [2**31] * rans.NUM_LANES and next(words, None) is None
    return ids


@pytest.mark.parametrize(
    "count", [1, 63, 64, 65, BLOCK_TOKENS - 1, BLOCK_TOKENS, 2 * BLOCK_TOKENS + 1]
)
def test_blocks_decode_together_and_independently(count):
    for ids in (
        make_skewed_ids(count),
        np.full(count, 7, np.uint32),
        np.arange(count, dtype=np.uint32),
    ):
        table = FrequencyTable.of(ids)
        blocks = table.encode(ids)
        assert table.shares.sum() == rans.SCALE and np.array_equal(
            table.decode(blocks, count), ids
        )
        for block, block_ids in zip(
            blocks, np.split(ids, range(BLOCK_TOKENS, count, BLOCK_TOKENS)), strict=True
        ):
            assert np.array_equal(table.decode([block], len(block_ids)), block_ids)


def test_reference_decoder_consumes_entire_block():
    ids = make_skewed_ids(3_001) % 300
    table = FrequencyTable.of(ids)
    assert (
        reference_decode(*table.encode(ids), table.shares.tolist(), len(ids))
        == ids.tolist()
    )


def test_encoded_size_is_close_to_entropy():
    ids = make_skewed_ids(8 * BLOCK_TOKENS)
    counts = np.unique(ids, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert (
        entropy_bytes
        < sum(map(len, FrequencyTable.of(ids).encode(ids)))
        < 1.02 * entropy_bytes
    )


def test_corruption_is_detected_and_other_blocks_stay_readable():
    ids = make_skewed_ids(2 * BLOCK_TOKENS)
    content = b"".join(
        serialize_token_file(
            pa.table(
                {"doc_id": [5], "ids": pa.ListArray.from_arrays([0, len(ids)], ids)}
            )
        )
    )

    def flip_bit(offset):
        return io.BytesIO(
            content[:offset] + bytes([content[offset] ^ 0x10]) + content[offset + 1 :]
        )

    for offset in [
        0,
        9,
        17,
        21,
        25,
        40,
        *random.Random(1).sample(range(len(content)), 10),
    ]:
        with pytest.raises(CorruptTokenFileError):
            TokenFile(flip_bit(offset), "file").ids(0, len(ids))
    with pytest.raises(CorruptTokenFileError, match="cut short"):
        TokenFile(io.BytesIO(content[:-1]), "file").ids(0, len(ids))
    assert np.array_equal(
        TokenFile(flip_bit(len(content) - 999), "file").ids(10, BLOCK_TOKENS),
        ids[10:BLOCK_TOKENS],
    )


EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 .,!?'sStT1éяΣİ中̸́̌<=J\0",
    "<|endoftext|>",
    "'re",
    "word",
]


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_word_cache_matches_full_text_tokenization(tokenizer, texts):
    cache = WordCache(tokenizer, {}, cached_words=30)
    for _ in range(2):
        ids, offsets = cache.encode(TextBatch.of(pa.array(texts)))
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
            encode_text(tokenizer, text) for text in texts
        ]
    assert cache.goes_by_word


def test_punctuation_splitting_matches_tokenizer(tokenizer):
    text = " ".join(f"{chr(code)}., a{chr(code)}!\u0301" for code in range(0x900))
    assert WordCache(tokenizer, {}).encode(TextBatch.of(pa.array([text])))[
        0
    ].tolist() == encode_text(tokenizer, text)


def test_whitespace_preserving_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    text = " a  b.\n"
    cache = WordCache(tokenizer, {})
    assert (
        cache.encode(TextBatch.of(pa.array([text])))[0].tolist()
        == encode_text(tokenizer, text)
        and not cache.goes_by_word
    )


@pytest.mark.parametrize("added", ["new york", "etc."])
def test_added_token_spanning_words_is_not_split(added):
    tokenizer = queries.load_word_tokenizer()
    text = "new cars. etc and york, new york etc."
    tokenizer.add_tokens([added])
    assert WordCache(tokenizer, {}).encode(TextBatch.of(pa.array([text])))[
        0
    ].tolist() == encode_text(tokenizer, text)


def test_write_ignores_tokenizer_truncation_and_padding(spark, tokenizer, tmp_path):
    truncating_tokenizer = queries.load_word_tokenizer()
    text = make_random_text(1, 200)
    truncating_tokenizer.enable_truncation(16)
    truncating_tokenizer.enable_padding(length=4_000)
    write_token_files(
        documents([(1, text)]), f"{tmp_path}/ids", truncating_tokenizer, 1
    )
    assert collect_sorted_rows(read_token_files(spark, f"{tmp_path}/ids")) == [
        (1, 0, [*encode_text(tokenizer, text), 1])
    ]
    assert truncating_tokenizer.truncation["max_length"] == 16


def test_verify_reports_corrupt_blocks_and_missing_or_replaced_files(
    spark, tokenizer, tmp_path
):
    half_block = BLOCK_TOKENS // 2
    output_dir = tmp_path / "ids"
    docs_df = documents([(doc_id, "a " * (half_block - 1)) for doc_id in range(20)])
    write_token_files(
        docs_df, str(output_dir), tokenizer, 1, file_tokens=4 * half_block
    )
    assert collect_sorted_rows(verify_token_files(spark, str(output_dir))) == []
    intact, replaced, corrupted, truncated, missing = sorted(
        output_dir.glob("*.tokens")
    )
    replaced.write_bytes(intact.read_bytes())
    with pytest.raises(Exception, match="not the file that the manifest lists"):
        read_token_files(spark, str(output_dir)).collect()
    corrupted.write_bytes(corrupted.read_bytes()[:-64] + b"\xff" * 64)
    os.truncate(truncated, truncated.stat().st_size - 1)
    missing.unlink()
    assert collect_sorted_rows(verify_token_files(spark, str(output_dir))) == [
        (
            replaced.name,
            "it is not the file that the manifest lists",
            4 * half_block,
            4 * half_block,
            4,
            7,
        ),
        (corrupted.name, "a block is damaged", 10 * half_block, 2 * half_block, 10, 11),
        (truncated.name, "a block is damaged", 14 * half_block, 2 * half_block, 14, 15),
        (missing.name, "it is missing", 16 * half_block, 4 * half_block, 16, 19),
    ]


def test_edge_case_rows_round_trip_in_order_across_files_and_tasks(
    spark, tokenizer, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "no id"),
        (-(2**63), 'a " is the end id'),
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, "Twice.")] * 2,
    ]
    rows += [
        (5, make_random_text(1, 60_000)),
        *((doc_id, make_random_text(doc_id, doc_id)) for doc_id in range(6, 200)),
        (2**63 - 1, "z"),
    ]
    shuffled_df = documents(random.Random(1).sample(rows, len(rows)))
    manifest_df = write_token_files(
        shuffled_df, f"{tmp_path}/ids", tokenizer, 1, file_tokens=9_000
    )
    ids = [[*encode_text(tokenizer, text), 1] for _, text in rows]
    expected = list(
        zip((doc_id for doc_id, _ in rows), accumulate(map(len, ids), initial=0), ids)
    )
    assert (
        collect_sorted_rows(
            read_token_files(spark, f"{tmp_path}/ids", task_tokens=8_000)
        )
        == expected
    )
    sizes = {
        file.name: file.stat().st_size
        for file in Path(tmp_path, "ids").glob("*.tokens")
    }
    assert (
        len(sizes) > 8
        and dict(collect_sorted_rows(manifest_df, "file", "n_bytes")) == sizes
    )
    with pytest.raises(FileExistsError):
        write_token_files(shuffled_df, f"{tmp_path}/ids", tokenizer, 1)
    os.truncate(tmp_path / "ids" / max(sizes), sizes[max(sizes)] - 4)
    with pytest.raises(Exception, match=f"{max(sizes)}: it is cut short"):
        read_token_files(spark, f"{tmp_path}/ids").collect()


def test_duplicate_ids_have_deterministic_order_and_empty_input_round_trips(
    spark, tokenizer, tmp_path
):
    rows = [(1, text) for text in ("a", "b c", "d e f")]
    results = []
    for name, input_rows in {
        "forwards": rows,
        "backwards": rows[::-1],
        "empty": [],
    }.items():
        write_token_files(documents(input_rows), f"{tmp_path}/{name}", tokenizer, 1)
        results.append(
            collect_sorted_rows(read_token_files(spark, f"{tmp_path}/{name}"))
        )
    assert len(results[0]) == 3 and results == [results[0], results[0], []]


def test_query_matches_tokenizer_on_sample_data(spark, data_dir, tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(load_sample_documents(data_dir)):
        ids = np.array([*encode_text(tokenizer, text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_sorted_rows(queries.token_file_round_trip(spark, data_dir)) == expected
    )
