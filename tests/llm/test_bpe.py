"""Tests that compare pre-tokenisation with the reference regex and BPE with tiktoken."""

import hashlib
import os
import struct
import tracemalloc
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftdesk.llm import bpe, queries
from shiftdesk.llm.pretokenize import Pretokenizer
from shiftdesk.llm.texts import TextBatch
from tests.llm.corpora import documents, make_random_text, load_sample_documents
from tests.support.frames import frame, sort_rows, collect_sorted_rows

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_byte_tokenizer()


@pytest.fixture(scope="module")
def library():
    ranks = bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_VOCAB_FILE)
    )
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(letters)
        for length in range(6)
        for letters in product("'srel1! \n", repeat=length)
    ]
    batch = TextBatch.of(pa.array(texts))
    offsets = Pretokenizer().piece_offsets(batch)
    pieces = [piece.decode() for piece in batch.cut(offsets[:-1], offsets[1:])]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.text() | st.text("'stmdrevl .\t\n\r  \x1c\x859٣é字😀"), max_size=5))
def test_arbitrary_texts_match_tiktoken_and_round_trip(tokenizer, library, texts):
    ids = tokenizer.encode(TextBatch.of(pa.array(texts, pa.string())))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_arrow().to_pylist() == [
        text.encode() for text in texts
    ]


def test_assigned_unicode_planes_and_long_pieces_match_tiktoken(tokenizer, library):
    code_points = [*range(0xD800), *range(0xE000, 0x33500)]
    texts = [
        "".join(f"{chr(code_point)}'s {chr(code_point)}" for code_point in code_points)
    ]
    texts += [
        "a" * 5001,
        " " * 3000 + "x",
        "=-" * 2000,
        "'s" * 2000,
        make_random_text(1, 2000).replace(" ", ""),
        "7" * 49,
    ]
    assert tokenizer.encode(TextBatch.of(pa.array(texts))).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("section_bytes", [1, 7, 64])
def test_encoding_is_independent_of_section_size(
    tokenizer, library, monkeypatch, section_bytes
):
    monkeypatch.setattr(bpe, "SECTION_BYTES", section_bytes)
    texts = [
        "a" * 501,
        " " * 300,
        "." * 777,
        "ha" * 200 + "h",
        "字ごё" * 90,
        make_random_text(2, 300).replace(" ", ""),
    ]
    assert tokenizer.encode(TextBatch.of(pa.array(texts))).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("length", [200, 201])
def test_last_byte_can_change_all_preceding_tokens(monkeypatch, length):
    # In this synthetic vocabulary later pairs merge first, so the whole piece is merged from right to left.
    monkeypatch.setattr(bpe, "SECTION_BYTES", 10)
    letters = [chr(0x100 + i).encode() for i in range(length)]
    pairs = [first + second for first, second in zip(letters, letters[1:])]
    tokens = [*(bytes([byte]) for byte in range(256)), *letters, *reversed(pairs)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    text = b"".join(letters).decode()
    reference = tiktoken.Encoding(
        "pairs", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert bpe.Tokenizer(ranks).encode(TextBatch.of(pa.array([text]))).to_pylist() == [
        reference.encode_ordinary(text)
    ]


def test_peak_memory_is_bounded_for_single_10_mb_piece(tokenizer):
    texts = TextBatch.of(pa.array(["unbroken" * (10 << 17)]))
    tracemalloc.start()
    try:
        ids = tokenizer.encode(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 30 * len(texts.data)
    assert tokenizer.decode(ids).data.tobytes() == texts.data.tobytes()


def test_edge_case_rows_round_trip(tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, make_random_text(1, 300_000)),
    ]
    decoded_df = bpe.decode(bpe.encode(documents(rows), tokenizer), tokenizer)
    assert collect_sorted_rows(decoded_df) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )
    assert (
        collect_sorted_rows(bpe.decode(bpe.encode(documents([]), tokenizer), tokenizer))
        == []
    )
    null_ids_df = frame("doc_id long, ids array<int>", [(1, None), (2, [None])])
    assert collect_sorted_rows(bpe.decode(null_ids_df, tokenizer)) == [
        (1, b""),
        (2, b""),
    ]


def test_offsets_match_token_byte_positions(tokenizer, library):
    rows = [(1, "They're naïve,  字 and\n"), (2, ""), (3, "two words")]
    for (_, text), (_, ids, offsets) in zip(
        rows, collect_sorted_rows(bpe.encode(documents(rows).coalesce(1), tokenizer))
    ):
        token_bytes = [
            text.encode()[start:end]
            for start, end in zip(offsets, [*offsets[1:], None])
        ]
        assert token_bytes == library.decode_tokens_bytes(ids)


def test_query_matches_tiktoken_on_sample_data(spark, data_dir, library):
    expected = []
    for doc_id, text in sorted(load_sample_documents(data_dir)):
        ids = library.encode_ordinary(text or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed, (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.byte_bpe_round_trip(spark, data_dir)) == expected
