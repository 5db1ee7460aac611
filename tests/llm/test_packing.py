"""Test token pieces against direct tokenizer output, and check sequence packing invariants."""

from __future__ import annotations

import math
import os
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, read_table_rows
from tunemill.llm import queries
from tunemill.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
)
from tunemill.llm.tokens import tokenize_documents


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(
    rows: list[tuple], tokenizer_path: str, max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            piece = token_ids[start : start + max_length]
            pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    return pieces


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, then return their count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = Random(5)
    fragments = [
        *"aZ  \n.,!#'1İΣé́ \x1c\x85語—",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(fragments, k=40))) for n in range(100, 900)),
    ]
    pieces_df = tokenize_documents(
        documents(spark, rows), get_tokenizer_path(name), 1, 50
    )
    assert_same_rows(
        collect_rows(pieces_df), expected_pieces(rows, get_tokenizer_path(name), 50)
    )


def test_uppercase_keeps_combining_marks_that_compose_only_with_lowercase(spark):
    rows = list(
        enumerate(["J\u030c j\u030c", "aW\u030a aw\u030a", "T\u0308e. t\u0308e."])
    )
    pieces_df = tokenize_documents(documents(spark, rows), get_tokenizer_path(), 1, 50)
    assert_same_rows(
        collect_rows(pieces_df), expected_pieces(rows, get_tokenizer_path(), 50)
    )


def test_best_fit_chooses_bin_with_least_remaining_capacity():
    bins, offsets = best_fit_decreasing(np.array([1, 5, 7, 4, 3]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 1, 2, 1, 2], [9, 0, 0, 5, 7])


def test_merges_underfilled_bins_hierarchically_across_groups(spark):
    pieces_df = spark.range(900).selectExpr(
        "1 + id % 40 AS length", "7 AS item", "7 AS offset"
    )
    packed_df = pack_pieces(pieces_df, 1000, group_items=5)
    assert (
        packed_df.columns == ["length", "item", "sequence_id", "offset"]
        and packed_df.count() == 900
    )
    assert validate_and_count_sequences(packed_df, 1000) <= 1.35 * 900 * 20.5 / 1000


@pytest.mark.parametrize("length", ["0", "11", "NULL"])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(spark.sql(f"SELECT int({length}) AS length"), 10)


def test_pieces_round_trip_through_assembled_sequences(spark):
    pieces_df = tokenize_documents(
        documents(spark, EDGE_CASE_ROWS), get_tokenizer_path(), 1, 512
    )
    restored = [
        (doc_id, token_bytes[4 * start : 4 * stop])
        for _, token_bytes, doc_ids, offsets in collect_rows(
            assemble_sequences(pack_pieces(pieces_df, 512))
        )
        for doc_id, start, stop in zip(doc_ids, offsets, [*offsets[1:], 512])
    ]
    expected = expected_pieces(EDGE_CASE_ROWS, get_tokenizer_path(), 512)
    assert_same_rows(restored, [(piece[0], piece[-1]) for piece in expected])


def test_packing_is_near_optimal_on_sample_documents(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (*p[:4], zlib.crc32(p[4]))
        for p in expected_pieces(rows, get_tokenizer_path(), 4096)
    ]
    packed_df = queries.packed_documents(spark, small_dir)
    assert_same_rows([row[:5] for row in collect_rows(packed_df)], expected)
    assert (
        validate_and_count_sequences(packed_df, 4096)
        <= math.ceil(sum(p[3] for p in expected) / 4096) + 1
    )
