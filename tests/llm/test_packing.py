"""Tests for tokenization and best-fit sequence packing."""

import math
import os
import struct
from collections import defaultdict
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from techtide.llm import queries
from techtide.llm.packing import BestFitPacker, assemble_sequences, pack_pieces
from techtide.llm.tokenization import load_encoder, tokenize_into_pieces
from tests.comparison import rows
from tests.llm.corpora import (
    add_conflicting_columns,
    make_documents,
    random_text,
    read_table_rows,
    table,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def tokenizer_file(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(
    tokenizer: Tokenizer, doc_id: int, text: str | None, max_length: int
) -> list[tuple]:
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    pieces = [
        (start, ids[start : start + max_length])
        for start in range(0, len(ids), max_length)
    ]
    return [
        (
            doc_id,
            start // max_length,
            start,
            len(piece),
            struct.pack(f"<{len(piece)}I", *piece),
        )
        for start, piece in pieces
    ]


def validate_and_count_sequences(placements: list[tuple], capacity: int) -> int:
    """Count sequences in ``(sequence_id, offset, length)`` rows; assert no gap, overlap or overflow."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@given(st.integers(1, 70), st.lists(st.integers(0, 1000), max_size=80))
def test_packer_selects_best_fit_sequence(capacity, raw_lengths):
    packer = BestFitPacker(capacity)
    remaining = defaultdict(lambda: capacity)
    for length in (raw_length % capacity + 1 for raw_length in raw_lengths):
        best_fit_space = min(
            (space for space in remaining.values() if space >= length), default=capacity
        )
        sequence_id, offset = packer.place(length)
        assert (remaining[sequence_id], offset) == (
            best_fit_space,
            capacity - best_fit_space,
        )
        remaining[sequence_id] -= length


@pytest.fixture(scope="module")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


@settings(deadline=None, database=None, max_examples=500)
@given(
    text=st.text(st.characters(max_codepoint=0x520) | st.sampled_from("aSs' .,!<\n"))
)
def test_per_word_encoding_matches_tokenizer(word_tokenizer, text):
    ids = word_tokenizer.encode(text, add_special_tokens=False).ids
    for _ in ("new", "remembered"):
        assert load_encoder(tokenizer_file()).encode([text]) == [
            struct.pack(f"<{len(ids)}I", *ids)
        ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_pieces_match_reference_tokenizer(spark, name):
    edge_cases = ["", None, " \n", "It's é ́x ΟΔΟΣ İ\xa0ß 42<|endoftext|>\x00🙂 '\ts"]
    records = list(enumerate([*edge_cases, "x" * 300, random_text(1, 20_000)]))
    path = tokenizer_file(name)
    result_df = tokenize_into_pieces(
        make_documents(spark, records), path, end_id=1, max_length=16
    )
    tokenizer = Tokenizer.from_file(path)
    assert rows(result_df) == [
        piece for row in records for piece in reference_pieces(tokenizer, *row, 16)
    ]


def test_longer_pieces_are_placed_first(spark):
    pieces_df = table(
        spark,
        [(n, 0, length) for n, length in enumerate([3, 3, 4, 6, 7, 7])],
        PIECES_SCHEMA,
    )
    packed_df = pack_pieces(pieces_df, 10).select("sequence_id", "offset", "length")
    assert validate_and_count_sequences(rows(packed_df), 10) == 3


def test_duplicate_rows_are_all_packed_and_distributed_across_shards(spark):
    pieces_df = add_conflicting_columns(
        table(spark, [(None, 0)] * 900, "doc_id long, piece int")
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("length", pieces_df.piece + 2), 10, shard_pieces=100
    )
    placements = rows(packed_df.select("sequence_id", "offset", "length"))
    assert packed_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert len(placements) == 900
    assert validate_and_count_sequences(placements, 10) < 180 + 9
    assert len({sequence_id >> 32 for sequence_id, _, _ in placements}) == 9


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(table(spark, [(1, 0, length)], PIECES_SCHEMA), 10)


def test_assembled_sequences_contain_piece_token_ids(spark):
    docs_df = make_documents(spark, [(n, random_text(n, n)) for n in range(12)])
    pieces_df = tokenize_into_pieces(docs_df, tokenizer_file(), end_id=1, max_length=16)
    packed_df = pack_pieces(pieces_df, 16)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_packed_sequences_query_is_near_optimal(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = [
        (*piece[:4], crc32(piece[4]))
        for row in read_table_rows(small_dir, "documents")
        for piece in reference_pieces(tokenizer, row["doc_id"], row["text"], 4096)
    ]
    actual = rows(queries.packed_sequences(spark, small_dir))
    assert [row[:5] for row in actual] == sorted(expected)
    lower_bound = math.ceil(sum(row[3] for row in actual) / 4096)
    assert (
        validate_and_count_sequences([(row[5], row[6], row[3]) for row in actual], 4096)
        <= lower_bound + 1
    )
