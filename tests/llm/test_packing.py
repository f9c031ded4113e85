import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shedflow.llm import decisions, queries
from shedflow.llm.packing import assemble_sequences, pack, pack_sequences, plan_packing
from shedflow.llm.tokenizing import TOKEN_TYPE, Encoder, tokenize
from tests.comparing import assert_same_rows
from tests.llm.samples import make_documents_df, make_df, prose, table

FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000.,'1aZé日😀",
    "  ",
    "'s",
    "'re",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(Path(tokenizer_file).read_text())


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    """Pack the pieces one at a time and return the resulting sequence lengths."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequence_lengths = []
    while large_lengths:
        sequence_lengths.append(large_lengths.pop())
        if paired_length := max(
            (
                length
                for length in large_lengths
                if sequence_lengths[-1] + length <= capacity
            ),
            default=0,
        ):
            large_lengths.remove(paired_length)
            sequence_lengths[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        ):
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sequence_lengths


def get_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sequence lengths from ``(sequence_id, offset, length)`` placements, asserting there are no gaps."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@given(st.lists(st.integers(1, 30), max_size=80))
@settings(deadline=None, database=None, max_examples=300)
def test_histogram_plan_matches_sequential_packing(lengths):
    placements = {
        first_rank
        + n: (
            sequence_id + n // per_sequence,
            offset + n % per_sequence * length,
            length,
        )
        for length, first_rank, n_pieces, sequence_id, per_sequence, offset in plan_packing(
            Counter(lengths), 30
        )
        for n in range(n_pieces)
    }
    assert [placements[rank][2] for rank in range(1, len(lengths) + 1)] == sorted(
        lengths
    )
    assert sorted(get_sequence_lengths(list(placements.values()))) == sorted(
        pack_sequentially(lengths, 30)
    )


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(1)
    assert (
        len(
            plan_packing(
                {length: rng.randrange(1, 10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 10_000
    )


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=8)
)
@settings(deadline=None, database=None, max_examples=500)
def test_per_word_encoding_matches_reference_tokenizer(encoder, tokenizer, texts):
    result = [
        ids.tolist()
        for ids in encoder.encode(
            pa.array(batch, pa.binary()) for batch in (texts[:2], texts[2:])
        )
    ]
    assert result == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_rows_round_trip_through_packing(
    spark, many_tasks, tokenizer, tokenizer_file
):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 63),
        (4, " a" * 64),
        (5, "twice"),
        (5, "twice"),
        (None, "no id"),
    ]
    rows.append((6, prose(random.Random(1), 20_000)))
    pieces_df = tokenize(make_documents_df(spark, rows), tokenizer_file, max_length=64)
    packed_df = pack(pieces_df, capacity=64)
    assert_same_rows(
        pack_sequences(pieces_df.selectExpr("*", "0 AS key", "0 AS offset"), 64),
        assemble_sequences(packed_df),
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_TYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = defaultdict(list)
    expected = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.start):
        actual[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    for doc_id, text in rows:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
    assert actual == expected
    assert max(map(len, sequences.values())) == 64


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    ("few", "join"), [(100, "ShuffledHashJoin"), (10, "SortMergeJoin")]
)
def test_sequences_are_unchanged_when_placements_exceed_broadcast_limit(
    spark, monkeypatch, capsys, few, join
):
    rng = random.Random(1)
    lengths = [rng.choice([16, rng.randint(1, 15)]) for _ in range(400)]
    rows = [
        (n, 0, length, rng.randbytes(length * TOKEN_TYPE.itemsize))
        for n, length in enumerate(lengths)
    ]
    pieces_df = make_df(
        spark, rows, "doc_id bigint, piece int, length bigint, ids binary"
    )
    monkeypatch.setattr(decisions, "MAX_BROADCAST_ROWS", few)
    sequences_df = pack_sequences(pieces_df, 16)
    sequences_df.explain()
    assert set(re.findall(r"\w+Join", capsys.readouterr().out)) == {join}
    assert_same_rows(sequences_df, assemble_sequences(pack(pieces_df, 16)))


def test_handles_empty_input_and_rejects_oversized_pieces(spark, tokenizer_file):
    assert all(
        pack_fn(tokenize(make_documents_df(spark, []), tokenizer_file)).isEmpty()
        for pack_fn in (pack, pack_sequences)
    )
    with pytest.raises(ValueError, match="length"):
        pack(
            make_df(spark, [(1, 0, 9)], "doc_id bigint, piece int, length bigint"),
            capacity=8,
        )


def test_corpus_packing_is_near_optimal(spark, data_root, tokenizer):
    data_dir = str(data_root / "sf0.001")
    expected = []
    for doc in table(data_dir, "documents"):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0],
            TOKEN_TYPE,
        )
        starts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids), 2048)]
        for piece, (start, piece_tokens) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                (
                    doc["doc_id"],
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    packed_rows = queries.packed_pieces(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    sequence_lengths = get_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows]
    )
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= sum(sequence_lengths) / 2048 + 2
    )


def test_training_sequences_preserve_all_document_tokens(spark, corpus, tokenizer):
    pieces_by_doc = defaultdict(dict)
    for row in queries.training_sequences(
        queries.read_table(spark, corpus, "documents")
    ).collect():
        token_arrays = np.split(np.frombuffer(row.ids, TOKEN_TYPE), row.offsets[1:])
        for doc_id, piece, ids in zip(
            row.doc_ids, row.pieces, token_arrays, strict=True
        ):
            assert pieces_by_doc[doc_id].setdefault(piece, ids) is ids
    for doc in table(corpus, "documents"):
        ids = np.concatenate(
            [ids for _, ids in sorted(pieces_by_doc.pop(doc["doc_id"]).items())]
        )
        assert ids.tolist() == [
            *tokenizer.encode(doc["text"], add_special_tokens=False).ids,
            0,
        ]
    assert not pieces_by_doc
