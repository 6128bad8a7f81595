"""Tests for sequence packing: token preservation, deficit round-robin and per-window source mix."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, prose, read_columns
from tests.rows import collect_sorted_rows
from tillhouse.llm import queries, source_queues, tokens
from tillhouse.llm.corpus import EOS_TOKEN_ID, tokenizer_path
from tillhouse.llm.packing import (
    CREDIT_PER_TOKEN,
    DeficitRoundRobin,
    assemble_sequences,
    pack_documents,
    pad_sequences,
)
from tillhouse.llm.source_queues import OWN_QUEUES
from tillhouse.runtime import create_local_dataframe


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def round_robin(sizes: list[int], weights: list[int], window: int) -> list[int]:
    """Simulate deficit round-robin sequentially and return each emitted token's queue index."""
    remaining = list(sizes)
    deficits = [0] * len(sizes)
    emitted = []
    while any(remaining):
        shares = [weight * bool(backlog) for weight, backlog in zip(weights, remaining)]
        shares = shares if any(shares) else list(map(bool, remaining))
        for queue, share in enumerate(shares):
            deficits[queue] += int(
                np.ceil(share / sum(shares) * window * CREDIT_PER_TOKEN)
            )
            count = min(deficits[queue] // CREDIT_PER_TOKEN, remaining[queue])
            deficits[queue] -= count * CREDIT_PER_TOKEN
            remaining[queue] -= count
            emitted += [queue] * count
    return emitted


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 90), st.integers(0, 30)), min_size=1),
    st.integers(1, 20),
)
def test_random_access_schedule_matches_sequential_simulation(queues, window):
    sizes, weights = map(list, zip(*queues))
    schedule = DeficitRoundRobin(sizes, weights, window)
    simulated = np.array(round_robin(sizes, weights, window))
    for queue, size in enumerate(sizes):
        start, _, output = schedule.turns(
            queue, schedule.round_of(queue, np.arange(size))
        )
        assert np.array_equal(
            output + np.arange(size) - start, np.flatnonzero(simulated == queue)
        )


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, corpus_dir, ids_of
):
    pieces = (
        queries.packed_pieces(spark, corpus_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    total_tokens, by_source = 0, defaultdict(list)
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(total_tokens, 4096)
        assert 0 < piece.length <= 4096 - piece.offset
        total_tokens += piece.length
        if piece.start == 0:
            by_source[piece.source].append([])
        by_source[piece.source][-1].append(piece)

    def matches_tokens(doc_pieces: list, ids: list[int]) -> bool:
        ends = np.cumsum([piece.length for piece in doc_pieces]).tolist()
        parts = np.split(np.array(ids, "<u4"), ends[:-1])
        expected = [
            (start, zlib.crc32(part), len(ids))
            for start, part in zip([0, *ends], parts)
        ]
        actual = [
            (piece.start, piece.ids_crc32, piece.doc_tokens) for piece in doc_pieces
        ]
        return ends[-1] == len(ids) and actual == expected

    unmatched = [doc for queue in by_source.values() for doc in queue]
    for doc_id, text in read_columns(corpus_dir, "documents", "doc_id", "text"):
        candidates = (doc for doc in unmatched if doc[0].doc_id == doc_id)
        unmatched.remove(
            next(doc for doc in candidates if matches_tokens(doc, ids_of(text)))
        )
    assert not unmatched


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("weights", [None, {"hot": 0.25, "mid": 0.745, "rare": 0.005}])
def test_every_window_matches_source_mix_without_cumulative_drift(
    spark, ids_of, weights
):
    rng = random.Random(2)
    sources = ["hot"] * 200 + ["mid"] * 80 + ["rare"] * 2
    rows = [
        (n, prose(rng, rng.randint(20, 60)), source) for n, source in enumerate(sources)
    ]
    pieces_df = pack_documents(
        documents(spark, rows), tokenizer_path(), EOS_TOKEN_ID, weights, window=128
    )
    counts = pieces_df.toPandas().pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )
    shares = (
        (counts.sum() / counts.values.sum()).values
        if weights is None
        else [*weights.values()]
    )
    counts_before_exhaustion = counts[
        (counts.cumsum() < counts.sum()).all(axis=1)
    ].values
    deviation = counts_before_exhaustion - 128 * np.array(shares)
    assert len(deviation) > 50 and np.abs(deviation).max() <= 3
    assert np.abs(deviation.cumsum(axis=0)).max() <= 3

    sequences = assemble_sequences(pieces_df).orderBy("sequence_id").collect()
    sorted_pieces = pieces_df.orderBy("sequence_id", "offset").collect()
    assert {row.length for row in sequences[:-1]} == {128}
    stream = b"".join(row.ids for row in sequences)
    assert stream == b"".join(piece.ids for piece in sorted_pieces)
    expected = Counter(token for _, text, _ in rows for token in ids_of(text))
    assert Counter(np.frombuffer(stream, "<u4").tolist()) == expected


def test_preserves_all_tokens_with_more_sources_than_queues(spark, ids_of):
    rng = random.Random(3)
    sources = ["hot"] * 1500 + [f"host{n}" for n in range(OWN_QUEUES + 500)]
    rows = [
        (n, prose(rng, rng.randint(2, 9)), source) for n, source in enumerate(sources)
    ]
    pieces_df = pack_documents(documents(spark, rows), tokenizer_path(), EOS_TOKEN_ID)
    total_tokens, ids, hot_counts = 0, defaultdict(list), Counter()
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(total_tokens, 4096)
        total_tokens += piece.length
        ids[piece.doc_id, piece.source] += np.frombuffer(piece.ids, "<u4").tolist()
        hot_counts[piece.sequence_id] += piece.length * (piece.source == "hot")
    assert ids == {(doc_id, source): ids_of(text) for doc_id, text, source in rows}
    shares = [
        hot_counts[sequence_id] / 4096
        for sequence_id in range(total_tokens // 4096 - 1)
    ]
    assert np.median(shares) == pytest.approx(
        hot_counts.total() / total_tokens, abs=0.01
    )


def test_shared_queue_preserves_per_source_proportions(spark, ids_of, monkeypatch):
    monkeypatch.setattr(source_queues, "OWN_QUEUES", 1)
    rng = random.Random(4)
    sources = ["hot"] * 60 + [None] * 3 + [f"host{n % 12}" for n in range(30)]
    rows = [
        (n, prose(rng, rng.randint(20, 60)), source) for n, source in enumerate(sources)
    ]
    pieces_df = pack_documents(
        documents(spark, rows), tokenizer_path(), EOS_TOKEN_ID, window=128
    )
    pieces = (
        pieces_df.toPandas()
        .sort_values(["sequence_id", "offset"])
        .fillna({"source": "none"})
    )
    counts = pieces.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    ).values
    expected_counts = np.outer(counts.sum(axis=1), counts.sum(axis=0) / counts.sum())
    assert np.abs((counts - expected_counts).cumsum(axis=0)).max() <= 3
    ids = defaultdict(list)
    for piece in pieces.itertuples():
        assert piece.start == len(ids[piece.doc_id, piece.doc_tokens])
        ids[piece.doc_id, piece.doc_tokens] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids == {
        (doc_id, len(ids_of(text))): ids_of(text) for doc_id, text, _ in rows
    }


def test_sequences_record_offsets_and_are_padded_unless_length_is_power_of_two(spark):
    def to_bytes(*ids: int) -> bytes:
        return np.array(ids, "<u4").tobytes()

    pieces = [
        (0, 5, [6, 7, 8]),
        (0, 0, [1, 2, 3, 4, 5]),
        (1, 0, [1, 2, 3, 4]),
        (2, 0, [1, 2, 3]),
    ]
    rows = [
        (sequence_id, offset, len(ids), to_bytes(*ids))
        for sequence_id, offset, ids in pieces
    ]
    pieces_df = create_local_dataframe(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    padded_df = pad_sequences(assemble_sequences(pieces_df), pad_id=70_000, window=8)
    assert collect_sorted_rows(
        padded_df, "sequence_id", "length", "offsets", "ids"
    ) == [
        (0, 8, [0, 5], to_bytes(1, 2, 3, 4, 5, 6, 7, 8)),
        (1, 4, [0], to_bytes(1, 2, 3, 4)),
        (2, 3, [0], to_bytes(1, 2, 3, *[70_000] * 5)),
    ]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    )
    encoder = tokens.TextEncoder(tokenizer.to_str())
    rng = random.Random(0)
    # The garbled text is synthetic test data.
    symbols = [*"aaeS'st1. \t\n\v\x1c\x85\0 ́ΣİÉ😀", "  ", "<|endoftext|>"]
    for _ in range(30):
        texts = ["".join(rng.choices(symbols, k=rng.randrange(25))) for _ in range(20)]
        ids, ends = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, ends[:-1])] == expected
