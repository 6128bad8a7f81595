"""Tests that Pfair schedules keep every source within one block of its target."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, read_columns
from tests.rows import collect_sorted_rows
from tillhouse.llm import mixing, queries, source_queues
from tillhouse.llm.corpus import read_table


def max_lag(slot_sources: list, weights: dict) -> float:
    slot_counts, lags = Counter(), [0.0]
    for elapsed, source in enumerate(slot_sources, start=1):
        slot_counts[source] += 1
        lags += [
            abs(weight * elapsed - slot_counts[name])
            for name, weight in weights.items()
        ]
    return max(lags)


def collect_slot_sources(rows: list) -> list:
    """Return the source of each mixture slot, asserting that slots are contiguous and unique."""
    blocks = sorted(
        {(row.slot, row.block, row.source) for row in rows if row.in_mixture}
    )
    assert [slot for slot, _, _ in blocks] == list(range(len(blocks)))
    return [source for _, _, source in blocks]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=12).filter(any))
def test_lag_is_below_one_block_for_every_cycle_prefix(shares):
    slots = mixing.earliest_deadline_first(shares)
    slot_sources = [
        source
        for _, source in sorted(
            (t, n) for n, source_slots in enumerate(slots) for t in source_slots
        )
    ]
    assert list(map(len, slots)) == shares
    assert (
        max_lag(
            slot_sources, {n: share / sum(shares) for n, share in enumerate(shares)}
        )
        < 1
    )


def test_every_row_is_scheduled_between_release_and_deadline(spark, corpus_dir):
    rows = queries.source_mixture(spark, corpus_dir).collect()
    expected = read_columns(corpus_dir, "documents", "doc_id", "source")
    assert Counter((row.doc_id, row.source) for row in rows) == Counter(expected)
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert len({(row.slot, row.place) for row in rows}) == len(rows)
    assert (
        max_lag(
            collect_slot_sources(rows), {row.source: row.target_weight for row in rows}
        )
        < 1
    )
    assert sum(row.in_mixture for row in rows) >= 0.65 * len(rows)


def test_explicit_weights_hold_until_source_is_exhausted_for_any_partitioning(
    spark, configure
):
    sources = ["hot"] * 900 + ["mid"] * 300 + [None] * 100 + ["unwanted"] * 5
    rows = [(doc_id, "", source) for doc_id, source in enumerate(sources)]
    weights = {"hot": 0.5, "mid": 0.3, None: 0.2}
    schedule = mixing.schedule_sources(
        documents(spark, rows), weights | {"absent": 9}, 5
    ).collect()
    slot_sources = collect_slot_sources(schedule)
    assert (
        Counter(slot_sources[:100]) == {"hot": 50, "mid": 30, None: 20}
        and len(slot_sources) < 105
    )
    assert max_lag(slot_sources, weights) < 1
    assert {row.slot for row in schedule if row.source == "unwanted"} == {None}

    configure({"spark.sql.shuffle.partitions": "19"})
    repartitioned_schedule = mixing.schedule_sources(
        documents(spark, rows, partitions=7), weights, 5
    )
    assert sorted(repartitioned_schedule.collect()) == sorted(schedule)


def test_mixture_returns_full_rows_in_schedule_order(spark, odd_corpus):
    docs = read_table(spark, odd_corpus, "documents")
    schedule = collect_sorted_rows(
        mixing.schedule_sources(docs).filter("in_mixture"), "slot", "place", "source"
    )
    mixture = mixing.mix_sources(docs)
    assert mixture.columns == docs.columns
    assert [row.source for row in mixture.collect()] == [
        source for *_, source in schedule
    ]


def test_tempering_downsamples_large_sources_subject_to_minimum_retention():
    assert mixing.compute_tempered_weights({"a": 400, "b": 100}, least_kept=0) == {
        "a": 200,
        "b": 100,
    }
    assert mixing.compute_tempered_weights({"a": 9, "b": 9}) == {"a": 9, "b": 9}
    assert mixing.compute_tempered_weights({"a": 9999, "b": 1}, least_kept=0.7) == {
        "a": 6999,
        "b": 1,
    }


def test_weights_are_quantised_to_integer_shares():
    assert mixing.quantise_weights([0.5, 0.3, 0, 0.2]) == [5, 3, 0, 2]
    assert mixing.quantise_weights([1, 1e-9]) == [mixing.LONGEST_CYCLE - 1, 1]


def test_rejects_negative_weights(spark):
    docs = documents(spark, [(1, "", "a"), (2, "", "b")])
    with pytest.raises(ValueError, match="negative"):
        mixing.schedule_sources(docs, {"a": -1})


def test_each_long_tail_source_meets_its_target_weight(spark, monkeypatch):
    sizes = {"hot": 200, "mid": 100, None: 1} | {
        f"host{n}": 1 + n % 5 for n in range(99)
    }
    sources = list(Counter(sizes).elements())
    docs = documents(
        spark, [(doc_id, "", source) for doc_id, source in enumerate(sources)]
    )
    baseline = (
        mixing.schedule_sources(docs, block_documents=1).orderBy("slot").collect()
    )
    monkeypatch.setattr(source_queues, "OWN_QUEUES", 2)
    rows = mixing.schedule_sources(docs, block_documents=1).orderBy("slot").collect()
    assert rows == baseline
    assert {row.doc_id: row.source for row in rows} == dict(enumerate(sources))
    quotas = Counter(mixing.compute_tempered_weights(sizes))
    weights = {source: quota / quotas.total() for source, quota in quotas.items()}
    assert {row.source: row.target_weight for row in rows} == pytest.approx(weights)
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert max_lag(collect_slot_sources(rows), weights) < 1


def test_thousands_of_equal_sized_sources_retain_all_documents(spark):
    docs = spark.range(400_000).selectExpr(
        "id AS doc_id", "string(id % 10000) AS source"
    )
    assert mixing.schedule_sources(docs).filter("in_mixture").count() == 400_000


def test_weighted_sources_get_dedicated_queues_regardless_of_size(spark, monkeypatch):
    sources = ["hot"] * 90 + ["mid"] * 60 + ["small"] * 6 + [None] * 3
    docs = documents(
        spark, [(doc_id, "", source) for doc_id, source in enumerate(sources)]
    )
    weights = {"small": 2, None: 1, "hot": 0}
    baseline = sorted(mixing.schedule_sources(docs, weights, 1).collect())
    monkeypatch.setattr(source_queues, "OWN_QUEUES", 1)
    assert sorted(mixing.schedule_sources(docs, weights, 1).collect()) == baseline


def test_default_weights_are_exact_regardless_of_cycle_length(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LONGEST_CYCLE", 20)
    sizes = {"a": 401, "b": 307, "c": 53, "tiny": 3}
    rows = [
        (doc_id, "", source) for doc_id, source in enumerate(Counter(sizes).elements())
    ]
    schedule = mixing.schedule_sources(
        documents(spark, rows), block_documents=1
    ).collect()
    quotas = Counter(mixing.compute_tempered_weights(sizes))
    weights = {source: quota / quotas.total() for source, quota in quotas.items()}
    assert {row.source: row.target_weight for row in schedule} == pytest.approx(weights)
    assert max_lag(collect_slot_sources(schedule), weights) < 1


def test_weight_below_one_slot_per_cycle_does_not_truncate_mixture(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LONGEST_CYCLE", 20)
    sources = ["a"] * 401 + ["b"] * 307 + ["tiny"]
    docs = documents(
        spark, [(doc_id, "", source) for doc_id, source in enumerate(sources)]
    )
    source_counts = Counter(
        row.source for row in mixing.mix_sources(docs, Counter(sources), 1).collect()
    )
    assert source_counts["tiny"] == 1 and source_counts.total() > 0.95 * len(sources)
