"""End-to-end tests for the corpus pipeline, where each stage reads the previous stage's output."""

from __future__ import annotations

import re
from collections import Counter

import corpus_pipeline
from tests.llm.brute_force import hamming_groups, simhash
from tests.llm.corpora import read_columns
from tillhouse.llm.corpus import read_table


def test_applies_each_stage_and_packs_all_remaining_documents(
    spark, corpus_dir, monkeypatch
):
    inputs = {}

    def capture_input(name, stage):
        def run(spark, docs_df, data_dir):
            inputs[name] = docs_df
            return stage(spark, docs_df, data_dir)

        return name, run

    stages = [capture_input(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, corpus_dir).filter("start = 0").collect()
    schema = read_table(spark, corpus_dir, "documents").schema
    assert all(df.schema == schema for df in inputs.values())
    all_docs, non_toxic, deduped, near_deduped, mixed = (
        df.collect() for df in inputs.values()
    )
    assert (
        set(all_docs)
        >= set(non_toxic)
        >= set(deduped)
        >= set(near_deduped)
        >= set(mixed)
    )

    labels = read_columns(corpus_dir, "labels", "doc_id", "toxic")
    dropped_ids = {row.doc_id for row in set(all_docs) - set(non_toxic)}
    assert sum(
        (doc_id in dropped_ids) == toxic for doc_id, toxic in labels
    ) >= 0.9 * len(labels)
    assert len(deduped) == len(
        {re.sub(r"[ \t-\r]+", " ", row.text or "") for row in non_toxic}
    )
    assert len(near_deduped) == len(
        hamming_groups([simhash(row.text) for row in deduped], 2)
    )
    assert len(mixed) >= 0.65 * len(near_deduped)
    assert Counter(piece.doc_id for piece in pieces) == Counter(
        row.doc_id for row in mixed
    )


def test_cli_writes_full_length_sequences(spark, small_dir, tmp_path):
    corpus_pipeline.main([small_dir, str(tmp_path / "sequences.parquet")])
    *full, last = sorted(read_columns(str(tmp_path), "sequences", "sequence_id", "ids"))
    assert {len(ids) for _, ids in full} == {4 * 4096} and last[0] == len(full)
