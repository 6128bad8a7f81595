"""Filter toxic documents using a CNN classifier and per-language thresholds."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import Batches, Columns, split_by_bytes, map_batches, numbers
from tillhouse.llm.documents import doc_id, filter_by_row_keys, row_key, text_bytes
from tillhouse.llm.text_cnn import CnnSettings, TextCnn, train_cnn
from tillhouse.llm.training import draw_sample, fit_on_executor, resolve_labels
from tillhouse.operators.joins import join_groups, union_all
from tillhouse.runtime import checkpoint, materialise

DEFAULT_THRESHOLD = 0.7
TRAINING_ROWS_PER_LABEL = 3_000
TRAINING_BYTES = 32 << 20

_THRESHOLD_STEPS = 100


def flag_toxic(
    docs: DataFrame,
    labels: DataFrame,
    model: TextCnn | None = None,
    default_threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score each document's full text and flag scores at or above the language's threshold.

    Scores depend only on the text, and null text is treated as empty. All rows are returned,
    including those with null or duplicate ids. A null language is treated as the empty string, and
    unlabelled languages use the default threshold. Extra columns are ignored, and empty input
    produces empty output.

    Args:
        docs: Documents with ``doc_id``, ``text`` and ``lang``.
        labels: ``doc_id`` and ``label`` (1 for toxic). All labels are used for calibration.
        model: Classifier to use. If omitted, one is trained with :func:`train_toxicity_model`.
        default_threshold: Threshold to use unless the labels support a better one.

    Returns:
        ``doc_id``, ``lang``, ``score``, ``threshold``, ``rejected`` and ``row_key``.
    """
    scores = materialise(
        score_toxicity(docs, model or train_toxicity_model(docs, labels))
    )
    scores = scores.withColumn("language", F.coalesce("lang", F.lit("")))
    labelled = scores.join(resolve_labels(labels), "doc_id")
    language_thresholds = checkpoint(
        scores.groupBy("language")
        .agg(F.count("*").alias("group_size"))
        .join(calibrate_thresholds(labelled, default_threshold), "language", "left")
    )
    threshold = F.coalesce("threshold", F.lit(default_threshold))
    return join_groups(scores, language_thresholds, "language").select(
        "doc_id",
        "lang",
        "score",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
        "row_key",
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Drop the rows rejected by :func:`flag_toxic`, preserving all input columns."""
    return filter_by_row_keys(
        docs, flag_toxic(docs, labels, model).filter(~F.col("rejected"))
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = TRAINING_ROWS_PER_LABEL,
    most_bytes: int = TRAINING_BYTES,
    settings: CnnSettings = CnnSettings(),
) -> TextCnn:
    """Train the classifier on a deterministic, deduplicated sample of untruncated labelled texts.

    The sample is capped at ``rows_per_label`` documents per label and ``most_bytes`` of text.
    Null and conflicting labels are ignored. Every text scores 0 if there are no toxic labels,
    and 1 if there are only toxic labels.
    """

    def fit(sample: pa.Table) -> TextCnn:
        sample = sample.sort_by("draw")
        return train_cnn(sample["text"].to_pylist(), numbers(sample["label"]), settings)

    return fit_on_executor(
        sample_training_texts(docs, labels, rows_per_label, most_bytes), fit
    )


def sample_training_texts(
    docs: DataFrame, labels: DataFrame, rows_per_label: int, most_bytes: int
) -> DataFrame:
    """Sample ``text`` and ``label`` within the row and byte limits, with hash sort key ``draw``."""
    matched = checkpoint(
        resolve_labels(labels).join(docs.select(doc_id()), "doc_id", "left_semi")
    )
    sampled = union_all(
        draw_sample(matched.filter(F.col("label") == n), rows_per_label) for n in (0, 1)
    )
    examples = checkpoint(
        docs.select(doc_id(), text_bytes())
        .join(F.broadcast(sampled), "doc_id")
        .filter(F.octet_length("text") <= most_bytes)
        .select(F.xxhash64("text", "label").alias("draw"), "text", "label")
        .distinct()
    )
    cum_bytes = F.sum(F.octet_length("text")).over(Window.orderBy("draw"))
    in_budget = examples.select("draw", cum_bytes.alias("filled")).filter(
        F.col("filled") <= most_bytes
    )
    return examples.join(F.broadcast(in_budget), "draw", "left_semi")


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score`` and ``row_key`` for every row, without a shuffle."""
    # Safe to broadcast: the training sample limit also bounds the model size.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_by_bytes(batches, "text"):
            scores = broadcast_model.value.score(batch["text"].to_pylist())
            yield batch["doc_id"], batch["lang"], scores, batch["row_key"]

    texts = docs.select(doc_id(), F.col("lang").cast("string"), row_key(), text_bytes())
    return map_batches(
        texts, score_batches, "doc_id long, lang string, score double, row_key long"
    )


def calibrate_thresholds(
    scored: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Calibrate a ``threshold`` per ``language`` from ``score`` and ``label``, in steps of 0.01.

    Among candidates whose error count is within one standard error of the minimum, pick the one
    closest to the default. This avoids overfitting to a small number of labels.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = scored.groupBy("language", "label", score_bin).count()
    candidates = histogram.withColumn(
        "tried", F.explode(F.lit(list(range(1, _THRESHOLD_STEPS))))
    )
    is_misclassified = (F.col("step") >= F.col("tried")) != (F.col("label") == 1)
    min_errors = F.min("mistakes").over(Window.partitionBy("language"))
    threshold = F.col("tried") / _THRESHOLD_STEPS
    return (
        candidates.groupBy("language", "tried")
        .agg(
            F.sum(F.when(is_misclassified, F.col("count")).otherwise(0)).alias(
                "mistakes"
            )
        )
        .withColumn("allowed", min_errors + F.sqrt(min_errors + 1))
        .filter(F.col("mistakes") <= F.col("allowed"))
        .groupBy("language")
        .agg(
            F.min_by(threshold, F.struct(F.abs(threshold - default), "tried")).alias(
                "threshold"
            )
        )
    )
