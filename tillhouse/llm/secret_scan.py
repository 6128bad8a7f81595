"""Secret scanning: broad regexes find candidates, and a random forest identifies false positives.

The regexes alone flag every checksum, identifier and placeholder. The random forest is trained on
manually labelled findings to distinguish these from real credentials.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    Batches,
    Columns,
    split_by_bytes,
    map_batches,
    to_matrix,
    numbers,
)
from tillhouse.llm.documents import doc_id, text_bytes
from tillhouse.llm.training import draw_sample
from tillhouse.llm.trees import TreeEnsemble, random_forest

MAX_TRAINING_FINDINGS = 10_000

# The ASCII armour of a private key. Line breaks may be escaped, e.g. inside a JSON string.
_KEY_WHITESPACE = r"(?:\s|\\[rn])*+"
_KEY_START = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_KEY_HEADERS = "(?:" + _KEY_WHITESPACE + r"[A-Za-z-]{1,20}: [^\r\n\\]{0,200}){0,8}+"

# Documented credential formats first, then generic patterns. Group 1 captures the value.
_RULES = {
    "private_key": f"{_KEY_START}{_KEY_HEADERS}{_KEY_WHITESPACE}((?:{_KEY_WHITESPACE}[A-Za-z0-9+/=]++)++)",
    "aws_access_key": r"(A[KS]IA[0-9A-Z]{16})\b",
    "github_token": r"(gh[pousr]_[A-Za-z0-9]{36,})",
    "slack_token": r"(xox[abprs]-[A-Za-z0-9-]{10,})",
    "json_web_token": r"(eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*)",
    "url_password": r"://[^\s:/@]{1,64}:([^\s/@]{4,}+)@",
    "url_parameter": r"[?&][\w.-]{1,64}+=([^\s\"'&#<>]{8,})",
    "assignment": r"[=:][ \t]{0,8}[\"']?([^\s\"'=:,;/][^\s\"',;]{7,})",
    "random_string": r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)([\w+/-]{20,}={0,2})",
}
_PATTERNS = {rule: re.compile(pattern, re.ASCII) for rule, pattern in _RULES.items()}

# Words that are common in identifiers and placeholders but rare in random strings.
_DICTIONARY = """
    access account admin api app auth base build cache change class client code config connect
    content count create data debug default demo dev dummy enter env error event example fake file
    get handler here host http index info input insert item key list load local log main manager
    message model name none null number object output pass password path placeholder private prod
    public read redacted replace request response result sample secret server service session set
    string system test text the time todo token type update user value version with word xxx your
""".split()
_DICTIONARY_WORD = re.compile("|".join(sorted(_DICTIONARY, key=len, reverse=True)))

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CHARACTER_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_CHAR_TO_CLASS = {
    char: class_id
    for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
    for char in chars
}
_NUM_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 1
_CONTEXT_CHARACTERS = 48
_WORD_BUCKETS = 64
_FEATURE_INPUT_COLUMNS = ("value", "path", "before", "after")
_FINDING_SCHEMA = (
    "doc_id long, path string, rule string, start long, end long, "
    "value string, before string, after string"
)


def scan_secrets(
    docs: DataFrame, model: TreeEnsemble, path: str = "path", threshold: float = 0.5
) -> DataFrame:
    """Return the findings of :func:`find_candidates` with the model's ``score`` and ``is_secret``.

    Findings classified as false positives are kept so that they can be reviewed.
    """

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in _scan_batches(batches):
            scores = model.total(_extract_features(batch)).clip(0, 1)
            yield *batch.columns, scores, scores >= threshold

    return map_batches(
        _texts(docs, path),
        score_batches,
        f"{_FINDING_SCHEMA}, score double, is_secret boolean",
    )


def find_candidates(docs: DataFrame, path: str = "path") -> DataFrame:
    """Scan the full text of each document for spans that might be credentials.

    When matches overlap, the more specific rule takes precedence. Null and empty texts produce no
    findings, and a null path becomes an empty string. Rows with null or duplicate ids are still
    scanned. Other columns are ignored, and empty input produces empty output.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and the path column.
        path: Name of the column holding the document's origin, such as a file path or URL.

    Returns:
        ``doc_id``, ``path``, ``rule``, ``start`` and ``end`` (zero-based character offsets, end
        exclusive), the matched ``value``, and same-line context ``before`` and ``after`` it.
    """
    return map_batches(
        _texts(docs, path),
        lambda batches: (b.columns for b in _scan_batches(batches)),
        _FINDING_SCHEMA,
    )


def train_secret_model(
    findings: DataFrame, max_findings: int = MAX_TRAINING_FINDINGS
) -> TreeEnsemble:
    """Train a random forest on at most ``max_findings`` labelled candidates.

    ``label`` is 1 for a secret and 0 for a false positive; other labels are ignored. With no
    labelled rows, every candidate scores 0.5 and is therefore reported.
    """

    def featurise_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield list(_extract_features(batch)), batch["label"]

    labelled = findings.select(
        *_FEATURE_INPUT_COLUMNS, F.col("label").try_cast("int").alias("label")
    )
    sampled = draw_sample(
        labelled.filter(F.col("label").isin(0, 1)).fillna(""), max_findings
    )
    train_data = map_batches(
        sampled, featurise_batches, "features array<float>, label int"
    ).toArrow()
    return random_forest(
        to_matrix(train_data["features"]).astype(float), numbers(train_data["label"])
    )


def describe_finding(value: str, path: str, before: str, after: str) -> np.ndarray:
    """Build the feature vector for a finding.

    Features cover length, entropy, character transitions, dictionary coverage, path and context.
    """
    length = max(len(value), 1)
    char_classes = [_CHAR_TO_CLASS.get(character, 0) for character in value]
    transitions = np.array(
        [prev * _NUM_CHARACTER_CLASSES + curr for prev, curr in pairwise(char_classes)],
        int,
    )
    delta_counts = Counter(ord(curr) - ord(prev) for prev, curr in pairwise(value))
    entropy = -sum(
        count / length * math.log2(count / length) for count in Counter(value).values()
    )
    coverage = sum(map(len, _DICTIONARY_WORD.findall(value.lower()))) / length
    is_assigned = before.rstrip("\"' \t").endswith(("=", ":"))
    return np.concatenate(
        [
            [
                len(value),
                entropy,
                delta_counts[0] / length,
                delta_counts[1] / length,
                coverage,
                is_assigned,
            ],
            np.bincount(transitions, minlength=_NUM_CHARACTER_CLASSES**2) / length,
            _encode_word_flags(_WORD_PATTERN.findall(path)),
            _encode_word_flags(_WORD_PATTERN.findall(before)[-1:]),
            _encode_word_flags(
                _WORD_PATTERN.findall(before)[-4:-1] + _WORD_PATTERN.findall(after)[:2]
            ),
        ],
        dtype=np.float32,
    )


def _texts(docs: DataFrame, path: str) -> DataFrame:
    path_col = F.coalesce(F.make_valid_utf8(F.col(path).cast("string")), F.lit(""))
    return docs.select(doc_id(), path_col.alias("path"), text_bytes())


def _scan_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_by_bytes(batches, "text"):
        texts = (text.decode(errors="replace") for text in batch["text"].to_pylist())
        matches = [
            (row_idx, *match)
            for row_idx, text in enumerate(texts)
            for match in _find_matches(text)
        ]
        if matches:
            row_indices, *columns = map(list, zip(*matches))
            metadata = batch.select(["doc_id", "path"]).take(row_indices)
            names = [
                *metadata.column_names,
                "rule",
                "start",
                "end",
                "value",
                "before",
                "after",
            ]
            yield pa.record_batch([*metadata.columns, *columns], names=names)


def _find_matches(text: str) -> Iterator[tuple[str, int, int, str, str, str]]:
    matched_mask = bytearray(len(text))
    for rule, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(1)
            if matched_mask.find(1, start, end) < 0:
                matched_mask[start:end] = b"\1" * (end - start)
                before = text[max(start - _CONTEXT_CHARACTERS, 0) : start].rpartition(
                    "\n"
                )[2]
                after = text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0]
                yield rule, start, end, match[1], before, after


def _extract_features(findings: pa.RecordBatch) -> np.ndarray:
    columns = (findings[name].to_pylist() for name in _FEATURE_INPUT_COLUMNS)
    return np.stack(list(map(describe_finding, *columns)))


def _encode_word_flags(words: Sequence[str]) -> np.ndarray:
    flags = np.zeros(_WORD_BUCKETS)
    flags[[zlib.crc32(word.lower().encode()) % _WORD_BUCKETS for word in words]] = 1
    return flags
