"""Business keys: a prefix and a zero-padded number, such as ``ST007``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.functions.text import empty_to_null, is_full_match


def business_key(number: Column, dataset: Dataset) -> Column:
    """Format an integer or digit string as a standard key, without truncating it."""
    digits = number.cast("string")
    width = F.greatest(F.length(digits), F.lit(dataset.key_width))
    return F.concat(F.lit(dataset.key_prefix), F.lpad(digits, width, "0"))


def is_standard_key(key: Column, dataset: Dataset) -> Column:
    """Check whether a key exactly matches the :func:`business_key` format."""
    width = dataset.key_width
    return is_full_match(
        key, rf"{dataset.key_prefix}(?:\d{{{width}}}|[1-9]\d{{{width},}})"
    )


def repair_key(key: Column, dataset: Dataset) -> Column:
    """Normalise a key's case, padding and optional hyphen; return null if it is unparseable."""
    pattern = rf"\A\s*+(?i:{dataset.key_prefix})-?+(?>0*(?=\d))(\d++)\s*+\z"
    return business_key(empty_to_null(F.regexp_extract(key, pattern, 1)), dataset)


def key_number(key: Column, dataset: Dataset) -> Column:
    """Extract a key's number (up to 18 digits), ignoring case and padding; null if invalid."""
    pattern = rf"\A\s*+(?i:{dataset.key_prefix})(\d{{1,18}}+)\s*+\z"
    return F.regexp_extract(key, pattern, 1).try_cast("long")
