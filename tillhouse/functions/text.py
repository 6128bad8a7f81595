"""String expressions that modify only ASCII characters, preserving accents and other scripts."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def trim_ascii(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(string.whitespace))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def normalise_name(name: Column) -> Column:
    """Trim and lowercase a name, collapsing whitespace to single spaces."""
    return F.regexp_replace(lower_ascii(trim_ascii(name)), r"\s+", " ")


def city_from_name(store_name: Column) -> Column:
    """Return the second word of a "chain city district" name, or null if there is none."""
    return F.get(F.split(trim_ascii(store_name), r"\s+", 3), 1)
