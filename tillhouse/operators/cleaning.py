"""Raw-to-silver cleaning: cast, validate, deduplicate by key and add ingestion timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.functions.dates import calendar_parts
from tillhouse.functions.parsing import parse
from tillhouse.operators.joins import KeyMembershipFilter, find_duplicate_keys
from tillhouse.operators.ranking import top_n_per_group

HAS_KEY_CONFLICT = "is_contested"


def cast_columns(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast any business columns present to their declared types, keeping all rows and columns."""
    parsers = _build_parsers(dataset)
    return raw.withColumns(
        {name: parsers[name] for name in raw.columns if name in parsers}
    )


@cache
def _build_parsers(dataset: Dataset) -> dict[str, Column]:
    """Build a parse expression per column. Cached because this takes a thousand JVM calls."""
    return {
        name: parse(F.col(name).cast("string"), dtype)
        for name, dtype in dataset.types.items()
    }


def has_key(dataset: Dataset) -> Column:
    """Return whether a typed row has a non-null business key."""
    return F.col(dataset.key).isNotNull()


def meets_rule(dataset: Dataset) -> Column:
    """Return whether a typed row's amount is non-null and non-negative. Never evaluates to null."""
    if dataset.non_negative is None:
        return F.lit(True)
    return F.coalesce(F.col(dataset.non_negative), F.lit(-1)) >= 0


def filter_valid_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return typed rows that have a key and pass the dataset's rule, including duplicates."""
    # Filter on the raw key string so the predicate can be pushed down to the file scan.
    keyed_df = raw.filter(F.col(dataset.key).cast("string") != "")
    typed_df = cast_columns(keyed_df, dataset)
    if dataset.non_negative is None:
        return typed_df
    # Spark would push a plain filter below the casts and any join, parsing each amount again there.
    explode_if_valid = F.explode(F.when(meets_rule(dataset), F.lit([True])))
    return typed_df.withColumn("_valid", explode_if_valid).drop("_valid")


def keep_latest(
    df: DataFrame, dataset: Dataset, per: Sequence[str] = (), then: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate typed rows, keeping one whole row per key, or per key and ``per`` columns.

    The latest ``received_at`` is kept. Ties are broken by the attributes in column order and then
    by the ``then`` columns, ascending with nulls last, so the result is deterministic. Each input
    partition is reduced before the shuffle, so it emits one row per key even for skewed keys.
    """
    columns = set(df.columns)
    tiebreakers = [
        F.asc_nulls_last(name)
        for name in (*dataset.attributes, *then)
        if name in columns
    ]
    latest_df = top_n_per_group(
        df, [dataset.key, *per], [F.desc("received_at"), *tiebreakers], 1
    )
    return latest_df.drop("sort_position")


def dedup_sort_key(attributes: Sequence[str], prefix: str = "") -> Column:
    """Build a sort key matching the order of :func:`keep_latest`; the smaller key takes precedence.

    ``prefix`` is prepended to each column name to reference a struct field or a table alias.
    """
    age = f"TIMESTAMP_NTZ '1970-01-01' - {prefix}received_at AS age"
    tiebreakers = (
        f"isnull({prefix}{name}) AS no_{name}, {prefix}{name}" for name in attributes
    )
    return F.expr(f"struct({age}, {', '.join(tiebreakers)})")


def with_calendar(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add ``year`` and ``month`` if the dataset's date column is present."""
    if dataset.dated_by not in df.columns:
        return df
    return df.withColumns(calendar_parts(F.col(dataset.dated_by)))


def with_load_time(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add the same ``ingested_at`` timestamp to all rows, defaulting to query execution time."""
    timestamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
    return df.withColumn("ingested_at", timestamp)


def clean(
    raw: DataFrame,
    dataset: Dataset,
    through: str | None = None,
    keys_first: bool = False,
    contested: KeyMembershipFilter | None = None,
) -> DataFrame:
    """Cast, validate and deduplicate raw rows, returning one row per key.

    Args:
        raw: Raw rows with the dataset's columns and ``received_at``.
        dataset: The dataset definition for these rows.
        through: The last attribute that the caller needs. Later attributes cannot affect the
            deduplicated values of earlier ones, so they are neither read nor shuffled.
        keys_first: Count keys eagerly in a separate job, so rows with unique keys skip the sort
            and shuffle. The result is the same, but ``raw`` is read three times.
        contested: A filter matching at least the duplicate keys, used instead of that count.
            Matching rows are flagged in an added ``is_contested`` column. Filtering the result
            on either value of the flag reads ``raw`` once.
    """
    columns = dataset.columns
    if through is not None:
        columns = columns[: columns.index(through) + 1]
    received_at = F.col("received_at").try_cast("timestamp_ntz")

    def cast_and_validate(df: DataFrame) -> DataFrame:
        return filter_valid_rows(df, dataset).select(*columns, received_at)

    if not keys_first and contested is None:
        return with_calendar(keep_latest(cast_and_validate(raw), dataset), dataset)
    raw = raw.withColumn(dataset.key, F.col(dataset.key).cast("string"))
    duplicate_keys = contested or find_duplicate_keys(raw, dataset.key)
    unique_df = cast_and_validate(duplicate_keys.others(raw))
    latest_df = keep_latest(cast_and_validate(duplicate_keys.passing(raw)), dataset)
    if contested is not None:
        unique_df = unique_df.withColumn(HAS_KEY_CONFLICT, F.lit(False))
        latest_df = latest_df.withColumn(HAS_KEY_CONFLICT, F.lit(True))
    return with_calendar(unique_df.unionByName(latest_df), dataset)
