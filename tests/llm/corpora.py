"""Small corpus tables. All data, including insults and corrupted text, is synthetic test data."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.definitions import get_sql_definition
from tillhouse.runtime import create_local_dataframe

LONG = pa.int64()
TEXT = pa.string()
FLAG = pa.int32()
SCHEMAS = {
    "documents": {"doc_id": LONG, "text": TEXT, "lang": TEXT, "source": TEXT},
    "labels": {"doc_id": LONG, "quality": FLAG, "toxic": FLAG},
    "pages": {"page_id": LONG, "url": TEXT, "html": TEXT},
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32())},
}
# Every table also gets extra columns whose names collide with those the operators use.
CONFLICTING_COLUMN_NAMES = (
    """row key row_key score label size ids slot block draw host start fingerprint kept
    group_size vector place count a.b""".split()
)
INSULTS = ("numbskull", "blockhead", "nitwit")


def prose(rng: random.Random, num_words: int) -> str:
    """Generate synthetic text with a heavy-tailed word frequency distribution."""
    syllables = "ka lo mi tu re sa vé no pi da".split()
    word_ids = (str(int(rng.paretovariate(0.3)) % 100_000) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from ``(doc_id, text[, source])`` rows."""
    padded = [(*row, None)[:3] for row in rows]
    df = create_local_dataframe(
        spark, padded, "doc_id long, text string, source string"
    )
    return df.repartition(partitions)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls, empty and very long values, and duplicate rows and ids."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(20, 120)) for _ in range(90)]
    for doc_id in range(0, 90, 6):
        texts[
            doc_id
        ] += f" {INSULTS[doc_id // 6 % 3]} {prose(rng, 3)} {rng.choice(INSULTS)}"
    for doc_id in range(1, 90, 6):
        texts[doc_id] = texts[doc_id].upper().replace(" ", "$$$ ")
    labels = [
        (doc_id, int(doc_id % 6 != 1), int(doc_id % 6 == 0)) for doc_id in range(90)
    ]
    labels += [
        (None, 1, 1),
        (2, None, None),
        (3, 1, 0),
        (4, 0, 1),
        (5, 7, 7),
        (999, 0, 1),
    ]

    long_text = prose(rng, 60_000)
    texts += [
        None,
        "",
        " ",
        "\t\n",
        "one",
        "ONE",
        "two words",
        "É é é 😀\x00\x1c",
        "x" * 70_000,
    ]
    texts += [
        long_text,
        f"{long_text} more",
        f"{prose(rng, 5)} {texts[2]}",
        "again " * 40,
    ]
    texts += [
        texts[3],
        texts[3].replace(" ", " \r\n\v"),
        f" {texts[3]}",
        "again " * 14,
        None,
    ]
    ids = [*range(len(texts)), 8, 9, None, None, None, -(2**63), 2**63 - 1]
    texts += [
        texts[8],
        prose(rng, 30),
        texts[10],
        "no id",
        "no id",
        texts[11],
        texts[14],
    ]
    languages = ("en", "en", "fr", None)
    sources = ("web", "web", "web", "books", "", None)
    docs = [
        (*row, rng.choice(languages), rng.choice(sources)) for row in zip(ids, texts)
    ]

    article = "<nav>Home</nav><article><p>Same text</p></article>"
    pages = [
        (1, "http://a.example/1", None),
        (2, None, "<p>No address"),
        (None, "", ""),
    ]
    pages += [(3, "http://a.example/3", article)] * 2 + [
        (3, "nonsense", "<![x]><p>A</i></div> B<")
    ]
    pages += [(4, "HTTP://u@A.example:80/4", f"<div>{'<b>' * 5000}{long_text}")]

    vectors = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(120)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [None] + [1.0] * 7,
        [math.nan] * 8,
        [math.inf] * 8,
        [1.0],
    ]
    embeddings = [
        *enumerate(vectors),
        *zip(range(150, 500, 50), invalid_vectors),
        (None, vectors[0]),
    ]
    embeddings += [(vec_id, vectors[50]) for vec_id in range(1000, 1400, 25)] + [
        (7, vectors[7])
    ]
    return {
        "documents": docs,
        "labels": labels,
        "pages": pages,
        "embeddings": embeddings,
    }


def write_corpus_dir(corpus_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the tables to a corpus directory as Parquet; omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        extras = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra")
        rows = [
            dict(zip(columns, row, strict=True)) | extras
            for row in tables.get(name, [])
        ]
        schema = pa.schema(columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, TEXT))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def read_columns(corpus_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table as row tuples, without Spark."""
    rows = pq.read_table(f"{corpus_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*rows.to_pydict().values()))


def run_reference_sql(corpus_dir: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the corpus's ``documents`` table."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(get_sql_definition(query_name)).to_arrow_table()
