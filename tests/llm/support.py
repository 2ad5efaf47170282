"""Synthetic test corpora and pure-Python reference tokenizers for computing expected results."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapeloom.schemas import LONG, TEXT, build_schema
from tapeloom.statements import statement
from tests.support import make_df

DOCUMENT_SCHEMA = build_schema(
    doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc_key text_key row words start size count score keep node rank block window hash _salt _range".split()


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def make_document_rows(
    texts: Iterable[str | list[str] | None], first: int = 0, **columns
) -> list[dict]:
    joined_texts = (
        " ".join(text) if isinstance(text, list) else text for text in texts
    )
    return [
        {"doc_id": doc_id, "text": text, **columns}
        for doc_id, text in enumerate(joined_texts, first)
    ]


def make_edge_case_rows() -> list[dict]:
    """Return rows covering null, empty, wordless and very long texts, a duplicate row, a duplicate ID and null IDs."""
    rng = random.Random(99)
    duplicate_text, null_id_text = (" ".join(generate_words(rng, 70)) for _ in range(2))
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "?!",
        "É é İ\x00K \U0001f600",
        "x" * 5000,
        generate_words(rng, 200_000, 10**6),
    ]
    return [
        *make_document_rows(texts, first=9000),
        *make_document_rows([duplicate_text], first=9100) * 2,
        *make_document_rows([generate_words(rng, 60)], first=9200),
        *make_document_rows([generate_words(rng, 61)], first=9200),
        {"doc_id": None, "text": null_id_text},
        {"doc_id": None, "text": None},
    ]


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    return with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def spaced_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def plain_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def sliding_windows(words: list, length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def positions_to_spans(positions: Iterable[int]) -> list[dict]:
    positions = set(positions)
    starts, ends = (
        sorted(pos for pos in positions if pos + step not in positions)
        for step in (-1, 1)
    )
    return [{"start": start, "end": last + 1} for start, last in zip(starts, ends)]


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.toArrow().to_pylist()}


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    """Run the SQL statement ``name`` in DuckDB against the corpus in ``data_dir`` and return its rows."""
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement(name)).to_arrow_table().to_pylist()
