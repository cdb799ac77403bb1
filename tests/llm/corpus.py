"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS = {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"}

ODD_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "12 345 !?",
    "no\u00a0break\u2003em\u0085next\x1cfile",
    "Größe 世界 🙂 e\u0301 \U00010400",
    "nul\x00inside\x00\x00",
    "same line\nsame line\n \n \nsame line \r\nsame line\n",
    "#*$%&|<> <|endoftext|> it's",
    "ha " * 40,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    n_words: int, seed: int, letters: str = "abcdefghijklmnoprstuvwé"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, ...)`` rows, padding omitted columns with nulls."""
    padded_rows = [(*row, None, None)[: len(DOCUMENTS)] for row in rows]
    return make_df(spark, DOCUMENTS, padded_rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' output or intermediate columns."""
    internal_names = (
        "row",
        "salt",
        "word",
        "bits",
        "key",
        "rank",
        "node",
        "bucket",
        "count",
        "size",
    )
    return df.withColumns({name: F.lit("mine") for name in (*internal_names, *names)})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_stored_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
