"""Synthetic corpora and shared test helpers."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length, lit

from tests.support import create_df

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "size key draw place range rows_before weight_before shard slot epoch copies target text_hash fingerprint root "
    "words label part row digest bucket payload host rule features prediction _metadata _carried_0 _right_0"
).split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = {
    "aa": "th er an ing ou wh ed ly".split(),
    "bb": "sch ein ü keit pf zu ge ß".split(),
    "cc": "ción ñ que os ja mi í rr".split(),
}


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "aa"
    source: str | None = "web"


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def generate_text(seed: int, num_words: int = 40, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


TYPICAL_DOCS = [
    Document(
        100 + i,
        generate_text(i, 20 + i, lang),
        lang,
        ("web", "web", "books", "Émile")[i % 4],
    )
    for i, lang in enumerate(["aa", "bb", "cc"] * 30)
]
EDGE_CASE_DOCS = [
    *TYPICAL_DOCS,
    Document(1, None, None, None),
    Document(2, ""),
    Document(3, " \t\r\n\x0b\x0c "),
    Document(4, "12 345 !?", source="digits"),
    Document(5, "One"),
    Document(6, "ONE", lang=None),
    Document(7, "  Ünïcode\u00a0stays\u2028JOINED 😀 \x00 İ\n\n  K\t", "bb", None),
    Document(8, "  ünïcode\u00a0stays\u2028joined 😀 \x00 İ\n\n  k\t", "bb", ""),
    Document(9, generate_text(900, 30_000), source="books"),
    Document(-10, generate_text(901)),
    Document(2**62, generate_text(901)),
    Document(None, generate_text(902)),
    Document(None, generate_text(903)),
    Document(None, TYPICAL_DOCS[0].text),
    Document(11, generate_text(904)),
    Document(11, generate_text(905)),
    *[Document(12, generate_text(906))] * 3,
    *[Document(1000 + i, generate_text(907)) for i in range(50)],
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    df = create_df(spark, "doc_id long, text string, lang string, source string", rows)
    return df.withColumn("n_chars", length("text").cast("long"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("theirs") for name in CONFLICTING_COLUMNS}
        | {"tags.map": expr("map('a', 1)")}
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )
