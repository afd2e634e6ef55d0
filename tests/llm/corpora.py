"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from plaintmart.operators.frames import create_dataframe

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ri to mu se na ho yu mi ta".split(),
    "bb": "sch ein ung ber lich tz ach ver ü pf".split(),
    "cc": "ов ст ра ни ло ка ть же ый пр".split(),
}

_LONG_TEXTS = ["x" * 70_000, "so " * 30_000]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "12 34 !?",
    "😀 😀 😀 😀",
    "É\u00a0é\x00x\x85y",
    *_LONG_TEXTS,
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(generate_words(rng, num_words, lang))


def spaced_words(text: str | None, fold_case: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP if fold_case else {}),
    )


def plain_words(text: str | None) -> list[str]:
    """Split text into alphanumeric words, lowercasing A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: Sequence[str | None]
) -> DataFrame:
    """Build a documents DataFrame with sequential ids from 0 and any extra string columns."""
    texts = list(texts)
    schema = {"doc_id": "bigint", "text": "string", **dict.fromkeys(columns, "string")}
    return create_dataframe(
        spark, schema, zip(range(len(texts)), texts, *columns.values(), strict=True)
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    """Collect the rows, sorted by ``key``."""
    return sorted(df.collect(), key=lambda row: row[key])


def stored_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table from ``data_dir`` as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_edge_case_corpus(data_dir: Path, empty: bool = False) -> str:
    """Write tables with nulls in every column, edge-case texts, duplicate rows and ids, and output name collisions."""
    rng = random.Random(0)
    item_text = generate_text(rng, 20)
    docs = [
        (i, generate_text(rng, 80, lang), lang, f"site {i % 3}")
        for i, lang in enumerate(["aa", "bb"] * 20)
    ]
    docs += [(100 + i, text, "aa", "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [
        docs[0],
        docs[0],
        (1, generate_text(rng, 80), None, None),
        (None, generate_text(rng, 80), "aa", ""),
        (None,) * 4,
    ]
    docs += [
        (200, docs[2][1] + " again", "aa", "site 0"),
        (201, f"{generate_text(rng, 60)} {item_text}", "aa", "site 1"),
    ]
    pages = [(i, text, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    pages += [(None, "https://example.com/en/", "<p>One page, twice.")] * 2
    items = [
        (1, item_text),
        (1, item_text),
        (None, None),
        (2, ""),
        (None, "no such passage"),
    ]

    colliding_columns = "size count n_words spans score kept node rule host path weight target copies lang_pred a.b".split()
    for name, columns, rows in (
        ("documents", ["doc_id", "text", "lang", "source"], docs),
        ("pages", ["page_id", "url", "html"], pages),
        ("benchmark", ["item_id", "text"], items),
    ):
        table = pa.Table.from_pylist(
            [
                dict(
                    zip(
                        columns + colliding_columns,
                        [*row, *colliding_columns],
                        strict=True,
                    )
                )
                for row in rows
            ]
        )
        pq.write_table(
            table.slice(0, 0) if empty else table, data_dir / f"{name}.parquet"
        )
    return str(data_dir)
