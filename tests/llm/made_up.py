"""Small synthetic test corpora. All words, addresses, numbers and keys in these tests are fictitious."""

from __future__ import annotations

import random
import re

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": ["ba", "lo", "mi", "tu", "ne", "ro"],
    "zz": ["zor", "kï", "xe", "qua", "vy", "ßo"],
}
# Names that collide with the operators' intermediate columns.
COLLIDING_COLUMNS = (
    "key Key_ results rank position draw group lines deleted removed delivery copies places part length cluster "
    "blocks marked id vector bucket word kind _cell _salt _block a.b"
).split()


def generate_text(seed: object, n_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_corpus(spark, rows: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA))


def with_colliding_columns(df):
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in COLLIDING_COLUMNS])


def edge_case_rows() -> list[dict]:
    """Return rows with nulls in every column, blank and very long texts, a duplicate row and a duplicate ID."""
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\r\n\n"),
        make_document(4, generate_text(4), None, None),
        *[make_document(5, generate_text(5))] * 2,
        make_document(6, generate_text("6a")),
        make_document(6, generate_text("6b", lang="zz"), "zz"),
        make_document(None, generate_text("no id")),
        make_document(None, None, None, None),
        make_document(
            7, "\n".join(generate_text((7, line), 20) for line in range(3000))
        ),
        make_document(8, "𝔸" * 200_000),
        make_document(-9, "one"),
    ]
