"""Small test corpora. All texts, addresses and malformed values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.helpers import create_df

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "É é\u00a0ß\u2028漢字 😀\x00\x1c\x85 end",
    "a\nb\na\n\na \nb\r\nb\r",
    "x x x x x x",
    "#*$%&|<> it's 1,000.5",
]


def prose(
    seed: int,
    words: int = 120,
    line_words: int = 15,
    syllables: tuple[int, int] = (1, 3),
) -> str:
    """Generate lines of random pseudo-words. Different seeds produce no lines in common."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(*syllables))
        )

    lines = (
        " ".join(generate_word() for _ in range(min(line_words, words - start)))
        for start in range(0, words, line_words)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_document_rows(
    texts: Iterable[str | None], lang: str | None = "en", source: str | None = "web"
) -> list[tuple]:
    return [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, CORPUS_SCHEMAS["documents"], make_document_rows(texts))


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every corpus table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema_ddl in CORPUS_SCHEMAS.items():
        schema = StructType.fromDDL(schema_ddl)
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)
