"""Small synthetic text corpora for the tests."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.frames import frame

DOCUMENT_SCHEMA = "doc_id long, text string"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(word_count: int, seed: int, vocab_size: int = 100_000) -> str:
    """Generate random text with a few words per line."""
    rng = random.Random(seed)
    words = [f"word{rng.randrange(vocab_size)}" for _ in range(word_count)]
    return "".join(word + rng.choice("      \n") for word in words).rstrip()


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls, blanks, unusual characters, a very long text, and duplicate rows and ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Ünïcode İS kept \x00 \x1c 日本語 🙂 As IT is\r\n"),
        (6, generate_text(60_000, 6)),
        (7, generate_text(60, 7)),
        (7, generate_text(60, 7)),
        (7, generate_text(45, 70)),
        (8, "  " + generate_text(60, 7).replace(" ", " \t") + "\n"),
        (None, generate_text(50, 9)),
        (None, None),
        (-(2**63), "echo " * 300),
        (
            2**62,
            generate_text(30, 10)
            + " "
            + generate_text(60, 7)
            + " "
            + generate_text(30, 11),
        ),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return frame(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus one with special characters in its name, all set to 'mine'."""
    return df.withColumns(
        {name: lit("mine") for name in (*column_names, "odd.name `x`")}
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
