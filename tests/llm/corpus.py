"""Test documents and DataFrame helpers. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.sources.tables import table_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
_SYLLABLES = "ka lo mi ren tu sha vel dor né ist un gra po zi".split()
_STOP_WORDS = "the of and to in a is".split()


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate deterministic sentences of synthetic words mixed with stop words."""
    rng, words = random.Random(seed), []
    for position in range(num_words):
        word = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        words.append(
            word.capitalize()
            if position % 10 == 0
            else word + "." * (position % 10 == 9)
        )
    return " ".join(words)


def with_words_replaced(text: str, positions, seed: int = 0) -> str:
    return " ".join(
        f"new{seed}x{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    records = [
        dict(
            zip(
                DOCUMENT_SCHEMA.names, (*row, "en", "web")[:4] if len(row) == 2 else row
            )
        )
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_extra_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({column: lit("extra") for column in columns})


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", None),
    (3, " \t\r\n\v\f", None, "web"),
    (4, "x" * 300_000, "en", "web"),
    (5, generate_prose(5, 200_000), "en", "web"),
    (6, "\0 é\u00a0😀\u2003İ ß \u212a 中文", "zh", "web"),
    (7, generate_prose(7), "en", "web"),
    (7, generate_prose(7), "en", "web"),
    (None, generate_prose(8), None, None),
]
