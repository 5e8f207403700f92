"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' internal columns, plus two that require quoting.
CLASHING_COLUMNS = [
    "key",
    "Key_",
    "first",
    "position",
    "copies",
    "cuts",
    "overlap",
    "row",
    "hash",
    "other_id",
    "a.b",
    "c d",
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def create_df(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = DOCUMENTS_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from the rows, repartitioned into ``partitions`` partitions."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema).repartition(partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS`` as a literal column holding its own name."""
    return docs.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_preserved(rows: Sequence[dict]) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(
    rng: random.Random, n_sentences: int, words_per_sentence: int = 8
) -> str:
    return " ".join(
        " ".join(generate_words(rng, words_per_sentence)).capitalize() + "."
        for _ in range(n_sentences)
    )


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Lowercase the ASCII letters in the text and return all matches of the pattern."""
    return re.findall(
        pattern,
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )
