"""Synthetic text and DataFrame helpers for the corpus tests."""

import random
from collections import Counter
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"

VOCABULARY = [
    "".join(parts)
    for parts in product("bdfgklmnprst", "aeiou", ["", "n", "ra", "lo", "ske", "mü"])
]
_CUMULATIVE_WEIGHTS = list(
    accumulate(1 / rank for rank in range(2, len(VOCABULARY) + 2))
)


def sample_words(rng: random.Random, count: int) -> list[str]:
    return rng.choices(VOCABULARY, cum_weights=_CUMULATIVE_WEIGHTS, k=count)


def prose(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(sample_words(rng, rng.randint(4, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = sample_words(rng, rng.randint(0, 1))
    return words


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one whose name requires quoting."""
    return df.withColumns({name: F.lit("theirs") for name in (*names, "odd.name")})


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))
