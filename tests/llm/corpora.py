"""Builders for small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmill.llm.queries import DOCUMENTS
from tripmill.schemas import to_ddl

# Names of the operators' internal columns, plus two names that require quoting.
CONFLICTING_COLUMNS = (
    "id key row rows record row_key salt count size band offset place plan pass copy packed rare "
    "word ids line lines line_numbers redacted digest home tree a.b a`b"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, with at most three partitions."""
    names, rows = [field.split()[0] for field in schema.split(", ")], list(rows)
    columns = {name: [row[index] for row in rows] for index, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema).coalesce(3)


def documents(spark: SparkSession, texts: Iterable, **columns: Iterable) -> DataFrame:
    """Build one document per text, with ids from 0 and default metadata unless overridden."""
    texts = list(texts)
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["site"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return table(
        spark, zip(*(defaults | columns).values(), strict=True), to_ddl(DOCUMENTS)
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names conflict with internal columns and with ``output_columns``."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns))
    )


def preserves_conflicting_columns(rows: list[dict]) -> bool:
    """Return whether the `CONFLICTING_COLUMNS` added by `with_conflicting_columns` are unchanged."""
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    """Collect rows as dicts sorted by ``sort_key``, with nulls first."""
    return df.toArrow().sort_by(sort_key, null_placement="at_start").to_pylist()


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(count)]


def random_text(seed: int, word_count: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a single line of random words."""
    return " ".join(random_words(random.Random(seed), word_count, alphabet))
