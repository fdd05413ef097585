"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

# Column names the operators use internally.
INTERNAL_COLUMN_NAMES = """
    row key root fingerprint words spans kept start count rank place slot shard size lot position score label findings
    _block _group _serial _origin
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of ``num_words`` synthetic words."""
    rng = random.Random(seed)
    syllables = "ka lo mi re su ten ar ñe ö vi Pa do un el ba".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows(
    long_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows with nulls, blanks, duplicate rows and IDs, unusual characters and one very long text."""
    return [
        (5, generate_text(1, 80)),
        (5, generate_text(1, 80)),
        (5, generate_text(2, 70)),
        (None, generate_text(3, 60)),
        (None, None),
        (-3, generate_text(2, 70).upper()),
        (2**62, generate_text(3, 60)),
        (0, None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c"),
        (3, "One"),
        (4, "two  Words"),
        (6, "Ünï cödé 漢字 🙂🙂 \x00 İ K it's\n\n\nend " * 9),
        (7, "a" * 5000),
        (8, generate_text(4, long_words)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    extra_columns = {
        name: lit("extra") for name in [*INTERNAL_COLUMN_NAMES, "dotted.name"]
    }
    return make_dataframe(spark, schema, rows).repartition(3).withColumns(extra_columns)


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
