"""Helpers for generating synthetic text and edge-case test data."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
NO_BROADCAST_CONF = {
    "spark.curbcast.broadcastLimitBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Names that the operators use for their own intermediate columns.
CLASHING_COLUMNS = """
    key _key _facts facts position positions lines line site node words fingerprint names kind value features label
    prediction probability _raw _chances _encoded _nearest document target c0 item seeds a.b
""".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` random words. Texts from different seeds have no phrases in common."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices("bdfgklmnprstaeiou", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split()
    for index in Random(str(seed)).sample(range(len(words)), num_replacements):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CLASHING_COLUMNS``, with that name as its value."""
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_survive(df: DataFrame) -> None:
    """Assert that the columns added by ``with_clashing_columns`` are unchanged in every row."""
    assert {tuple(row[name] for name in CLASHING_COLUMNS) for row in df.collect()} == {
        tuple(CLASHING_COLUMNS)
    }
