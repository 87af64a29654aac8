"""Test data generators. All words, texts and pages are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from acclaim.runtime import create_local_df

Rows = list[tuple[int | None, str | None]]

SYLLABLES = (
    "ka",
    "to",
    "mi",
    "ren",
    "sul",
    "pa",
    "dé",
    "vo",
    "lin",
    "gur",
    "e",
    "shi",
    "nu",
    "bar",
)
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """key row digest data group node rank size spans kept score verdict rest wanted start shard part words
    passage hash label host page new_text component_id license item_id count""".split()


def prose(seed: int, num_words: int, syllables: Iterable[str] = SYLLABLES) -> str:
    """Generate random sentences that share no passage with those of another seed."""
    rng, syllables = random.Random(f"prose {seed}"), list(syllables)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + ("." if pos % 9 == 8 or pos == num_words - 1 else "")
        for pos, word in enumerate(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Return null and duplicate IDs, duplicate rows, and null, empty, blank, unusual and very long texts."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (-4, "12 345 -- ?!"),
        (-5, "İstanbul ΟΔΟΣ 音楽 😀 a b c d \x00 <|endoftext|>  x\n\n y"),
        (-6, prose(-6, 40_000)),
        (-7, prose(-7, 90)),
        (-7, prose(-7, 90)),
        (-8, prose(-8_001, 70)),
        (-8, prose(-8_002, 70)),
        (None, prose(-9_001, 60)),
        (None, prose(-9_002, 60)),
        (None, None),
        (2**62, "word"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns whose names collide with operator columns."""
    df = create_local_df(spark, rows, schema).coalesce(3)
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


@contextmanager
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles run as multiple tasks, as they would on large data."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
