"""Test data builders. All products, authors, texts and word lists are synthetic."""

import random
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acclaim.learning.sparse import SparseFeatures
from acclaim.sources.tables import SCHEMAS

WORD_LISTS = {
    "stop_words": [
        (word,)
        for word in (
            "the",
            "the",
            "a",
            "is",
            "not",
            "very",
            "do",
            "don't",
            "it",
            "be",
            "no",
        )
    ],
    "noun_lemmas": [
        (lemma,)
        for lemma in "album song box wolf city woman men man glass glasses mouse ax axis x gem flaw be Tune".split()
    ],
    "noun_exceptions": [
        ("mice", "mouse"),
        ("mice", "mouse"),
        ("axes", "axis"),
        ("axes", "ax"),
        ("songs", "unlisted"),
        ("q", "gem"),
    ],
    "sentiment_lexicon": [
        ("good", 2.0),
        ("great", 3.0),
        ("bad", -2.5),
        ("dull", -1.7),
        ("gem", 2.3),
        ("flaw", -1.1),
        ("flaws", 4.0),
        ("okay", 0.1),
        ("plain", 0.0),
        ("super", 2.9),
        ("no", -1.2),
        (":)", 2.0),
    ],
    "sentiment_modifiers": [
        ("very", "booster"),
        ("really", "booster"),
        ("super", "booster"),
        ("slightly", "dampener"),
        ("not", "negator"),
        ("never", "negator"),
        ("no", "negator"),
    ],
}
FILLER_WORDS = """the a is not very Don't can't it's albums songs boxes wolves cities women men glasses mice axes xs q z bes
    tunes really super slightly never least no okay plain well-made mp3 1,200 a,1 wait... end. (aside) this--that
    "quoted" café ΟΔΟΣ İyi 音楽 😀 :) <br/> rock'n'roll fans' they'll've""".split()
SENTIMENT_WORDS = (
    ["bad", "DULL.", "flaws,", "good"],
    ["good", "Great!", "gems", "bad"],
)
RAW_VOTE_VALUES = (
    None,
    None,
    None,
    "3",
    "12",
    "1,234",
    "3.7",
    " 5 ",
    "",
    "NaN",
    "1e2",
    "-1",
    "5d",
)
SPLITS = ("train",) * 7 + ("test1", "test2", "test3")


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    asins = [f"{i:010d}" if i % 3 else f"B{i}é" for i in range(150)]
    products = [
        (asin, SPLITS[i % 10], rng.randint(0, 1)) for i, asin in enumerate(asins)
    ]
    unmatched = [
        (None, "train", 0),
        ("unlisted", "train", 1),
        (products[1][0], "test1", 0),
    ]

    def make_text(label: int, max_words: int) -> str | None:
        words = [
            rng.choice(SENTIMENT_WORDS[label] if rng.random() < 0.3 else FILLER_WORDS)
            for _ in range(rng.randint(0, max_words))
        ]
        return (
            None
            if rng.random() < 0.05
            else "".join(word + rng.choice("     \t\n ") for word in words)
        )

    def make_review(asin: str | None, split: str, label: int) -> tuple:
        reviewer_id = rng.choice([None, "", *(f"U{i}" for i in range(25))])
        timestamp = rng.choice([None, *range(1_450_000_000, 1_540_000_000, 3_456_000)])
        verified = rng.choice([True, False, bool(label), None])
        image = rng.choice([None, None, [], ["picture"]])
        return (
            split,
            asin,
            reviewer_id,
            timestamp,
            rng.choice(RAW_VOTE_VALUES),
            verified,
            make_text(label, 30),
            make_text(label, 4),
            image,
        )

    reviews = [
        make_review(*product)
        for product in products[:140] + unmatched
        for _ in range(rng.randint(1, 6))
    ]
    reviews += [make_review(*products[0]) for _ in range(len(reviews) // 2)] + reviews[
        :10
    ]
    reviews.append(
        ("train", products[140][0], None, None, None, None, None, None, None)
    )
    reviews.append(
        (
            "train",
            products[141][0],
            "U1",
            1_500_000_000,
            None,
            True,
            "bad " * 400,
            "good",
            None,
        )
    )
    rng.shuffle(reviews)
    released = [product for product in products if product[1] in ("test1", "test2")]
    return {
        **WORD_LISTS,
        "reviews": [(2**33 + 3 * i, *row) for i, row in enumerate(reviews)],
        "products": [
            (asin, split, {5: None, 6: 2}.get(i, label) if split == "train" else None)
            for i, (asin, split, label) in enumerate(products)
        ],
        "released_labels": [
            *released[1:],
            *released[1:4],
            (*released[0][:2], None),
            ("unlisted", "test1", 1),
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    output_dir.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            to_arrow_table(table_name, rows), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def names(x: np.ndarray) -> tuple[str, ...]:
    return tuple(f"x{column}" for column in range(x.shape[1]))


def keys(count: int) -> np.ndarray:
    return np.array([f"P{i:06d}" for i in range(count)])


def examples(
    spark: SparkSession, x: np.ndarray, y: np.ndarray, **columns: np.ndarray
) -> DataFrame:
    """Build a DataFrame of labelled examples whose keys sort in the row order of `x`."""
    features = dict(zip(names(x), x.T))
    return spark.createDataFrame(
        pa.table(
            {"asin": keys(len(y)), "label": y.astype("int32"), **features, **columns}
        )
    )


def make_sparse_features(
    spark: SparkSession, x: np.ndarray, section: int = 0
) -> SparseFeatures:
    rows, columns = np.nonzero(x)
    coordinates = {
        "asin": keys(len(x))[rows],
        "column": columns,
        "section": np.full(len(rows), section),
    }
    cells = coordinates | {"value": x[rows, columns]}
    return SparseFeatures(spark.createDataFrame(pa.table(cells)), x.shape[1], len(rows))


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    return (
        df.toArrow().to_pandas().sort_values([*sort_cols] or "asin", ignore_index=True)
    )
