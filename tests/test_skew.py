"""Tests for data skew from one hot product and one hot term, without broadcast joins or adaptive execution."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from acclaim import runtime
from acclaim.operators import skew, tfidf
from acclaim.operators.skew import lookup, salted_join, tiered_lookup
from tests.comparing import assert_same_rows

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def unaided(spark):
    original_conf = {name: spark.conf.get(name) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module")
def counts(spark):
    """Return skewed term counts: a third of the rows share one product, and another third share one term."""
    asin = "if(id % 3 = 0, 'hit', string(id DIV 3)) AS asin"
    term = "if(id % 3 = 1, 'the', string(id DIV 3)) AS term"
    return runtime.stage(
        spark.range(60_000).selectExpr(
            asin, "'review' AS text", term, "1 + id % 7 AS term_count"
        )
    )


def partition_skew_ratio(df):
    """Return the ratio of the largest partition's row count to the mean."""
    sizes = np.bincount(df.select(spark_partition_id()).toArrow()[0])
    return sizes.max() / sizes.mean()


def test_salting_preserves_tfidf_weights_and_balances_partitions(
    counts, unaided, monkeypatch
):
    def compute_weights():
        return tfidf.compute_tfidf(
            counts,
            runtime.stage(
                tfidf.fit_vocabulary(counts, counts.select("asin").distinct())
            ),
        )

    expected = compute_weights().toArrow()
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 0)
    salted_df = compute_weights()
    assert_same_rows(salted_df.toArrow(), expected)
    assert partition_skew_ratio(salted_df) < 1.6
    terms = counts.select("term").distinct()
    assert (
        partition_skew_ratio(lookup(counts, terms, ["term"]))
        < 1.6
        < 5
        < partition_skew_ratio(counts.join(terms, "term"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, how):
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN id END AS key"
    )
    lookup_df = spark.range(100).selectExpr("id DIV 2 * 2 AS key", "id AS value")
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], how).toArrow(),
        df.join(lookup_df, "key", how).toArrow(),
    )


def test_vocabulary_over_broadcast_limit_shuffles_only_rare_term_counts(
    spark, monkeypatch
):
    term = "string(if(id % 20 = 0, id, id % 20)) AS term"
    counts = spark.range(8000).selectExpr(
        "string(id DIV 20) AS asin", "'review' AS text", term, "2L AS term_count"
    )
    vocabulary = runtime.stage(
        tfidf.fit_vocabulary(counts, counts.select("asin").distinct())
    )
    shuffle_sizes = []
    expected = tfidf.compute_tfidf(counts, vocabulary).toArrow()
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 400)
    monkeypatch.setattr(
        skew,
        "salted_join",
        lambda *args: shuffle_sizes.append(args[0].count()) or salted_join(*args),
    )
    assert_same_rows(tfidf.compute_tfidf(counts, vocabulary).toArrow(), expected)
    assert 0 < sum(shuffle_sizes) <= 400


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiered_lookup_matches_plain_join(spark, how, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 3)
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN id END AS key"
    )
    lookup_df = spark.range(900).selectExpr(
        "nullif(id DIV 2 * 2, 8) AS key", "id AS value"
    )
    assert_same_rows(
        tiered_lookup(df, lookup_df, ["key"], how).toArrow(),
        df.join(lookup_df, "key", how).toArrow(),
    )


def test_few_rows_with_long_strings_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_TEXT_BYTES", 100)
    dfs = [spark.range(2).selectExpr(f"repeat('x', {size})") for size in (50, 51)]
    assert [runtime.can_broadcast(df) for df in dfs] == [True, False]


def test_tfidf_product_filter_adds_no_extra_shuffle_of_counts(counts, monkeypatch):
    products = counts.select("asin").where("NOT endswith(asin, '7')")
    join_keys = []
    vocabulary = runtime.stage(tfidf.fit_vocabulary(counts, products.distinct()))
    expected = tfidf.compute_tfidf(
        counts.join(products, "asin", "semi"), vocabulary
    ).toArrow()
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(
        skew,
        "salted_join",
        lambda *args: join_keys.append(args[2]) or salted_join(*args),
    )
    assert_same_rows(
        tfidf.compute_tfidf(counts, vocabulary, products).toArrow(), expected
    )
    assert join_keys == [["text", "term"], ["asin", "text"]]
