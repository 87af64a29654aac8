"""Tests that term weights are packed into blocks without joining the counts and match the join-based result."""

from dataclasses import replace

import numpy as np
import pytest

from acclaim import runtime
from acclaim.learning.text_features import TermWeighting
from acclaim.learning.trials import with_trial
from acclaim.operators import skew
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def counts(spark):
    """Return term counts with terms shared by both text fields, one null product key and a unique term per product."""
    keys = (
        "string(nullif(id DIV 40, 7)) AS asin",
        "if(id % 2 = 0, 'review', 'summary') AS text",
    )
    term = "if(id % 40 = 0, 'é' || id, string(id % 40 DIV 2)) AS term"
    return runtime.stage(
        spark.range(16_000).selectExpr(*keys, term, "1 + id % 301 AS term_count")
    )


@pytest.mark.parametrize("numeric", [(), ("x", "y")])
def test_blocks_are_built_without_joining_counts_over_broadcast_limit(
    spark, counts, numeric, monkeypatch
):
    products = spark.range(5, 420).selectExpr(
        "id", "string(id) AS asin", "id % 3 / 7 AS x", "nullif(id % 4, 1) AS y"
    )
    trials_df = products.selectExpr("id", "asin", "explode(array(-1, 0, 1)) AS trial")
    weighting = TermWeighting.learn_per_trial(
        counts, trials_df.where("id % 4 > trial + 1"), numeric
    )
    with monkeypatch.context() as patch:
        patch.setattr(runtime, "BROADCAST_ROWS", 0)
        patch.delattr(skew, "salted_join")
        features = weighting.features(products, counts)
        blocks = features.blocks(trials_df, dict).collect()
        cell_counts = features.cell_counts(trials_df).toArrow()
    joined_features = replace(features, cells=features.cells.table)
    np.testing.assert_equal(blocks, joined_features.blocks(trials_df, dict).collect())
    assert_same_rows(cell_counts, joined_features.cell_counts(trials_df).toArrow())


def test_handles_shards_without_products_counts_or_known_terms(spark, counts):
    df = with_trial(
        spark.sql("SELECT explode(array('3', 'unreviewed', 'unreviewed too')) AS asin")
    )
    for train_filter, expected in (("asin = '4'", [("3", 39)]), ("false", [])):
        features = TermWeighting.learn(counts, counts.where(train_filter)).features(
            df, counts
        )
        assert (
            list(map(tuple, features.cell_counts(df).drop("trial").collect()))
            == expected
        )


def test_extra_folds_add_per_term_but_not_per_cell_block_storage(spark, counts):
    products = spark.range(400).selectExpr("string(id) AS asin")

    def count_packed_bytes(num_folds):
        trials_df = products.selectExpr(
            "asin", f"explode(sequence(-1, {num_folds - 1})) AS trial"
        )
        features = TermWeighting.learn_per_trial(counts, trials_df).features(
            products, counts
        )
        return features._packed.selectExpr("sum(length(arrays))").first()[0]

    assert count_packed_bytes(4) - count_packed_bytes(1) < 3 * counts.count()
