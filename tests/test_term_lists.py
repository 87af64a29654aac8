"""Tests that shuffling counts as a few lists per product gives the same vocabulary and cells as one row per term."""

from dataclasses import replace

import numpy as np
import pytest

from acclaim import runtime
from acclaim.learning import term_cells
from acclaim.learning.sparse import per_shard
from acclaim.learning.text_features import TermWeighting
from acclaim.learning.trials import with_trial
from acclaim.operators import tfidf
from acclaim.operators.skew import salted_join


@pytest.fixture(scope="module")
def counts(spark):
    """Return counts for 50 terms per product and text field, with synthetic terms resembling delimiters and escapes."""
    edge_case_terms = (
        "array('two words', ' ', '', '%', '%20', '%25', '%2520', 'é', NULL)"
    )
    term = f"if(id % 50 < 9, {edge_case_terms}[id % 50], string(id % 1009)) AS term"
    keys = (
        "string(nullif(id DIV 100, 7)) AS asin",
        "if(id % 100 < 50, 'review', 'summary') AS text",
    )
    return runtime.stage(
        spark.range(8000).selectExpr(*keys, term, "1 + id % 301 AS term_count")
    )


@pytest.fixture(scope="module")
def products(spark):
    return spark.range(3, 90).selectExpr("string(id) AS asin")


def test_vocabulary_is_fitted_from_term_lists_when_documents_exceed_broadcast_limit(
    counts, products, monkeypatch
):
    def collect_vocabulary():
        return sorted(
            tfidf.fit_vocabulary(
                counts, products, {"": "true", "_0": "asin < '5'"}
            ).collect(),
            key=repr,
        )

    def salted_join_spy(df, *args, **kwargs):
        shuffle_sizes.append(df.count())
        return salted_join(df, *args, **kwargs)

    expected, shuffle_sizes = collect_vocabulary(), []
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(tfidf, "salted_join", salted_join_spy)
    assert collect_vocabulary() == expected
    assert 0 < sum(shuffle_sizes) < counts.count() / 40


@pytest.mark.parametrize("order, most_rows", [("asin", 200), ("term", 8000)])
def test_cells_are_packed_from_term_lists_regardless_of_partitioning(
    counts, products, order, most_rows, monkeypatch
):
    features = TermWeighting.learn(counts, products).features(
        products, counts.repartition(4, order)
    )
    shuffle_sizes = []
    monkeypatch.setattr(
        term_cells,
        "per_shard",
        lambda *args: shuffle_sizes.append(args[0].count()) or per_shard(*args),
    )
    joined_features = replace(features, cells=features.cells.table)
    df = with_trial(products)
    np.testing.assert_equal(
        features.blocks(df, dict).collect(), joined_features.blocks(df, dict).collect()
    )
    assert max(shuffle_sizes) < most_rows
