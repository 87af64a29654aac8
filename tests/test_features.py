import numpy as np
import pytest

from acclaim import runtime
from acclaim.operators import documents, scaling
from acclaim.operators.coverage import filter_listed_reviews
from acclaim.plans import products, text
from acclaim.plans.sql import load_query
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.made_up import to_sorted_pandas


def test_all_splits_can_be_scaled_by_training_range(spark, odd):
    timing = run_duckdb_query(load_query("product_timing"), odd.tables).to_pandas()[
        ["split", "asin", "first_review_time"]
    ]
    low, high = timing[timing.split == "train"].first_review_time.agg(["min", "max"])
    joined = to_sorted_pandas(
        products.product_features(spark, odd, scale_like="train")
    ).merge(timing)
    np.testing.assert_allclose(
        joined.first_review_scaled, 10 * (joined.first_review_time - low) / (high - low)
    )


def test_scaling_matches_sql_when_splits_exceed_broadcast_limit(
    spark, odd, monkeypatch
):
    monkeypatch.setattr(scaling, "BROADCAST_GROUPS", 1)
    assert_same_rows(
        products.product_timing(spark, odd).toArrow(),
        run_duckdb_query(load_query("product_timing"), odd.tables),
    )


@pytest.mark.parametrize("broadcast_rows", [runtime.BROADCAST_ROWS, 0])
def test_filter_listed_reviews_matches_inner_join(odd, broadcast_rows, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", broadcast_rows)
    expected = run_duckdb_query(
        "SELECT review_id FROM reviews JOIN products USING (split, asin)", odd.tables
    )
    assert_same_rows(
        filter_listed_reviews(odd.reviews, odd.products).select("review_id").toArrow(),
        expected,
    )


def test_chunked_concatenation_for_popular_products_matches_sql(
    spark, odd, monkeypatch
):
    monkeypatch.setattr(documents, "POPULAR_REVIEWS", 4)
    assert_same_rows(
        text.product_documents(spark, odd).toArrow(),
        run_duckdb_query(load_query("product_documents"), odd.tables),
    )


def assert_close_counts(estimates, exact):
    error = (estimates - exact).abs()
    assert (error <= np.maximum(0.05 * exact, 1)).mean() >= 0.99 and (
        error <= np.maximum(0.15 * exact, 3)
    ).all()


def test_approx_unique_reviewers_is_within_tolerance_and_zero_only_without_reviews(
    spark, odd
):
    exact = run_duckdb_query(load_query("product_activity"), odd.tables).to_pandas()
    joined = to_sorted_pandas(products.approx_unique_reviewers(spark, odd)).merge(
        exact, how="outer"
    )
    assert_close_counts(joined.reviewer_estimate, joined.unique_reviewers)
    assert ((joined.reviewer_estimate == 0) == (joined.review_count == 0)).all()


def test_approx_document_frequency_is_within_tolerance_for_every_term(spark, sample):
    exact = run_duckdb_query(load_query("tfidf_vocabulary"), sample.tables).to_pandas()
    joined = to_sorted_pandas(
        text.approx_document_frequency(spark, sample), "term"
    ).merge(exact, on="term", how="outer")
    assert_close_counts(joined.document_estimate, joined.document_count)
