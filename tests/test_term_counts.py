"""Tests that reviews are co-located by product before their terms are counted."""

from collections import Counter
from itertools import groupby

from acclaim.operators import tfidf
from acclaim.operators.cleaning import ALL_TEXT_COLUMNS
from acclaim.operators.coverage import filter_listed_reviews


def test_term_counts_are_contiguous_per_product(odd):
    counts = tfidf.term_counts(
        odd.reviews, odd.products, odd.cleaner, ALL_TEXT_COLUMNS
    ).collect()
    asin_runs = [asin for asin, _ in groupby(row.asin for row in counts)]
    assert len(asin_runs) == len(set(asin_runs)) > 1


def test_term_counts_are_complete_when_hot_products_are_counted_separately(
    odd, monkeypatch
):
    listed_reviews = filter_listed_reviews(odd.reviews, odd.products)
    review_counts = Counter(row.asin for row in listed_reviews.collect()).values()
    monkeypatch.setattr(
        tfidf, "POPULAR_REVIEWS", (min(review_counts) + max(review_counts)) // 2
    )
    expected = Counter(
        map(
            tuple,
            tfidf.extract_term_occurrences(
                listed_reviews, odd.cleaner, ALL_TEXT_COLUMNS
            ).collect(),
        )
    )
    counts = tfidf.term_counts(
        odd.reviews, odd.products, odd.cleaner, ALL_TEXT_COLUMNS
    ).collect()
    assert sorted(map(tuple, counts)) == sorted(
        (*key, count) for key, count in expected.items()
    )
