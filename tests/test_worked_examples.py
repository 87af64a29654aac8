"""Test aggregates and metrics on small synthetic datasets against hand-computed values."""

from hashlib import md5
from math import hypot, log, sqrt

import pytest

from acclaim.operators import features, metrics
from acclaim.plans import classifiers, ingest, products, text
from acclaim.plans.dataset import Dataset
from acclaim.runtime import create_local_df
from tests import made_up

REVIEWS = [
    (1, "train", "A", "ann", 100, "3.7", True, "Good songs.", "great", []),
    (2, "train", "A", "ann", 400, "1,234", False, "The bad album", None, None),
    (3, "train", "A", None, None, "12", None, None, "great", None),
    (4, "train", "B", "bob", 300, None, None, "box", "", None),
    (5, "train", "unlisted", "bob", 500, None, True, "box", "", None),
    (6, "test1", "A", "cy", 0, "99", True, "good", "good", None),
]
# Label and probability: three true positives, a false positive, two false negatives and four true negatives.
LABEL_SCORE_PAIRS = [(1, 0.9)] * 3 + [(0, 0.8)] + [(1, 0.5)] * 2 + [(0, 0.1)] * 4

# The `shop` dataset has two fit examples, one holdout example, products without reviews, and an orphaned review.
LIKED, DISLIKED, HELD_OUT = "A", "B", "C"
TEXTS_BY_SPLIT_AND_LABEL = {
    ("train", LIKED): ("good songs", "gem"),
    ("train", DISLIKED): ("bad songs songs", "flaw"),
    ("train", HELD_OUT): ("good box", ""),
    ("train", "stray"): ("good", ""),
    ("test1", "T1"): ("good songs", "gem"),
    ("test1", "T2"): ("bad songs songs", "flaw"),
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    labelled_products = [
        (LIKED, "train", 1),
        (DISLIKED, "train", 0),
        (HELD_OUT, "train", 1),
        ("U", "train", 0),
    ]
    tables = {
        "reviews": [
            (
                review_id,
                *key,
                "ann",
                0,
                None,
                True,
                *TEXTS_BY_SPLIT_AND_LABEL[key],
                None,
            )
            for review_id, key in enumerate(TEXTS_BY_SPLIT_AND_LABEL)
        ],
        "products": labelled_products
        + [(asin, "test1", None) for asin in ("T1", "T2", "T3")],
        "released_labels": [
            ("T1", "test1", 1),
            ("T1", "test1", 1),
            ("T2", "test1", 1),
            ("T3", "test1", 0),
        ],
    }
    return Dataset(
        spark,
        made_up.write_tables(
            tmp_path_factory.mktemp("shop"), made_up.WORD_LISTS | tables
        ),
    )


@pytest.fixture
def scored(spark):
    df = create_local_df(spark, LABEL_SCORE_PAIRS, "label int, probability double")
    return df.selectExpr("*", "int(probability > 0.5) AS prediction")


def test_product_features_match_hand_computed_values(spark, tmp_path):
    tables = made_up.WORD_LISTS | {
        "reviews": REVIEWS,
        "products": [("A", "train", 1), ("B", "train", 0)],
    }
    product_a, product_b = (
        Dataset(spark, made_up.write_tables(tmp_path, tables))
        .feature_table()
        .orderBy("asin")
        .collect()
    )
    # A word with valence v has compound score v / sqrt(v^2 + 15). With one neutral word, its share is (|v| + 1) / (|v| + 2).
    review_compound = (0.4588 - 0.5423) / 3
    summary_compound = 2 * 0.6124 / 3
    expected = {
        "unique_reviewers": 1,
        "review_count": 2,
        "mean_votes": (3 + 0 + 12) / 3,
        "max_votes": 12,
        "verified_count": 1,
        "verified_share": 1 / 2,
        "image_share": 1 / 3,
        "first_review_time": 100,
        "first_review_scaled": 0,
        "review_span_scaled": 10,
        "mean_review_words": 4 / 3,
        "mean_summary_words": 2 / 3,
        "review_compound": review_compound,
        "summary_compound": summary_compound,
        "review_majority": 0,
        "summary_majority": 1,
        "review_pos": 0.75 / 3,
        "review_neg": 0.778 / 3,
        "summary_pos": 2 / 3,
        "summary_neg": 0,
        "review_pos_neg_ratio": 3.75 / 3.778,
        "summary_pos_neg_ratio": 5 / 3,
        "summary_review_ratio": (summary_compound + 1) / (review_compound + 1),
    }
    assert {
        name: product_a[name] for name in features.NUMERIC_FEATURES
    } == pytest.approx(expected)
    assert (
        product_b.verified_share,
        product_b.first_review_scaled,
        product_b.review_span_scaled,
    ) == (None, 5, 0)


def test_class_stats_ignore_nulls_and_use_sample_variance(spark):
    rows = [
        ("A", "train", 1, 1.0),
        ("B", "train", 1, 4.0),
        ("C", "train", 1, None),
        ("D", "train", 0, 7.0),
    ]
    df = create_local_df(
        spark,
        [*rows, ("E", "test1", 1, 9.0)],
        "asin string, split string, awesomeness int, x double",
    )
    assert sorted(features.compute_class_stats(df).collect()) == [
        (0, "x", 1, 1, 7, None),
        (1, "x", 3, 2, 2.5, 4.5),
    ]


def test_confusion_counts_and_derived_reports(scored):
    counts_df = metrics.confusion_counts(scored)
    assert counts_df.first() == pytest.approx((10, 3, 1, 2, 4, 0.7, 6 / 9))
    assert sorted(metrics.confusion_matrix(counts_df).collect()) == [
        (0, 0, 4),
        (0, 1, 1),
        (1, 0, 2),
        (1, 1, 3),
    ]
    report = {
        scope: values
        for scope, *values in metrics.classification_report(counts_df).collect()
    }
    assert report["0"] == pytest.approx([4 / 6, 4 / 5, 8 / 11, 5, 0.7])
    assert report["1"] == pytest.approx([3 / 4, 3 / 5, 6 / 9, 5, 0.7])
    assert report["macro"] == pytest.approx([17 / 24, 0.7, 23 / 33, 10, 0.7])
    assert scored.agg(
        metrics.error_rate(), metrics.error_rate(among="label = 1")
    ).first() == pytest.approx((0.3, 0.4))


def test_probability_metrics_and_fold_summary(spark, scored):
    log_loss = -(7 * log(0.9) + log(0.2) + 2 * log(0.5)) / 10
    assert metrics.probability_metrics(scored).first() == pytest.approx(
        (10, log_loss, 0.7, 3 / 4, 3 / 5, 6 / 9)
    )
    folds_df = create_local_df(
        spark, [(0.2, 0.5), (0.5, 0.5), (0.8, 0.8)], "f1 double, accuracy double"
    )
    assert metrics.summarize_folds(folds_df).first() == pytest.approx(
        (0.5, sqrt(0.06), 0.6)
    )


def test_split_coverage_label_totals_and_feature_preview(spark, shop):
    unmatched_df = (
        ingest.split_coverage(spark, shop)
        .where("status != 'matched' OR review_rows != 1")
        .drop("split")
    )
    unreviewed = [("T3", 0, "no_reviews", False), ("U", 0, "no_reviews", True)]
    assert sorted(unmatched_df.collect()) == [
        *unreviewed,
        ("stray", 1, "no_product", False),
    ]
    assert ingest.label_totals(spark, shop).collect() == [
        ("test1", 4, 3, 3, 2, 1, 2 / 3)
    ]
    preview = products.feature_preview(spark, shop).collect()
    assert [row.asin for row in preview] == [*sorted([LIKED, DISLIKED, HELD_OUT]), "T1"]


def test_holdout_split_and_stratified_folds(spark, shop):
    examples = [(LIKED, 1, "fit"), (DISLIKED, 0, "fit"), (HELD_OUT, 1, "holdout")]
    expected_split = [
        (asin, label, int(md5(f"1:{asin}".encode()).hexdigest()[:8], 16), subset)
        for asin, label, subset in examples
    ]
    assert sorted(classifiers.holdout_split(spark, shop).collect()) == sorted(
        expected_split
    )
    expected_folds = [(HELD_OUT, 1, 0, None), (LIKED, 1, 1, 0), (DISLIKED, 0, 0, 0)]
    assert sorted(classifiers.stratified_folds(spark, shop).collect()) == sorted(
        expected_folds
    )
