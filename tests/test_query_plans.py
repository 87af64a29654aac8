"""Tests for query plan properties that affect performance at scale."""

import re

import pytest

from acclaim.plans import products, text
from acclaim.plans.dataset import Dataset


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_totals_run_in_jvm_and_push_down_split_filter(spark, sample_tables, capsys):
    plan = get_query_plan(Dataset(spark, sample_tables).totals(["train"]), capsys)
    assert not re.search(
        "Python|Arrow|Window|CartesianProduct|NestedLoop|SortAggregate|ObjectHashAggregate",
        plan,
    )
    assert "EqualTo(split,train)" in plan
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "job", [text.clean_text, text.review_sentiment, text.sentiment_with_stop_words]
)
def test_reviews_are_cleaned_and_scored_in_one_scan_without_a_shuffle(
    spark, odd, job, capsys, monkeypatch
):
    monkeypatch.setattr("acclaim.plans.dataset.spread", lambda df, key: df)
    plan = get_query_plan(job(spark, odd.tables), capsys)
    assert (
        not re.search("Exchange|Join|Generate|Python|from_json", plan)
        and plan.count("ReadSchema") == 1
    )


def test_product_activity_prunes_review_text_column(spark, sample_tables, capsys):
    assert "review_text" not in get_query_plan(
        products.product_activity(spark, sample_tables), capsys
    )


def test_product_sentiment_skips_distinct_author_count(spark, sample_tables, capsys):
    assert "count(distinct" not in get_query_plan(
        products.product_sentiment(spark, sample_tables), capsys
    )


def test_content_words_plan_has_no_join_or_window(spark, sample_tables, capsys):
    plan = get_query_plan(text.content_words(spark, sample_tables), capsys)
    assert not re.search("Join|Window", plan) and plan.count("regexp_extract_all") == 1


def test_class_profile_scores_only_training_split(spark, sample_tables, monkeypatch):
    requested_splits = []
    original_totals = Dataset.totals
    monkeypatch.setattr(
        Dataset,
        "totals",
        lambda dataset, splits: requested_splits.append(splits)
        or original_totals(dataset, splits),
    )
    products.class_feature_profile(spark, sample_tables)
    assert requested_splits == [["train"]]
