import pyarrow.parquet as pq
import pytest

from acclaim.operators.cleaning import TextCleaner
from acclaim.operators.features import NUMERIC_FEATURES
from acclaim.operators.numbering import number_rows
from acclaim.operators.sentiment import SentimentScorer
from acclaim.plans import stored
from acclaim.sources.versions import (
    COMMIT_MARKER,
    VersionedFolder,
    publish,
    read_published,
)
from tests import made_up
from tests.comparing import assert_same_rows


def test_interrupted_write_keeps_previous_version_published(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish(spark.range(3), path)
    with pytest.raises(InterruptedError), VersionedFolder(
        spark, path
    ).next_version() as version_path:
        spark.range(9).write.parquet(version_path)
        raise InterruptedError
    assert read_published(spark, path).count() == 3
    publish(spark.range(5), path)
    assert read_published(spark, path).count() == 5


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = number_rows(
            spark.range(1000).selectExpr("999 - id AS value"), "number", ["value"]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert sorted(map(tuple, numbered_df.collect())) == [
        (value, value) for value in range(1000)
    ]


def test_committed_splits_are_reused_and_uncommitted_splits_recomputed(
    spark, odd, tmp_path, monkeypatch
):
    expected = stored.scored_reviews_checkpoint(spark, odd, str(tmp_path)).toArrow()
    next(tmp_path.glob(f"*/split-test1/*/{COMMIT_MARKER}")).unlink()
    assert_same_rows(
        stored.scored_reviews_checkpoint(spark, odd, str(tmp_path)).toArrow(), expected
    )
    assert [
        len(list(tmp_path.glob(f"*/split-{split}/v*"))) for split in ("train", "test1")
    ] == [1, 2]
    monkeypatch.delattr(TextCleaner, "clean")
    extended_df = stored.extended_features(spark, odd, str(tmp_path))
    scores = stored.materialize_scored_reviews(odd, str(tmp_path))
    recomputed_df = stored.with_joined_texts(
        stored.with_extra_features(extended_df, scores), scores
    )
    assert_same_rows(recomputed_df.toArrow(), extended_df.toArrow())


def test_splits_are_scored_in_one_pass_and_new_file_rescores_only_affected_splits(
    spark, tmp_path, monkeypatch
):
    def write_and_score(name, *splits):
        rows = [
            (hash((name, split)), split, "007", None, None, "", None, "good", None, [])
            for split in splits
        ]
        pq.write_table(
            made_up.to_arrow_table("reviews", rows), tmp_path / "reviews.parquet" / name
        )
        return stored.scored_reviews_checkpoint(spark, tables_dir, f"{tmp_path}/output")

    def score_spy(scorer, df, texts):
        splits_per_pass.append(sorted(row.split for row in df.collect()))
        return original_score(scorer, df, texts)

    tables_dir = made_up.write_tables(tmp_path, made_up.WORD_LISTS)
    splits_per_pass = []
    original_score = SentimentScorer.clean_and_score
    (tmp_path / "reviews.parquet").mkdir()
    monkeypatch.setattr(SentimentScorer, "clean_and_score", score_spy)
    write_and_score("old.parquet", "", "a/b=*", "train")
    scored_df = write_and_score("new.parquet", "a/b=*", "test1")
    assert splits_per_pass == [["", "a/b=*", "train"], ["a/b=*", "a/b=*", "test1"]]
    assert sorted(row.split for row in scored_df.collect()) == [
        "",
        "a/b=*",
        "a/b=*",
        "test1",
        "train",
    ]
    train_df = read_published(
        spark, f"{tmp_path}/output/{stored.SCORED_REVIEWS}/split-train"
    )
    assert train_df.select("split", "review_clean").collect() == [("train", "good")]


def test_stored_scores_are_not_reused_for_changed_reviews(spark, tmp_path):
    tables = made_up.make_edge_case_tables()
    for count in (2, 3):
        reviews = [row for row in tables["reviews"] if row[1] == "train"][:count]
        tables_dir = made_up.write_tables(tmp_path, tables | {"reviews": reviews})
        assert stored.scored_reviews_checkpoint(spark, tables_dir).count() == count


def test_same_size_nested_file_rewrite_is_detected_and_label_change_skips_rescoring(
    spark, tmp_path, monkeypatch
):
    nested_path = tmp_path / "reviews.parquet" / "day=1" / "a.parquet"
    file_sizes = set()
    nested_path.parent.mkdir(parents=True)
    tables_dir = made_up.write_tables(
        tmp_path, made_up.WORD_LISTS | {"products": [("A", "train", 0)]}
    )
    for verified in (True, False):
        review = 1, "train", "A", "U", 0, None, verified, "good", "", None
        pq.write_table(made_up.to_arrow_table("reviews", [review]), nested_path)
        file_sizes.add(nested_path.stat().st_size)
        assert (
            stored.scored_reviews_checkpoint(spark, tables_dir).first().verified
            == verified
        )
    assert len(file_sizes) == 1
    made_up.write_tables(tmp_path, {"products": [("A", "train", 1)]})
    monkeypatch.delattr(SentimentScorer, "clean_and_score")
    assert stored.extended_features(spark, tables_dir).first().awesomeness == 1


def test_numeric_features_are_stored_even_if_text_concatenation_fails(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "whole_documents", None)
    with pytest.raises(TypeError):
        stored.extended_features(spark, odd, str(tmp_path))
    assert set(NUMERIC_FEATURES) <= set(
        read_published(spark, f"{tmp_path}/{stored.NUMERIC_FEATURES}").columns
    )
