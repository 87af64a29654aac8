"""Tests for incremental tables: bounded file counts, idempotent replays, interrupted writes and bucket pruning."""

from collections import Counter

import pytest

from acclaim.operators.sentiment import SentimentScorer
from acclaim.plans import maintenance
from acclaim.plans.dataset import Dataset
from acclaim.runtime import create_local_df
from acclaim.sources import files, growing_tables
from acclaim.sources.growing_tables import (
    AppendTable,
    GrowingTable,
    KeyedTable,
    open_table,
)
from acclaim.streaming.loads import FeatureStore, ReviewBatch, VocabularyStore
from tests import made_up
from tests.comparing import assert_same_rows


def numbers(spark, *bounds):
    return spark.range(*bounds, numPartitions=1)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_appends_are_idempotent_and_file_count_stays_bounded(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    max_segments = 0
    for batch in range(100):
        table.append(numbers(spark, batch, batch + 1), f"batch.{batch}")
        max_segments = max(max_segments, len(table.segments()))
    assert (
        len(table.read().inputFiles())
        <= max_segments
        <= growing_tables.MERGED_SEGMENTS + 3
    )
    assert spark.read.parquet(f"{tmp_path}/v*").count() < 100 * 5
    for batch in (0, 57, 99):
        table.append(numbers(spark, 5), f"batch.{batch}")
        assert ids(table.batch(f"batch.{batch}")) == [batch]
    assert ids(table.read()) == list(range(100))


def test_compacted_table_accepts_new_batches_and_ignores_superseded_folders(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path))
    for batch in range(3):
        table.append(spark.range(4 * batch, 4 * batch + 4, numPartitions=2), str(batch))
    superseded = [
        row.superseded for row in maintenance.compact_table(spark, table.path).collect()
    ]
    assert len(superseded) == 3 and len(table.read().inputFiles()) == 1
    table.compact()
    table.append(numbers(spark, 12, 13), "3")
    table.append(numbers(spark, 99), "1")
    assert ids(table.read()) == list(range(13)) and table.superseded() == superseded
    assert not any(
        folder in path for folder in superseded for path in table.read().inputFiles()
    )


def test_compacted_file_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path))
    table.append(spark.range(80_000, numPartitions=8), "all")
    monkeypatch.setattr(
        growing_tables, "FILE_BYTES", files.total_bytes(spark, table.path) // 2 + 1
    )
    table.compact()
    assert len(table.read().inputFiles()) == 2


def test_interrupted_or_conflicting_compaction_leaves_table_intact(
    spark, tmp_path, monkeypatch
):
    def interrupt_write(*_):
        raise InterruptedError

    table = AppendTable(spark, str(tmp_path))
    table.append(numbers(spark, 2), "a")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_bytes", interrupt_write)
        table.compact()
    assert ids(table.read()) == [0, 1]
    monkeypatch.setattr(
        files, "total_bytes", lambda *_: table.append(numbers(spark, 2, 3), "b") or 1
    )
    with pytest.raises(RuntimeError, match="Another writer"):
        table.compact()
    assert ids(table.read()) == [0, 1, 2]


def test_upsert_keeps_latest_row_per_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(growing_tables, "MERGED_SEGMENTS", 3)
    monkeypatch.setattr(growing_tables, "BUCKET_ROWS", 2)
    table = KeyedTable(spark, str(tmp_path), ("key",))
    expected = {}
    for batch in range(5):
        changes = {"shared": batch, f"own{batch}": batch}
        table.upsert(
            create_local_df(spark, changes.items(), "key string, value int"),
            f"batch.{batch}",
        )
        expected |= changes
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    table.upsert(
        create_local_df(spark, [("shared", 0)], "key string, value int"), "batch.0"
    )
    maintenance.compact_table(spark, table.path)
    keys_df = create_local_df(
        spark, [("shared",), ("own1",), ("absent",), (None,)], "key string"
    )
    assert dict(table.read(keys_df).collect()) == {"shared": 4, "own1": 1}
    assert table.read(keys_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="KeyedTable"):
        AppendTable(spark, table.path).append(keys_df, "other")


def test_append_unseen_skips_existing_rows_and_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), ("id",))
    row_counts = [
        table.append_unseen(spark.range(end), tag).count()
        for end, tag in ((3, "a"), (5, "b"), (5, "b"))
    ]
    assert row_counts == [3, 2, 2]
    assert table.read().count() == 5


def test_key_lookup_prunes_buckets_in_segments_of_any_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(growing_tables, "BUCKET_ROWS", 50)
    table = AppendTable(spark, str(tmp_path), ("id",))
    for tag, end in (("large", 1600), ("medium", 150), ("small", 10)):
        table.append(spark.range(end), tag)
    assert [segment.buckets for segment in table.segments()] == [32, 4, 1]
    matched_df = table.read(create_local_df(spark, [(7,), (7,), (1500,)], "id int"))
    assert ids(matched_df) == [7, 7, 7, 1500]
    assert len(matched_df.inputFiles()) <= 5 and len(table.read().inputFiles()) == 37


def test_small_incremental_load_scans_few_store_files(
    spark, odd, tmp_path, monkeypatch
):
    def spy_on_scan(table, *args):
        df = original_scan(table, *args)
        scanned_files.update(path for path in df.inputFiles() if "-first-" in path)
        return df

    monkeypatch.setattr(growing_tables, "BUCKET_ROWS", 5)
    monkeypatch.setattr(growing_tables, "MAX_BUCKETS", 16)
    stores = {
        FeatureStore(spark, str(tmp_path)): odd.scorer,
        VocabularyStore(spark, str(tmp_path)): odd.cleaner,
    }
    review = 1, "train", "B0é", "U1", 0, None, True, "good songs", "", None
    update_df = spark.createDataFrame(made_up.to_arrow_table("reviews", [review]))
    scanned_files = set()
    original_scan = GrowingTable._scan
    for store, text_processor in stores.items():
        store.apply(ReviewBatch("first", odd.reviews, True), text_processor)
    monkeypatch.setattr(GrowingTable, "_scan", spy_on_scan)
    for store, text_processor in stores.items():
        store.apply(ReviewBatch("update", update_df, False), text_processor)
    assert (
        len(scanned_files) == 3
        and len(list(tmp_path.glob("*/v*-first-*/*/*.parquet"))) == 3 * 16
    )


def test_reviews_are_batched_by_year_and_scored_only_once(spark, tmp_path, monkeypatch):
    years = {
        None: 0,
        -1: 0,
        0: 1970,
        946_684_799: 1999,
        946_684_800: 2000,
        4_102_444_799: 2099,
        2**62: 0,
    }
    reviews = [
        (i, "train", "007", None, timestamp, "", None, None, "", [])
        for i, timestamp in enumerate(years)
    ]
    dataset = Dataset(
        spark, made_up.write_tables(tmp_path, made_up.WORD_LISTS | {"reviews": reviews})
    )
    result_df = maintenance.review_table_compaction(
        spark, dataset, f"{tmp_path}/output"
    )
    stored_df = result_df.select(
        "unix_review_time", "batch", "asin", "reviewer_id", "vote", "image"
    ).orderBy("review_id")
    assert stored_df.collect() == [
        (*time_and_year, "007", None, "", []) for time_and_year in years.items()
    ]
    assert len(result_df.inputFiles()) == 1
    monkeypatch.delattr(SentimentScorer, "clean_and_score")
    assert_same_rows(
        maintenance.review_table_compaction(
            spark, dataset, f"{tmp_path}/output"
        ).toArrow(),
        result_df.toArrow(),
    )


def test_partitioning_supports_pruning_and_survives_empty_batches_and_compaction(
    spark, tmp_path
):
    table = AppendTable(spark, f"{tmp_path}/t [1]", partition_by=("part",))
    schema = "part string, number int"
    partitions, expected = ["007", "a/b=c", None], []
    for batch in range(10):
        rows = [(partition, batch) for partition in partitions[: batch % 4]]
        table.append(create_local_df(spark, rows, schema), f"b{batch}")
        expected += rows
    table.append(create_local_df(spark, [("replayed", 0)], schema), "b1")
    assert len(table.segments()) < 8 and Counter(
        map(tuple, table.read().collect())
    ) == Counter(expected)
    assert sorted(table.batch("b2").collect()) == [("007", 2), ("a/b=c", 2)]
    open_table(spark, table.path).compact()
    assert len(table.read().inputFiles()) == len(partitions)
    # Corrupt one partition so that the read fails unless it is pruned.
    for path in tmp_path.glob("*/*/part=007/*.parquet"):
        path.write_bytes(b"not Parquet")
    assert sorted(table.read().where("part IS NULL").collect()) == [
        (None, 3),
        (None, 7),
    ]
    with pytest.raises(ValueError, match="not by both"):
        AppendTable(spark, table.path, ("number",), ("part",))
