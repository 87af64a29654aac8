"""Tests for size tracking and cleanup of intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from acclaim import runtime
from acclaim.operators import tfidf
from acclaim.plans import text
from acclaim.runtime import (
    cached,
    checkpoint,
    can_broadcast,
    run_stages,
    run_concurrently,
    stage,
)
from acclaim.scratch import (
    new_scratch_path,
    lasting,
    delete_staged_tables,
    scratch_scope,
)
from acclaim.sizes import TableSize, has_exact_size, inherit_size_bound, size_of
from tests.running import counting_jobs


@pytest.fixture
def scratch(spark):
    """Return a function that counts the staged tables and checkpoints added since the test began."""
    staging_dir = Path(urlparse(new_scratch_path(spark, "any")).path).parent
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)

    def list_scratch_paths():
        return {*staging_dir.glob("stage-*"), *checkpoint_dir.glob("rdd-*")}

    initial_paths = list_scratch_paths()
    return lambda: len(list_scratch_paths() - initial_paths)


@pytest.mark.parametrize("store", [stage, checkpoint])
def test_table_size_is_recorded_on_write(spark, store):
    df = spark.range(5).selectExpr(
        "id", "if(id > 0, 'é', NULL) AS `a.b`", "X'0102' AS rows"
    )
    stored_df = store(df)
    empty_df = store(df.groupBy("rows").count().where("count > 9").join(df, "rows"))
    with counting_jobs(spark) as job_count:
        assert (size_of(stored_df), size_of(empty_df)) == (
            TableSize(5, 18),
            TableSize(0, 0),
        )
        assert can_broadcast(stored_df) and can_broadcast(
            inherit_size_bound(stored_df, stored_df.where("id = 1"))
        )
    assert job_count() == 0


def test_subset_is_measured_only_if_size_bound_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 3)
    staged_df = stage(spark.range(5))
    small_df, large_df = (
        inherit_size_bound(staged_df, staged_df.where(f"id < {end}")) for end in (3, 4)
    )
    assert [can_broadcast(df) for df in (small_df, large_df, staged_df)] == [
        True,
        False,
        False,
    ]
    assert size_of(small_df).rows == 3


def test_tfidf_weights_uses_known_sizes_and_does_not_restage_counts(
    spark, odd, monkeypatch
):
    size_was_known = []
    monkeypatch.setattr(
        runtime,
        "size_bound",
        lambda df: size_was_known.append(has_exact_size(df)) or size_of(df),
    )
    monkeypatch.delattr(tfidf, "stage")
    text.tfidf_weights(spark, odd.tables)
    assert size_was_known and all(size_was_known)


def test_scope_deletes_tables_staged_by_its_threads_unless_retained(spark, scratch):
    with scratch_scope():
        with scratch_scope() as inner_scope:
            staged_df, _ = run_concurrently(
                spark, lambda: stage(spark.range(3)), lambda: checkpoint(spark.range(3))
            )
            retained_df = inner_scope.keep(checkpoint(staged_df))
            with lasting():
                unscoped_df = stage(staged_df)
            assert scratch() == 4
        assert scratch() == 2 and retained_df.count() == 3
    assert scratch() == 1 and unscoped_df.count() == 3
    with pytest.raises(InterruptedError), scratch_scope():
        stage(spark.range(3))
        raise InterruptedError
    assert scratch() == 1


def test_run_stages_deletes_superseded_stages_and_preserves_input(
    spark, scratch, tmp_path
):
    def stage_and_increment(df):
        scratch_counts.append(scratch())
        return stage(df).selectExpr("id + 1 AS id")

    spark.range(2).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    scratch_counts = []
    assert sorted(
        row.id for row in run_stages(input_df, [stage_and_increment] * 3).collect()
    ) == [3, 4]
    assert scratch_counts == [0, 1, 1] and scratch() == 1
    delete_staged_tables(input_df)
    assert input_df.count() == 2


def test_identical_dataframes_stay_cached_until_last_context_exits(spark):
    with cached(spark.range(77)) as df:
        with cached(spark.range(77)):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
