"""Streams and loads end in the batch result, however the input is cut and wherever they are stopped."""

import json
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from acclaim.plans import incremental, live, models
from acclaim.plans.dataset import Dataset
from acclaim.plans.sql import load_query
from acclaim.sources import long_files, long_rows
from acclaim.sources.growing_tables import KeyedTable
from acclaim.streaming.ingest import FileIngestStream
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, run_duckdb_query


def run_stream_with_restart(job, table_path, folder):
    """Deliver a table in three files. After two, the stream stops and forgets that it finished the second."""
    rows = pq.read_table(table_path)
    inbox = folder / "inbox"
    output = folder / "output"
    inbox.mkdir()
    for number in range(3):
        pq.write_table(
            rows.take(np.arange(number, len(rows), 3)), inbox / f"{number}.parquet"
        )
        if number == 1:
            job(inbox=str(inbox), output=str(output), files_per_batch=1)
            for record in output.glob("progress/commits/*1*"):
                record.unlink()
    return job(inbox=str(inbox), output=str(output), files_per_batch=1).toArrow()


def expected_batch_result(odd, name):
    return run_duckdb_query(load_query(name), odd.tables)


def test_files_are_ingested_exactly_once(spark, sample_tables, tmp_path):
    path = f"{sample_tables}/source_files.parquet"
    table = run_stream_with_restart(
        partial(live.live_file_ingest, spark), path, tmp_path
    )
    expected = brute_force.review_rows(pq.read_table(path).to_pylist())
    assert_same_rows(table, pa.Table.from_pylist(expected, table.schema))
    quarantine = FileIngestStream(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/output"
    ).quarantine()
    assert (
        0
        < quarantine.count()
        == quarantine.where("reason IS NOT NULL").distinct().count()
    )


def test_long_files_of_all_layouts_are_ingested_in_pieces(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(long_rows, "WHOLE_ROW_BYTES", 100)
    monkeypatch.setattr(long_rows, "PIECE_FRAGMENTS", 50)
    monkeypatch.setattr(long_files, "CHUNK_RECORDS", 16)
    # Made-up records; the last file is deliberately cut short.
    records = [
        {"asin": f"A{number}", "reviewText": "one, two"} for number in range(60)
    ] + [{"asin": ""}]
    by_field = {
        name: {row: own.get(name) for row, own in enumerate(records)}
        for name in records[0]
    }
    bodies = [
        "\n".join(map(json.dumps, records)),
        json.dumps(by_field),
        json.dumps(records),
        json.dumps(records)[:-9],
    ]
    paths = [f"c/train/review_{number}.json" for number in range(4)]
    layouts = ["lines", "columns", *["records"] * 2]
    delivered = pa.table({"file_path": paths, "layout": layouts, "body": bodies})
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    stream = FileIngestStream(spark, str(inbox), f"{tmp_path}/output")
    assert stream.catch_up().isEmpty()
    pq.write_table(delivered, inbox / "files.parquet")
    table = stream.catch_up().toArrow()
    assert_same_rows(
        table,
        pa.Table.from_pylist(
            brute_force.review_rows(delivered.to_pylist()), table.schema
        ),
    )
    assert (len(table), stream.quarantine().count()) == (180, 4)


def test_reviews_are_scored_exactly_once(spark, odd, tmp_path):
    table = run_stream_with_restart(
        partial(live.live_review_scores, spark, odd),
        f"{odd.tables}/reviews.parquet",
        tmp_path,
    )
    assert_same_rows(
        table,
        expected_batch_result(odd, "scored_reviews_checkpoint").select(
            table.column_names
        ),
    )


def test_activity_counts_every_review_and_author_once(spark, odd, tmp_path):
    table = run_stream_with_restart(
        partial(live.live_activity, spark), f"{odd.tables}/reviews.parquet", tmp_path
    )
    expected = expected_batch_result(odd, "product_activity").join(
        expected_batch_result(odd, "product_timing"), ["split", "asin"]
    )
    assert_same_rows(table, expected.select(table.column_names))


def test_predictions_use_all_reviews_and_the_training_ranges(spark, odd, tmp_path):
    table = run_stream_with_restart(
        partial(live.live_predictions, spark, odd),
        f"{odd.tables}/reviews.parquet",
        tmp_path,
    )
    timing = expected_batch_result(odd, "product_timing").to_pandas()
    features = (
        expected_batch_result(odd, "numeric_features")
        .to_pandas()
        .merge(timing[["split", "asin", "review_span"]])
    )
    features = features.merge(
        expected_batch_result(odd, "product_activity").to_pandas()[
            ["split", "asin", "review_rows"]
        ]
    )
    for raw, scaled in (
        ("first_review_time", "first_review_scaled"),
        ("review_span", "review_span_scaled"),
    ):
        low, high = timing[timing.split == "train"][raw].agg(["min", "max"])
        features[scaled] = 10 * (features[raw] - low) / (high - low)
    x = features[list(models.NAIVE_BAYES_FEATURES)].fillna(0).to_numpy(float)
    labelled = features.awesomeness.isin([0, 1])
    features["probability"] = brute_force.naive_bayes(
        x[labelled], features.awesomeness[labelled].to_numpy(), x
    )
    features["prediction"] = (features.probability > 0.5).astype("int32")
    expected = features[features.split != "train"]
    assert_same_rows(
        table, pa.Table.from_pandas(expected[table.column_names], preserve_index=False)
    )
    assert len(list(tmp_path.glob("output/model/v*"))) == 1


@pytest.mark.parametrize(
    "job", [incremental.incremental_feature_upsert, incremental.incremental_vocabulary]
)
def test_an_interrupted_update_is_finished_and_a_repeated_one_changes_nothing(
    spark, odd, tmp_path, monkeypatch, job
):
    upsert = KeyedTable.upsert

    def stop_at_update(table, rows, tag):
        if tag == "update":
            raise InterruptedError
        upsert(table, rows, tag)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", stop_at_update)
        job(spark, odd, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            job(spark, odd, str(tmp_path)).toArrow(),
            expected_batch_result(odd, job.__name__),
        )


@pytest.mark.parametrize(
    "job", [incremental.incremental_feature_upsert, incremental.incremental_vocabulary]
)
def test_an_added_file_is_read_alone_and_a_changed_one_starts_a_new_store(
    spark, odd, tmp_path, monkeypatch, job
):
    tables = made_up.make_edge_case_tables()
    opened = set()
    reviews_in = Dataset.reviews_in
    reviews = made_up.to_arrow_table("reviews", tables.pop("reviews"))
    files = tmp_path / "reviews.parquet"
    folder = made_up.write_tables(
        tmp_path, tables | {"products": tables["products"][:100]}
    )

    def spy(data, listing):
        rows = reviews_in(data, listing)
        opened.update(path.rpartition("/")[2] for path in rows.inputFiles())
        return rows

    def run_after_writing(name, rows):
        opened.clear()
        pq.write_table(rows, files / name)
        return job(spark, folder, f"{tmp_path}/output").toArrow()

    files.mkdir()
    monkeypatch.setattr(Dataset, "reviews_in", spy)
    run_after_writing("old.parquet", reviews[:500])
    made_up.write_tables(tmp_path, {"products": tables["products"]})
    assert_same_rows(
        run_after_writing("new.parquet", reviews[500:]),
        expected_batch_result(odd, job.__name__),
    )
    assert opened == {"new.parquet"}
    run_after_writing("old.parquet", reviews[:3])
    assert opened == {"old.parquet", "new.parquet"}
