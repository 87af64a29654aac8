import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from acclaim.plans import ingest
from acclaim.sources import json_folders, json_records, long_files, long_rows
from acclaim.sources.json_folders import JsonFolderReader
from acclaim.sources.openings import read_file_prefixes
from acclaim.sources.tables import read_table
from acclaim.sources.versions import read_published
from tests import brute_force, made_up
from tests.comparing import assert_same_rows

# Synthetic, deliberately malformed input files.
JSON_LINES = [
    r'{"asin": "007", "vote": 3.70, "unixReviewTime": 5, "reviewText": "say \"1.5,\" café\n", "extra": {"a": 1.0}}',
    "",
    '{"asin": 12, "vote": 1e2, "verified": true, "image": [], "summary": "~"}\r',
    '{"asin": "A", "image": ["x", null]}',
    '{"asin": "A"} trailing',
    '{"asin": "A"}{"asin": "B"}',
    "{'asin': 'A'}",
    '[{"asin": "A"}]',
    "null",
    '{"asin": ""}',
    '{"asin": "A", "unixReviewTime": "5"}',
    '{"asin": "A", "unixReviewTime": 5.0}',
    '{"asin": "A", "unixReviewTime": 9223372036854775808}',
    '{"asin": "A", "verified": "true"}',
    '{"asin": "A", "image": "[]"}',
    '{"asin": "A", "vote": NaN}',
    '{"asin": "cut sho',
]
SOURCE_FILES = [
    ("Toys/train/review_1.json", "lines", "\n".join(JSON_LINES)),
    (
        "Toys/train/review_2.json",
        "records",
        '[\n {"asin": "A"}, 5, "text", null, [], {"asin": "Z"}\n]',
    ),
    (
        "Toys/train/review_3.json",
        "columns",
        '{"asin": {"0": "A", "7": "B"}, "verified": {"7": false, "9": true}}',
    ),
    ("Toys/train/review_4.json", "records", '[{"asin": "A"}'),
    ("Toys/train/review_5.json", "records", '{"asin": "A"}'),
    ("Toys/train/review_6.json", "columns", '{"asin": ["A"]}'),
    ("Toys/train/review_7.json", "sheets", "[]"),
    ("Toys/train/notes.json", "lines", '{"asin": "A"}'),
    ("Toys/test1/review_1.json", "lines", ""),
    ("Toys/test1/review_2.json", "records", "[]"),
    ("Toys/test1/review_3.json", "columns", "{}"),
    ("010/a b%=/review_1.json", "lines", '{"asin": "A"}'),
    (
        "Toys/train/product_1.json",
        "records",
        json.dumps(
            [
                {"asin": asin, "awesomeness": label}
                for asin, label in zip(
                    "AABBCDDD", [1, None, 0, 1, None, "1", 1.0, True]
                )
            ]
        ),
    ),
]


@pytest.fixture(params=["odd", "sample"])
def folder(request, spark, tmp_path, sample_tables):
    return (
        sample_tables
        if request.param == "sample"
        else made_up.write_tables(tmp_path, {"source_files": SOURCE_FILES})
    )


def read_source_files(tables_dir):
    return pq.read_table(f"{tables_dir}/source_files.parquet").to_pylist()


def test_ingested_reviews_match_reference_parser(spark, folder):
    actual = ingest.ingest_review_files(spark, folder).toArrow()
    assert_same_rows(
        actual,
        pa.Table.from_pylist(
            brute_force.review_rows(read_source_files(folder)), actual.schema
        ),
    )


def test_preserves_top_level_and_nested_numeric_literals(spark, tmp_path):
    line = '{"asin": "A", "vote": -0, "unixReviewTime": -0, "summary": {"k": [1.50, "2~", -0]}, "reviewText": "1~"}'
    tables_dir = made_up.write_tables(
        tmp_path, {"source_files": [("Toys/train/review_1.json", "lines", line)]}
    )
    row = ingest.ingest_review_files(spark, tables_dir).first()
    assert (row.vote, row.unix_review_time, row.summary, row.review_text) == (
        "-0",
        0,
        '{"k":[1.50,"2~",-0]}',
        "1~",
    )


def test_audit_counts_match_reference_parser(spark, folder):
    audit = {
        row.file_path: row for row in ingest.source_file_audit(spark, folder).collect()
    }
    for file in read_source_files(folder):
        _, kind, *counts = audit.pop(file["file_path"])
        records = (
            None
            if kind == "other"
            else brute_force.parse_file_records(file["layout"], file["body"])
        )
        accepted_flags = [
            brute_force.is_accepted(record, kind) for record in (records or {}).values()
        ]
        assert counts == [
            records is not None,
            accepted_flags.count(True),
            accepted_flags.count(False),
        ], file["file_path"]
    assert not audit


def test_rejections_are_aggregated_by_reason(spark, tmp_path):
    summary = ingest.rejection_summary(
        spark, made_up.write_tables(tmp_path, {"source_files": SOURCE_FILES})
    ).collect()
    assert {row.reason: (row.file_count, row.record_count) for row in summary} == {
        "record is not a valid JSON object": (2, 11),
        "asin is missing or empty": (2, 2),
        "unixReviewTime is invalid": (1, 3),
        "verified is invalid": (1, 1),
        "image is invalid": (1, 1),
        "awesomeness is invalid": (1, 3),
        "file is not valid JSON of its layout": (3, 0),
        "unknown layout": (1, 0),
        "file name starts with neither review_ nor product_": (1, 0),
    }


def test_deduplicates_products_and_quarantines_invalid_labels_idempotently(
    spark, tmp_path
):
    tables_dir = made_up.write_tables(tmp_path, {"source_files": SOURCE_FILES})
    output_dir = str(tmp_path / "output")
    for _ in range(2):
        products_df = ingest.ingest_product_files(spark, tables_dir, output_dir).select(
            "asin", "awesomeness", "record_count"
        )
        assert sorted(map(tuple, products_df.collect())) == [
            ("A", 1, 2),
            ("B", None, 2),
            ("C", None, 1),
        ]
    quarantined = json_records.get_quarantined_records(
        read_published(spark, f"{output_dir}/product_records")
    ).collect()
    assert sorted(row.record_no for row in quarantined) == [5, 6, 7]
    assert all(row.reason.startswith("awesomeness is invalid") for row in quarantined)


def write_source_files(root, files):
    for path, _, body in files:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(body)


def make_large_json_files():
    """Build valid and malformed single-document JSON files whose strings contain commas, brackets and quotes."""
    texts = ['a, "b], {c', "\\", '\\",', ",,", "é}]"]
    records = [
        {"asin": f"A{i}", "reviewText": texts[i % 5], "image": ["x", "y"][: i % 3]}
        for i in range(300)
    ]
    columns = {
        name: {str(7 * i): record[name] for i, record in enumerate(records)}
        for name in records[0]
    }
    records_json = json.dumps([*records, 5, [1, 2], {}], indent=1)
    columns_json = json.dumps({"vote": {}, **columns, "extra": {"1": 2}})
    records_variants = [
        records_json,
        records_json[:-9],
        f"{records_json},",
        f"{records_json},[]",
        f"{records_json[:-1]}, ]",
        records_json.replace('"A250"', "A"),
    ]
    records_variants.append("[" + " " * 30 + "]")
    columns_variants = [
        columns_json,
        columns_json[:-1],
        f"{columns_json} x",
        columns_json.replace('"14"', '"x"'),
        columns_json.replace('"A9"', '"A9" 1'),
        records_json,
    ]
    columns_variants.append(columns_json.replace('"vote": {}', '"vote": null'))
    cases = [("records", body) for body in records_variants] + [
        ("columns", body) for body in columns_variants
    ]
    return [(f"Long/train/review_{i}.json", *case) for i, case in enumerate(cases)]


def test_chunked_read_of_large_files_matches_reference_parser(
    spark, tmp_path, monkeypatch
):
    files = [
        ("a b/train/review_1.json", "lines", "\n".join(JSON_LINES * 50)),
        *SOURCE_FILES[1:3],
        SOURCE_FILES[11],
        *make_large_json_files(),
    ]
    write_source_files(tmp_path, files)
    pq.write_table(
        made_up.to_arrow_table("source_files", files).drop_columns("body"),
        tmp_path / json_folders.MANIFEST_FILE,
    )
    monkeypatch.setattr(json_folders, "WHOLE_FILE_BYTES", 20)
    monkeypatch.setattr(long_files, "CHUNK_RECORDS", 64)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        actual = JsonFolderReader(spark, str(tmp_path)).load()[0].toArrow()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = brute_force.review_rows(
        made_up.to_arrow_table("source_files", files).to_pylist()
    )
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


def test_splitting_large_rows_preserves_records_and_errors(
    spark, tmp_path, monkeypatch
):
    large_jsonl_file = "Long/test1/review_1.json", "lines", "\n".join(JSON_LINES * 50)
    extra_files = [
        ("Long/test1/review_2.json", "columns", "{" + " " * 30 + "}"),
        ("Long/x/y.json", *make_large_json_files()[0][1:]),
    ]
    tables_dir = made_up.write_tables(
        tmp_path,
        {
            "source_files": [
                *SOURCE_FILES,
                *make_large_json_files(),
                large_jsonl_file,
                *extra_files,
            ]
        },
    )
    monkeypatch.setattr(long_rows, "WHOLE_ROW_BYTES", 20)
    monkeypatch.setattr(long_rows, "PIECE_FRAGMENTS", 100)
    monkeypatch.setattr(long_files, "CHUNK_RECORDS", 16)
    source_df = read_table(spark, tables_dir, "source_files")
    chunks = long_rows.split_large_files(source_df).toArrow()
    assert (
        max(map(len, chunks["body"].to_pylist()))
        < len(make_large_json_files()[0][2]) / 10
    )
    chunks_df = spark.createDataFrame(chunks)
    assert_same_rows(
        json_records.audit_files(chunks_df).toArrow(),
        json_records.audit_files(source_df).toArrow(),
    )
    assert_same_rows(
        json_records.validate_records(chunks_df, "review").toArrow(),
        json_records.validate_records(source_df, "review").toArrow(),
    )


def test_large_file_layouts_are_inferred_on_executors(spark, tmp_path, monkeypatch):
    large_jsonl_file = "x y/train/review_1.json", "lines", '{"asin": "A"}\n' * 20_000
    write_source_files(
        tmp_path,
        [
            *SOURCE_FILES[:3],
            make_large_json_files()[0],
            make_large_json_files()[7],
            large_jsonl_file,
        ],
    )
    expected = JsonFolderReader(spark, str(tmp_path)).load()[0].toArrow()
    monkeypatch.setattr(json_folders, "WHOLE_FILE_BYTES", 20)
    monkeypatch.delattr("acclaim.sources.files.read_bytes")
    assert_same_rows(
        JsonFolderReader(spark, str(tmp_path)).load()[0].toArrow(), expected
    )


def test_read_file_prefixes_handles_files_that_span_or_share_partitions(
    spark, tmp_path
):
    bodies = [
        "".join(f'{{"é{row}": {num_rows}}}\n' for row in range(num_rows))
        for num_rows in (1, 2, 9, 2000)
    ] + ["[]", ":" * 99]
    for i, body in enumerate(bodies):
        (tmp_path / f"{i}.json").write_text(body)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    prefixes = read_file_prefixes(
        session, [str(path) for path in tmp_path.iterdir()], 40
    ).collect()
    assert sorted(row.body for row in prefixes) == sorted(body[:40] for body in bodies)


def test_loads_folder_tree_with_inferred_layouts(spark, tmp_path):
    write_source_files(tmp_path, [*SOURCE_FILES[:3], *SOURCE_FILES[7:]])
    assert sorted(map(tuple, ingest.folder_report(spark, str(tmp_path)).collect())) == [
        ("010", "a b%=", 1, 0, 0, 0, 1),
        ("Toys", "test1", 0, 0, 0, 0, 0),
        ("Toys", "train", 7, 3, 1, 2, 3),
    ]
    reader = JsonFolderReader(spark, str(tmp_path))
    reviews_df, products_df = reader.load("Toys", "train")
    assert (reviews_df.count(), products_df.count()) == (7, 3)
    assert all("/Toys/train/review_" in path for path in reviews_df.inputFiles())
    with pytest.raises(FileNotFoundError, match="Toys/test9"):
        reader.load("Toys", "test9")
