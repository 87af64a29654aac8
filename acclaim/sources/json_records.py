"""Parse raw JSON files of reviews and products into validated, typed records.

A file has one of three layouts: `lines` (one object per line), `records` (one array of objects) or `columns`
(one object `{field: {row number: value}}`). Parsing is stateless and needs no shuffle, so it also runs on streams.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acclaim.functions.json_values import (
    MARKER,
    as_boolean,
    as_integer,
    as_label,
    as_text,
    as_text_array,
    add_json_markers,
    parse_json_strict,
)

# Schema for each kind of file: JSON field -> (column name, type converter).
FIELDS = {
    "review": {
        "asin": ("asin", as_text),
        "reviewerID": ("reviewer_id", as_text),
        "unixReviewTime": ("unix_review_time", as_integer),
        "vote": ("vote", as_text),
        "verified": ("verified", as_boolean),
        "reviewText": ("review_text", as_text),
        "summary": ("summary", as_text),
        "image": ("image", as_text_array),
    },
    "product": {
        "asin": ("asin", as_text),
        "awesomeness": ("awesomeness", as_label),
    },
}
LINEAGE_COLUMNS = ("file_path", "record_no", "category", "split")
PARTITION_COLUMNS = ("status", "category", "split")

_ROW_NUMBER_PATTERN = rf"\A{MARKER}(0|[1-9][0-9]{{0,17}})\z"


def with_path_metadata(files_df: DataFrame) -> DataFrame:
    """Add `category`, `split` and `kind`, extracted from a path of the form CATEGORY/SPLIT/NAME.json."""
    prefix = rf"regexp_extract(substring_index(file_path, '/', -1), r'\A({'|'.join(FIELDS)})_', 1)"
    return files_df.selectExpr(
        "*",
        "get(split(file_path, '/'), 0) AS category",
        "get(split(file_path, '/'), 1) AS split",
        f"coalesce(nullif({prefix}, ''), 'other') AS kind",
    )


def parse_files(files_df: DataFrame, kinds: Collection[str]) -> DataFrame:
    """Parse the output of `with_path_metadata` into one row per record, with the columns of the given `kinds`.

    `reason` holds the rejection reason and is null for accepted records. A file without records produces one
    row with a null `record_no`, whose `reason` is set if the file is unreadable. If a row of `files_df` is only
    a chunk of a file, its `first_line` column gives the offset of its first line or array element.
    """
    fields = {name: column for kind in kinds for name, column in FIELDS[kind].items()}
    error = """CASE WHEN kind = 'other' THEN 'file name starts with neither review_ nor product_'
                    WHEN layout NOT IN ('lines', 'records', 'columns') THEN 'unknown layout'
                    WHEN entries IS NULL THEN 'file is not valid JSON of its layout' END"""
    field_lookups = ", ".join(f"object['{MARKER}{name}']" for name in fields)
    records_df = (
        _with_entries(files_df, fields)
        .selectExpr(
            "file_path",
            "category",
            "split",
            "kind",
            f"{error} AS file_fault",
            "entries",
        )
        .selectExpr("* EXCEPT (entries)", "inline_outer(entries)")
        .selectExpr(
            "*", f"{parse_json_strict('json', 'map<string, string>')} AS object"
        )
        .withColumn(
            "cells", F.expr(f"if(object IS NULL, cells, array({field_lookups}))")
        )
    )

    raw_values = {name: f"cells[{position}]" for position, name in enumerate(fields)}
    cast_exprs = [
        f"{convert(raw_values[name])} AS {column}"
        for name, (column, convert) in fields.items()
    ]
    typed_df = records_df.selectExpr("*", *cast_exprs)
    type_checks = " ".join(
        f"WHEN kind = '{kind}' AND {raw_values[name]} IS NOT NULL AND {column} IS NULL THEN '{name} is invalid'"
        for kind in kinds
        for name, (column, convert) in FIELDS[kind].items()
        if convert is not as_text
    )
    reason = f"""CASE WHEN record_no IS NULL THEN file_fault WHEN cells IS NULL THEN 'record is not a valid JSON object'
                      WHEN asin IS NULL OR asin = '' THEN 'asin is missing or empty' {type_checks} END"""
    raw_record = as_text("coalesce(json, to_json(cells))")
    columns = ", ".join(
        [
            *LINEAGE_COLUMNS,
            "kind",
            *dict(fields.values()),
            f"{reason} AS reason",
            "json",
            "cells",
        ]
    )
    # The generator blocks predicate pushdown, which would repeat the parsing for every field a later filter tests.
    validated_df = typed_df.selectExpr(f"inline(array(struct({columns})))")
    return validated_df.selectExpr("* EXCEPT (json, cells)", f"{raw_record} AS record")


def _with_entries(files_df: DataFrame, fields: Collection[str]) -> DataFrame:
    """Add an `entries` array with each record's number and either its marked `json` or marked `cells` for `fields`.

    The `columns` layout is transposed by zipping whole maps, which takes linear time; per-row lookups are quadratic.
    """
    format_entry = "struct(bigint({}) AS record_no, string({}) AS json, cast({} AS array<string>) AS cells)".format
    line_number = "i + first_line" if "first_line" in files_df.columns else "i"
    lines = rf"transform(split(body, '\n'), (line, i) -> {format_entry(line_number, add_json_markers('line'), 'NULL')})"
    items = parse_json_strict(add_json_markers("body"), "array<string>")
    elements = (
        f"transform({items}, (item, i) -> {format_entry(line_number, 'item', 'NULL')})"
    )

    by_field = f"if(layout = 'columns', {parse_json_strict(add_json_markers('body'), 'map<string, map<string, string>>')}, NULL)"
    row_numbers = "array_distinct(flatten(transform(map_values(by_field), cells -> map_keys(cells))))"
    aligned = f"""transform(array({", ".join(f"'{MARKER}{name}'" for name in fields)}), name -> map_values(
        map_zip_with(map_from_arrays(numbers, numbers), coalesce(by_field[name], map()), (key, own, cell) -> cell)))"""
    positions = range(len(fields))
    zipped = f"arrays_zip({', '.join(f'aligned[{position}]' for position in positions)}, numbers)"
    row_entry = format_entry(
        "substr(row.numbers, 2)",
        "NULL",
        f"array({', '.join(f'row.`{position}`' for position in positions)})",
    )

    entries = rf"""CASE WHEN kind = 'other' THEN NULL
                        WHEN layout = 'lines' THEN filter({lines}, entry -> entry.json RLIKE r'(?U)\S')
                        WHEN layout = 'records' THEN {elements}
                        WHEN forall(numbers, number -> number RLIKE r'{_ROW_NUMBER_PATTERN}')
                            THEN transform({zipped}, row -> {row_entry})
                   END"""
    for name, expr in {
        "by_field": by_field,
        "numbers": row_numbers,
        "aligned": aligned,
        "entries": entries,
    }.items():
        files_df = files_df.withColumn(name, F.expr(expr))
    return files_df


def validate_records(files_df: DataFrame, kind: str) -> DataFrame:
    """Parse files of one kind and set each record's `status`: accepted, or quarantined with its reason and raw text.

    Writing the result partitioned by `PARTITION_COLUMNS` populates the typed table and its quarantine in one pass.
    """
    records_df = parse_files(
        with_path_metadata(files_df).where(f"kind = '{kind}'"), [kind]
    )
    return records_df.where("record_no IS NOT NULL OR reason IS NOT NULL").selectExpr(
        *_output_columns(kind),
        "if(reason IS NULL, 'accepted', 'quarantined') AS status",
        "reason",
        "if(reason IS NULL, NULL, record) AS record",
    )


def accepted(validated_df: DataFrame, kind: str) -> DataFrame:
    """Return the accepted, typed records from the output of `validate_records`."""
    return validated_df.where("status = 'accepted'").select(*_output_columns(kind))


def get_quarantined_records(validated_df: DataFrame) -> DataFrame:
    """Return the rejected records and unreadable files from the output of `validate_records`."""
    return validated_df.where("status = 'quarantined'").select(
        *LINEAGE_COLUMNS, "reason", "record"
    )


def _output_columns(kind: str) -> list[str]:
    return [*LINEAGE_COLUMNS, *(column for column, _ in FIELDS[kind].values())]


def merge_product_records(records_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per product. Conflicting labels result in a null label."""
    return records_df.groupBy("category", "split", "asin").agg(
        F.expr(
            "if(min(awesomeness) = max(awesomeness), min(awesomeness), NULL) AS awesomeness"
        ),
        F.expr("count(*) AS record_count"),
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Report each file's kind, whether it is readable, and its accepted and rejected record counts."""
    return (
        parse_files(with_path_metadata(files_df), FIELDS)
        .groupBy("file_path", "kind")
        .agg(
            F.expr("every(record_no IS NOT NULL OR reason IS NULL) AS readable"),
            F.expr("count_if(record_no IS NOT NULL AND reason IS NULL) AS accepted"),
            F.expr(
                "count_if(record_no IS NOT NULL AND reason IS NOT NULL) AS rejected"
            ),
        )
    )


def summarize_rejections(files_df: DataFrame) -> DataFrame:
    """Count affected files and rejected records by folder, kind and reason, and report the first affected file."""
    return (
        parse_files(with_path_metadata(files_df), FIELDS)
        .where("reason IS NOT NULL")
        .groupBy("category", "split", "kind", "reason")
        .agg(
            F.expr("count(DISTINCT file_path) AS file_count"),
            F.expr("count(record_no) AS record_count"),
            F.expr("min(file_path) AS first_file"),
        )
    )
