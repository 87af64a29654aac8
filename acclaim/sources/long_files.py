"""Split a large `records` or `columns` file, which is a single JSON value, into small chunks with the same layout.

The file is read in parallel as comma-delimited fragments. Running totals of quotes and brackets identify the commas
that separate two *entries*: array elements or column cells. The entries are then reassembled into chunks of
complete records, which the regular parser validates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from acclaim.operators.numbering import with_running_totals
from acclaim.operators.skew import lookup
from acclaim.runtime import checkpoint, run_stages, stage

CHUNK_RECORDS = 1_000

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_STRIP_ESCAPES_EXPR = r"regexp_replace(body, r'(?s)\\.', '')"
# Per layout: the delimiters that balance an entry given its start and end depth, and the pattern it must then match.
_OPENING_DELIMITERS_EXPR = (
    """if(layout = 'records', array('', '['), array('', '{', '{"":{'))"""
)
_CLOSING_DELIMITER_EXPR = "if(layout = 'records', ']', '}')"
_LAYOUT_PATTERNS = {
    "records": r"(?s)\A\s*+\[()(.*)\]\s*+\z",
    "columns": rf"(?s)\A\s*+\{{(?:\s*+({_JSON_STRING_PATTERN})\s*+:\s*+\{{(.*)\}})?\s*+\}}\s*+\z",
}


def in_chunks(fragments: DataFrame) -> DataFrame:
    """Build (uri, layout, body, first_line) chunks from materialized (uri, layout, file_size, piece, place, body) rows.

    `piece` and `place` order the fragments within a file. A file whose structure does not match its layout produces
    no chunks. Every other file produces at least one, which may be empty.
    """
    entries_df = run_stages(fragments, [_extract_entries])
    well_formed_df = exclude_malformed_files(
        entries_df, entries_df.where("NOT valid"), "uri"
    )
    non_blank_df = well_formed_df.where("filled")
    blank_df = well_formed_df.where("entry = 0 AND NOT filled")
    empty_chunks_df = blank_df.selectExpr(
        "uri",
        "layout",
        "if(layout = 'records', '[]', '{}') AS body",
        "0L AS first_line",
    )
    chunk_id = expr(f"record_no DIV {CHUNK_RECORDS} AS chunk")
    cells_expr = "listagg(cell, ',') WITHIN GROUP (ORDER BY entry)"

    elements_by_chunk = non_blank_df.where("layout = 'records'").groupBy(
        "uri", "layout", chunk_id
    )
    array_chunks_df = elements_by_chunk.agg(
        expr(f"'[' || {cells_expr} || ']' AS body"), expr("min(entry) AS first_line")
    )

    field_names_df = entries_df.where("layout = 'columns' AND opened < 2").select(
        "uri", "field", "name"
    )
    cells_by_field = non_blank_df.where("layout = 'columns'").groupBy(
        "uri", "layout", chunk_id, "field"
    )
    fields_df = cells_by_field.agg(expr(f"{cells_expr} AS cells"))
    members_expr = (
        "listagg(name || ':{' || cells || '}', ',') WITHIN GROUP (ORDER BY field)"
    )
    fields_by_chunk = lookup(
        stage(fields_df), field_names_df, ["uri", "field"]
    ).groupBy("uri", "layout", "chunk")
    object_chunks_df = fields_by_chunk.agg(
        expr(f"'{{' || {members_expr} || '}}' AS body"), expr("0L AS first_line")
    )
    return (
        array_chunks_df.unionByName(object_chunks_df)
        .drop("chunk")
        .unionByName(empty_chunks_df)
    )


def exclude_malformed_files(
    df: DataFrame, malformed_df: DataFrame, file: str
) -> DataFrame:
    """Anti-join the materialized `df` against `malformed_df` on the column named by `file`."""
    return lookup(df, checkpoint(malformed_df.select(file).distinct()), [file], "anti")


def _extract_entries(fragments: DataFrame) -> DataFrame:
    """Return one row per entry with its text (`cell`), `record_no`, field index (`field`) and any field `name`."""

    def stage_running_totals(df: DataFrame, **sum_exprs: str) -> DataFrame:
        return stage(with_running_totals(df, sum_exprs, ["uri"], "piece", ["place"]))

    quote_count = f"""regexp_count({_STRIP_ESCAPES_EXPR}, '"') AS quotes"""
    quote_counts_df = stage_running_totals(
        fragments.selectExpr("*", quote_count), quotes_before="quotes"
    )
    unquoted_text = f"""regexp_replace(repeat('"', int(quotes_before % 2)) || {_STRIP_ESCAPES_EXPR}, '"[^"]*+"?', '')"""
    depth_change = rf"regexp_count({unquoted_text}, r'[\[{{]') - regexp_count({unquoted_text}, r'[\]}}]') AS change"
    depths_df = stage_running_totals(
        quote_counts_df.selectExpr("*", depth_change), depth="change"
    )

    # An unbalanced file would end in one unbounded entry. The size check detects a dropped trailing comma.
    is_balanced = "sum(change) = 0 AND sum(quotes) % 2 = 0 AND sum(octet_length(body) + 1) = max(file_size) + 1"
    unbalanced_df = (
        depths_df.groupBy("uri")
        .agg(expr(is_balanced).alias("balanced"))
        .where("NOT balanced")
    )
    boundary_flag = (
        "int((quotes_before + quotes) % 2 = 0 AND depth + change <= {})".format
    )
    indexed_df = stage_running_totals(
        exclude_malformed_files(depths_df, unbalanced_df, "uri"),
        entry=boundary_flag("if(layout = 'records', 1, 2)"),
        field=boundary_flag(1),
    )
    entries_df = indexed_df.groupBy("uri", "layout", "entry", "field").agg(
        expr("listagg(body, ',') WITHIN GROUP (ORDER BY piece, place) AS body"),
        expr("int(min_by(depth, struct(piece, place))) AS opened"),
        expr("int(sum(change)) AS change"),
    )

    def build_layout_expr(template: str) -> str:
        return "if(layout = 'records', {}, {})".format(
            *(template.format(f"r'{pattern}'") for pattern in _LAYOUT_PATTERNS.values())
        )

    balanced_json = f"get({_OPENING_DELIMITERS_EXPR}, opened) || body || repeat({_CLOSING_DELIMITER_EXPR}, opened + change) AS whole"
    parsed_df = entries_df.selectExpr("*", balanced_json).selectExpr(
        "* EXCEPT (body, whole)",
        f"{build_layout_expr('whole RLIKE {}')} AS shaped",
        f"{build_layout_expr('regexp_extract(whole, {}, 1)')} AS name",
        f"{build_layout_expr('regexp_extract(whole, {}, 2)')} AS cell",
    )
    row_key = rf"from_json('[' || regexp_extract(cell, r'\A\s*+({_JSON_STRING_PATTERN})', 1) || ']', 'array<string>')"
    record_no = f"if(layout = 'records', entry, try_cast(get({row_key}, 0) AS bigint)) AS record_no"
    # A blank entry is valid only if it is the sole entry in its file or named column.
    is_sole_entry = "greatest(opened, opened + change) < if(name = '', 1, 2)"
    is_valid = f"(shaped AND (opened > 0 OR entry = 0) AND if(filled, record_no IS NOT NULL, {is_sole_entry})) IS TRUE AS valid"
    return parsed_df.selectExpr(
        "*", record_no, r"cell RLIKE r'\S' AS filled"
    ).selectExpr("*", is_valid)
