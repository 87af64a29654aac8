"""Distribute a table of raw files across tasks, even when one row holds an entire dataset split.

A single task has to read such a row, but it only splits it on newlines or commas. The fragments are shuffled in
blocks, then reassembled and parsed in parallel, in the same way as a large file read from a folder.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode, split

from acclaim.operators.skew import lookup
from acclaim.runtime import checkpoint, run_stages, spread, union_all
from acclaim.sources.json_records import audit_files
from acclaim.sources.long_files import in_chunks

# Rows above this size are split and parsed by multiple tasks.
WHOLE_ROW_BYTES = 2**24
PIECE_FRAGMENTS = 20_000


def split_large_files(files: DataFrame) -> DataFrame:
    """Split large materialized (file_path, layout, body) rows; `parse_files` finds the same records and errors."""
    is_large = expr(
        f"(octet_length(body) > {WHOLE_ROW_BYTES} AND layout IN ('lines', 'records', 'columns')) IS TRUE"
    )
    large_files_df = files.where(is_large)
    layouts = {
        row.layout for row in large_files_df.select("layout").distinct().collect()
    }
    small_files_df = files.where(~is_large) if layouts else files
    dfs = [spread(small_files_df, "file_path").selectExpr("*", "0L AS first_line")]
    if "lines" in layouts:
        lines_df = _split_into_fragments(large_files_df.where("layout = 'lines'"), "\n")
        dfs.append(
            lines_df.selectExpr(
                "uri AS file_path", "layout", "body", "place AS first_line"
            )
        )
    if layouts - {"lines"}:
        dfs.append(_chunk_json_values(large_files_df.where("layout != 'lines'")))
    return union_all(dfs)


def _split_into_fragments(files: DataFrame, separator: str = ",") -> DataFrame:
    """Split each body on `separator` into fragments indexed by `place`, and repartition them by file and `piece`."""
    sized_df = files.selectExpr(
        "file_path AS uri", "layout", "octet_length(body) AS file_size", "body"
    )
    fragments_df = sized_df.select(
        "uri",
        "layout",
        "file_size",
        posexplode(split("body", separator)).alias("place", "body"),
    )
    return fragments_df.withColumn(
        "piece", expr(f"place DIV {PIECE_FRAGMENTS}")
    ).repartition("uri", "piece")


def _chunk_json_values(values: DataFrame) -> DataFrame:
    """Chunk files that hold a single JSON value. A malformed file becomes one empty, unreadable placeholder row."""
    chunks_df = run_stages(
        values, [_split_into_fragments, in_chunks]
    ).withColumnRenamed("uri", "file_path")
    readable_df = checkpoint(
        audit_files(chunks_df).where("readable").select("file_path")
    )
    malformed_df = lookup(
        values.select("file_path", "layout"), readable_df, ["file_path"], "anti"
    )
    placeholders_df = malformed_df.selectExpr("*", "'' AS body", "0L AS first_line")
    return lookup(chunks_df, readable_df, ["file_path"], "semi").unionByName(
        placeholders_df
    )
