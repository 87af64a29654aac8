"""Read a directory tree of raw JSON files, laid out as ROOT/CATEGORY/SPLIT/{review,product}_*.json."""

import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from acclaim.operators.numbering import number_by_bucket
from acclaim.runtime import parallel_map, create_local_df, stage, union_all
from acclaim.scratch import scratch_scope
from acclaim.sources import files
from acclaim.sources.json_records import (
    accepted,
    merge_product_records,
    validate_records,
)
from acclaim.sources.long_files import in_chunks, exclude_malformed_files
from acclaim.sources.openings import read_file_prefixes

MANIFEST_FILE = "manifest.parquet"
# Files above this size are split and read by multiple tasks.
WHOLE_FILE_BYTES = 2**24

_INFERRED_LAYOUT_EXPR = r"""CASE WHEN body RLIKE r'\A\s*\[\s*(\{|\])' THEN 'records'
                           WHEN body RLIKE r'\A\s*\{\s*"(?:[^"\\]++|\\.)*+"\s*:\s*\{\s*("[0-9]+"|\})' THEN 'columns'
                           ELSE 'lines' END"""
# Layout inference only needs a file's first two keys.
_PREFIX_CHARS = 1_024


@dataclass(frozen=True)
class JsonFolderReader:
    """Reads raw JSON files. Layouts come from the optional `MANIFEST_FILE` (file_path, layout) or are inferred."""

    spark: SparkSession
    root: str

    def load(
        self, category: str | None = None, split: str | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Load the accepted reviews and the products for one split, one category or the whole tree.

        Only the requested folder is listed and read. Raises `FileNotFoundError` if it does not exist.
        """
        folder = "/".join(filter(None, [self.root, category, split]))
        if not files.exists(self.spark, folder):
            raise FileNotFoundError(
                f"There is no folder {folder} to load reviews and products from"
            )
        reviews_df, products_df = parallel_map(
            self.spark, lambda kind: self._records(folder, kind), ("review", "product")
        )
        return reviews_df, merge_product_records(products_df)

    def folders(self) -> DataFrame:
        """Return a (category, split) row for every folder in the tree."""
        categories = [
            name
            for name in files.list_subdirectories(self.spark, self.root)
            if name != MANIFEST_FILE
        ]
        pairs = [
            (name, split)
            for name in categories
            for split in files.list_subdirectories(self.spark, f"{self.root}/{name}")
        ]
        return create_local_df(self.spark, pairs, "category string, split string")

    def _records(self, folder: str, kind: str) -> DataFrame:
        """Return the accepted records of one kind, reading small files whole and large files in splits."""
        path = files.literal(folder)
        options = {"recursiveFileLookup": True, "pathGlobFilter": f"{kind}_*"}
        is_small = col("_metadata.file_size") <= WHOLE_FILE_BYTES
        small_files_df = self.spark.read.text(path, wholetext=True, **options).where(
            is_small
        )
        dfs = [
            validate_records(
                self._with_layout(
                    small_files_df.selectExpr(
                        "_metadata.file_path AS uri", "value AS body"
                    )
                ),
                kind,
            )
        ]
        large_files_df = self.spark.read.load(path, "binaryFile", **options).where(
            ~is_small
        )
        for layout, paths in self._by_layout(large_files_df).items():
            if layout == "lines":
                lines_df = self._cut(paths, layout, "\n")
                lines_df = number_by_bucket(
                    lines_df, "first_line", ["uri"], col("piece"), ["place"]
                )
                dfs.append(validate_records(self._with_path(lines_df), kind))
            elif layout in ("records", "columns"):
                with scratch_scope() as scope:
                    chunks_df = self._with_path(
                        in_chunks(self._cut(paths, layout, ","))
                    )
                    records_df = scope.keep(stage(validate_records(chunks_df, kind)))
                dfs.append(
                    exclude_malformed_files(
                        records_df, records_df.where("record_no IS NULL"), "file_path"
                    )
                )
        return accepted(union_all(dfs), kind)

    def _by_layout(self, listing_df: DataFrame) -> dict[str, list[str]]:
        """Group large file paths by layout. Only names are collected, which Spark's file index already holds."""
        file_rows = self._with_declared_layout(
            listing_df.selectExpr("_metadata.file_path AS uri", "path")
        ).collect()
        inferred_layouts = {}
        paths_by_layout = defaultdict(list)
        if undeclared_paths := [file.path for file in file_rows if file.layout is None]:
            prefixes_df = read_file_prefixes(
                self.spark, undeclared_paths, _PREFIX_CHARS
            )
            inferred_layouts = dict(
                prefixes_df.selectExpr("uri", _INFERRED_LAYOUT_EXPR).collect()
            )
        for file in file_rows:
            layout = (
                inferred_layouts.get(file.uri, "lines")
                if file.layout is None
                else file.layout
            )
            paths_by_layout[layout].append(files.literal(file.path))
        return paths_by_layout

    def _cut(self, paths: list[str], layout: str, separator: str) -> DataFrame:
        """Split large files on `separator` and materialize the fragments, with `piece` and `place` as sort keys."""
        file_exprs = (
            "_metadata.file_path AS uri",
            "_metadata.file_size",
            f"'{layout}' AS layout",
        )
        position_exprs = (
            "_metadata.file_block_start AS piece",
            "monotonically_increasing_id() AS place",
        )
        return stage(
            self.spark.read.text(paths, lineSep=separator).selectExpr(
                *file_exprs, *position_exprs, "value AS body"
            )
        )

    def _with_path(self, texts: DataFrame) -> DataFrame:
        root_depth = len(
            re.split("/+", files.qualify_path(self.spark, self.root).rstrip("/"))
        )
        relative_path = rf"regexp_replace(uri, r'\A(?:[^/]+/+){{{root_depth}}}', '')"
        return texts.selectExpr(
            "*", f"url_decode(replace({relative_path}, '+', '%2B')) AS file_path"
        )

    def _with_layout(self, texts: DataFrame) -> DataFrame:
        return self._with_declared_layout(texts).withColumn(
            "layout", expr(f"coalesce(layout, {_INFERRED_LAYOUT_EXPR})")
        )

    def _with_declared_layout(self, files_df: DataFrame) -> DataFrame:
        manifest_path = f"{self.root}/{MANIFEST_FILE}"
        if not files.exists(self.spark, manifest_path):
            return self._with_path(files_df).withColumn(
                "layout", lit(None).cast("string")
            )
        manifest_df = self.spark.read.schema("file_path string, layout string").parquet(
            files.literal(manifest_path)
        )
        return self._with_path(files_df).join(manifest_df, "file_path", "left")
