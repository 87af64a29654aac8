"""Store a corpus as a single stream of Simple-8b encoded token ids, ordered by `doc_id`.

A store is a directory of two Parquet tables, so Spark can commit it on any file system and any Arrow reader can open it.

- `segments`: one row per megabyte of documents. `words` and `block_offsets` are the output of `simple8b.encode`,
  `doc_ids` and `lengths` map the tokens to documents, and `part` and `start` locate the segment within its file.
- `parts`: one row per file, with `part_start`, the number of tokens in all preceding files. It is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, spark_partition_id

from acclaim.llm import simple8b
from acclaim.llm.batches import (
    BatchIterator,
    lengths_to_offsets,
    from_bytes,
    map_partitions,
)
from acclaim.llm.documents import digest, select_id_and_text
from acclaim.llm.tokenizing import TOKEN_DTYPE, encode_documents, resolve_tokenizer_path
from acclaim.runtime import broadcast_if_small

_SEGMENTS_SCHEMA = """part int, start long, n_tokens long, doc_ids array<long>, lengths array<long>,
               block_offsets array<int>, words binary"""
_PARTS_SCHEMA = "part int, part_start long"
# Skip compression because `words` is already bit-packed. Keep row groups small because readers load each one in full.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "16",
}


def write_tokens(
    docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None
) -> None:
    """Write each document's token ids, followed by `end_id`, to a new store at `path`. Fails if the store exists.

    A null or empty text is written as just `end_id`. Rows with duplicate ids are all written, ordered by the SHA-256 of
    their text, and null ids sort last. Long texts are not truncated. Empty input produces an empty store.
    """
    spark, tokenizer = docs.sparkSession, resolve_tokenizer_path(tokenizer)

    def encode_partition(slices: BatchIterator) -> Iterator[list]:
        start = 0
        for batch in slices:
            token_ids, doc_offsets = encode_documents(tokenizer, batch["text"], end_id)
            words, block_offsets = simple8b.encode(token_ids)
            index_fields = (
                batch["doc_id"].to_pylist(),
                np.diff(doc_offsets),
                block_offsets.astype(np.int32),
            )
            yield [
                [value]
                for value in (
                    batch["part"][0].as_py(),
                    start,
                    len(token_ids),
                    *index_fields,
                    words.tobytes(),
                )
            ]
            start += len(token_ids)

    # The order of exact duplicates is irrelevant, so break ties by source partition to let them span partitions.
    sort_keys = asc_nulls_last("doc_id"), "digest", "origin"
    texts = select_id_and_text(docs).withColumns(
        {"digest": digest(col("text")), "origin": spark_partition_id()}
    )
    sorted_texts = texts.orderBy(*sort_keys).select(
        spark_partition_id().alias("part"), "doc_id", "text"
    )
    map_partitions(sorted_texts, encode_partition, _SEGMENTS_SCHEMA).write.options(
        **_WRITER_OPTIONS
    ).parquet(f"{path}/segments")

    part_sizes = (
        _read_segments(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: `doc_id`, its stream offset `start`, `n_tokens`, and little-endian uint32 `ids`."""
    parts = broadcast_if_small(
        spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")
    )
    segments = (
        _read_segments(spark, path)
        .join(parts, "part")
        .withColumn("start", expr("part_start + start"))
    )
    return map_partitions(
        segments, _decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def _decode_batches(slices: BatchIterator) -> Iterator[list]:
    for batch in slices:
        yield from map(_decode_segment, batch.to_struct_array())


def _decode_segment(segment: pa.StructScalar) -> list:
    lengths = segment["lengths"].values.to_numpy()
    doc_offsets = lengths_to_offsets(lengths)
    words = np.frombuffer(segment["words"].as_py(), simple8b.WORD_DTYPE)
    token_ids = simple8b.decode(
        words, segment["block_offsets"].values.to_numpy(), doc_offsets[-1]
    ).astype(TOKEN_DTYPE, copy=False)
    return [
        segment["doc_ids"].values,
        segment["start"].as_py() + doc_offsets[:-1],
        lengths,
        from_bytes(token_ids, doc_offsets),
    ]
