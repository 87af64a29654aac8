"""Exact substring deduplication: remove every repeated passage in a corpus using a depth-limited suffix radix sort.

A full suffix array compares entire suffixes. To find repeats of `window` bytes it is enough to sort to that depth,
most significant digit first: the groups that are still tied are exactly the repeated windows.

The first digit is the window's anchor (see `radix.split_runs_by_anchor`), and a Spark shuffle performs that pass.
Consecutive windows share an anchor, so each *run* of them is shuffled as one small row. Most runs are the only one in
their bucket and are dropped without shuffling their bytes. Identical runs are counted by digest instead of compared.
For the rest, one copy is fetched and sorted on the remaining digits within a task. A skewed bucket that is too large
for one task, such as that of a passage appearing in many contexts, gets another Spark pass with a longer anchor. The
final pass uses the whole window as the anchor.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    length,
    lit,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from acclaim.llm.batches import (
    strings_to_bytes,
    map_groups,
    map_slices,
    offsets_to_segment_ids,
    ranges,
    find_run_offsets,
    make_sliced_udf,
    sums,
)
from acclaim.llm.documents import (
    pack_row,
    filled,
    select_id_and_text,
    row_key,
    unpack_row,
    filter_by_keys,
)
from acclaim.llm.radix import split_runs_by_anchor, find_repeated_windows
from acclaim.operators.skew import salted_join
from acclaim.runtime import stage, union_all

# Maximum number of distinct runs in a bucket that is sorted within one task.
BUCKET_RUNS = 4096

# Each row represents `copies` consecutive runs of `size` bytes with the same `digest`, covering [`start`, `stop`).
_RUNS_SCHEMA = (
    "key binary, start int, stop int, size int, copies int, anchor long, digest binary"
)
# One row per distinct run. `known`: the entire run is a duplicate. `deferred`: its bucket needs another pass.
_RUN_DATA_SCHEMA = (
    "anchor long, digest binary, known boolean, deferred boolean, data binary"
)


def find_repeats(docs: DataFrame, window: int) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the repeated `spans` and the `kept` bytes outside them for each row of `docs`.

    A byte of a UTF-8 text is repeated if it is part of a `window`-byte substring that also occurs elsewhere, in the
    same text or another. All occurrences count, including overlapping ones. Spans are maximal and sorted, and `stop`
    is exclusive.

    Texts that are null, empty or shorter than the window have no spans. Long texts are not truncated. Each row is a
    separate document regardless of its id, so duplicate rows count as repeats. Empty input returns no rows.
    """
    text_df = select_id_and_text(docs)
    annotated_df = _with_spans(
        text_df, window, "doc_id", text_df["text"].cast("binary").alias("data")
    )
    remaining_bytes = coalesce(
        _remove_spans(annotated_df, col("data"), as_text=False), "data"
    )
    n_bytes = length("data").cast("long")
    spans = coalesce("spans", array())
    return annotated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        remaining_bytes.alias("kept"),
    )


def remove_repeats(docs: DataFrame, window: int) -> DataFrame:
    """Remove the spans found by `find_repeats` from `docs`, preserving all columns.

    A multi-byte character split by a span boundary is removed entirely. A document is dropped if removing its spans
    leaves only whitespace.
    """
    annotated_df = _with_spans(docs, window, pack_row(docs))
    remaining_text = _remove_spans(
        annotated_df, filled(col("row.text")).cast("binary"), as_text=True
    )
    deduplicated_df = annotated_df.select("row", remaining_text.alias("rest"))
    return unpack_row(
        deduplicated_df.where(col("rest").isNull() | col("rest").rlike(r"\S")),
        col("rest"),
    )


def _with_spans(docs: DataFrame, window: int, *columns: Column | str) -> DataFrame:
    """Select `columns` and add each document's repeated `spans`, or null if it has none."""
    join_key = row_key(docs).alias("key")
    content_df = docs.select(
        join_key, filled(docs["text"]).cast("binary").alias("data")
    )
    anchor_lengths = sorted({max(1, window // 3), max(1, window * 7 // 8), window})
    spans_df = _merge_spans(_find_repeated_spans(content_df, window, anchor_lengths))
    return salted_join(docs.select(join_key, *columns), spans_df, ["key"], "left")


def _find_repeated_spans(
    content_df: DataFrame, window: int, anchor_lengths: list[int]
) -> DataFrame:
    """Return `(key, start, stop)` spans that together cover the repeated windows in the `(key, data)` rows."""
    runs_df = stage(
        map_slices(
            content_df, partial(_extract_runs, window, anchor_lengths[0]), _RUNS_SCHEMA
        )
    )
    shared_anchors_df = (
        runs_df.groupBy("anchor")
        .agg(F.sum("copies").alias("runs"))
        .where("runs > 1")
        .select("anchor")
    )
    runs_df = stage(salted_join(runs_df, shared_anchors_df, ["anchor"], "semi"))

    source = F.min(struct("key", "start", "size")).alias("source")
    distinct_runs_df = stage(
        runs_df.groupBy("digest", "anchor").agg(F.sum("copies").alias("copies"), source)
    )
    repeat_dfs = [
        distinct_runs_df.where("copies > 1").select(
            "digest", lit(0).alias("skipped"), lit(0).alias("spared")
        )
    ]
    if len(anchor_lengths) > 1:
        repeat_dfs.append(
            _find_repeats_in_runs(
                _fetch_run_data(distinct_runs_df, content_df),
                window,
                anchor_lengths[1:],
            )
        )
    matched_df = salted_join(
        runs_df.select("digest", "key", "start", "stop"),
        union_all(repeat_dfs),
        ["digest"],
    )
    return matched_df.selectExpr(
        "key", "start + skipped AS start", "stop - spared AS stop"
    )


def _fetch_run_data(distinct_runs_df: DataFrame, content_df: DataFrame) -> DataFrame:
    """Fetch and stage the bytes of each distinct run that shares its bucket with a different run."""
    shared_anchors_df = (
        distinct_runs_df.groupBy("anchor")
        .agg(count("*").alias("kinds"))
        .where("kinds > 1")
    )
    flags = expr("copies > 1").alias("known"), (col("kinds") > BUCKET_RUNS).alias(
        "deferred"
    )
    run_struct = struct("source.start", "source.size", "anchor", "digest", *flags)
    candidates_df = salted_join(distinct_runs_df, shared_anchors_df, ["anchor"])
    runs_by_key_df = stage(
        candidates_df.groupBy("source.key").agg(collect_list(run_struct).alias("runs"))
    )
    sources_df = (
        filter_by_keys(content_df, content_df["key"], runs_by_key_df.select("key"))
        .dropDuplicates(["key"])
        .join(runs_by_key_df, "key")
    )
    return stage(map_slices(sources_df, _slice_run_data, _RUN_DATA_SCHEMA))


def _find_repeats_in_runs(
    run_data_df: DataFrame, window: int, anchor_lengths: list[int]
) -> DataFrame:
    """Return the repeated spans of distinct runs, as byte offsets from a run's start (`skipped`) and end (`spared`)."""
    search_buckets = partial(_find_repeats_in_buckets, window)
    repeats_df = map_groups(
        run_data_df.where("NOT deferred"),
        ["anchor"],
        search_buckets,
        "digest binary, skipped int, spared int",
    )
    deferred_df = run_data_df.where("deferred").withColumnRenamed("digest", "key")
    if deferred_df.isEmpty():
        return repeats_df
    spans_df = _find_repeated_spans(
        deferred_df.select("key", "data"), window, anchor_lengths
    )
    spans_with_size_df = spans_df.join(
        deferred_df.where("NOT known").select("key", length("data").alias("size")),
        "key",
    )
    return repeats_df.unionByName(
        spans_with_size_df.selectExpr(
            "key AS digest", "start AS skipped", "size - stop AS spared"
        )
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and collect them into a sorted array per key."""
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.distinct().withColumn(
        "opens", coalesce(col("start") > prev_max_stop, lit(True))
    )
    numbered_df = flagged_df.withColumn("number", count_if("opens").over(window_spec))
    span = struct(F.min("start").alias("start"), F.max("stop").alias("stop"))
    merged_df = numbered_df.groupBy("key", "number").agg(span.alias("span"))
    return merged_df.groupBy("key").agg(sort_array(collect_list("span")).alias("spans"))


def _remove_spans(annotated_df: DataFrame, data: Column, as_text: bool) -> Column:
    """Return `data` with its `spans` removed, or null if it has none, so that unchanged texts stay in the JVM."""

    def remove_from_content(content: bytes, spans: list[dict]) -> bytes | str:
        boundaries = [
            0,
            *(span[field] for span in spans for field in ("start", "stop")),
            len(content),
        ]
        parts = [
            content[start:stop]
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
        return (
            "".join(part.decode(errors="ignore") for part in parts)
            if as_text
            else b"".join(parts)
        )

    def remove_from_batch(batch: pa.RecordBatch) -> list:
        return [
            [
                spans and remove_from_content(content, spans)
                for content, spans in zip(*batch.to_pydict().values())
            ]
        ]

    remove_udf = make_sliced_udf(
        annotated_df.sparkSession,
        remove_from_batch,
        f"rest {'string' if as_text else 'binary'}",
    )
    return remove_udf(when(col("spans").isNotNull(), data), "spans")["rest"]


def _extract_runs(window: int, anchor_bytes: int, batch: pa.RecordBatch) -> list:
    """Extract a batch's runs. Consecutive identical runs, as in periodic text, collapse into one row with `copies`."""
    data, offsets = strings_to_bytes(batch["data"])
    text_ids, starts, window_counts, anchors = split_runs_by_anchor(
        data, offsets, window, anchor_bytes
    )
    sizes = window_counts + window - 1
    view = memoryview(data)
    digests = [
        xxh3_128_digest(view[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
    group_offsets = find_run_offsets(text_ids, np.array(digests, object))
    first_runs = group_offsets[:-1]
    start = starts[first_runs] - offsets[text_ids[first_runs]]
    span_columns = (
        start,
        start + sums(window_counts, group_offsets) + window - 1,
        sizes[first_runs],
        np.diff(group_offsets),
    )
    hash_columns = anchors[first_runs].view(np.int64), pa.array(
        digests, pa.binary()
    ).take(first_runs)
    return [batch["key"].take(text_ids[first_runs]), *span_columns, *hash_columns]


def _slice_run_data(batch: pa.RecordBatch) -> list:
    runs = batch["runs"].flatten()
    contents = batch["data"].to_pylist()
    locations = zip(
        offsets_to_segment_ids(batch["runs"].offsets.to_numpy()),
        runs.field("start").tolist(),
        runs.field("size").tolist(),
    )
    data = [contents[row][start : start + size] for row, start, size in locations]
    return [
        *(runs.field(name) for name in ("anchor", "digest", "known", "deferred")),
        data,
    ]


def _find_repeats_in_buckets(
    window: int, batch: pa.RecordBatch, buckets: np.ndarray
) -> list:
    """Find the spans of repeated windows in each run. `known` duplicates are matched against but not emitted."""
    data, offsets = strings_to_bytes(batch["data"])
    window_counts = np.diff(offsets) - window + 1
    repeat_starts = find_repeated_windows(
        data,
        ranges(offsets[:-1], window_counts),
        np.repeat(offsets_to_segment_ids(buckets), window_counts),
        window,
    )
    run_ids = np.searchsorted(offsets, repeat_starts, side="right") - 1
    span_offsets = find_run_offsets(
        run_ids, repeat_starts - np.arange(len(repeat_starts))
    )
    first = span_offsets[:-1]
    last = span_offsets[1:] - 1
    is_new = ~batch["known"].to_numpy(zero_copy_only=False)[run_ids[first]]
    first, last, run_ids = first[is_new], last[is_new], run_ids[first[is_new]]
    return [
        batch["digest"].take(run_ids),
        repeat_starts[first] - offsets[run_ids],
        offsets[run_ids + 1] - repeat_starts[last] - window,
    ]
