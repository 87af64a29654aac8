"""Near-duplicate detection using Circulant MinHash, LSH banding and exact Jaccard verification.

1. Sketch each distinct text once, so exact duplicates add no further cost.
2. Compare texts that share a band by their parity bitmaps. This rejects dissimilar pairs without reading their texts
   and leaves candidate groups. When a template fills a bucket with texts that are not near-duplicates, those with too
   many unique shingles are filtered out by counting rather than by pairwise comparison.
3. Fetch the candidates' texts and verify every edge against the full shingle sets.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from acclaim.llm.batches import map_slices
from acclaim.llm.documents import (
    pack_row,
    digest,
    select_id_and_text,
    row_key,
    filter_by_keys,
)
from acclaim.llm.linking import MEMBER_COLUMNS, find_linked_components
from acclaim.llm.minhash import (
    BitmapFilter,
    JaccardVerifier,
    SimilarityConfig,
    iter_shingle_sets,
    compute_minhash_sketches,
)
from acclaim.operators.skew import salted_join
from acclaim.runtime import run_concurrently, stage


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per input row with `n_shingles`, `component_id` (the smallest connected id) and a `kept` flag.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle.
    Null, empty or blank texts have no shingles and match nothing. Long texts are not truncated. Matching is by text,
    so rows that share only an id are evaluated independently, and duplicate rows get identical results. A null id never
    identifies a component and is not `kept`. Empty input returns no rows.
    """
    grouped_rows = _assign_duplicate_groups(docs, similarity)
    min_ids = grouped_rows.groupBy("group").agg(F.min("doc_id").alias("smallest"))
    component_id = when(col("size") > 0, col("smallest")).otherwise(col("doc_id"))
    return salted_join(grouped_rows, min_ids, ["group"]).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        coalesce(col("doc_id") == component_id, lit(False)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping all columns of the row with the smallest id in each `find_near_duplicates` group.

    Exactly one row per group is kept, even with null or tied ids or duplicate rows. Texts without words are all kept.
    """
    grouped_rows = _assign_duplicate_groups(docs, similarity).where("size > 0")
    sort_key = struct(col("doc_id").isNull(), "doc_id", "key")
    survivors = grouped_rows.groupBy("group").agg(
        F.min(sort_key)["key"].alias("winner"), count("*").alias("rows")
    )
    duplicates = salted_join(grouped_rows, survivors.where("rows > 1"), ["group"])
    removal_keys = stage(
        duplicates.groupBy("key", expr("key = winner").alias("wins"))
        .count()
        .where("NOT wins OR count > 1")
    )
    remaining = filter_by_keys(docs, row_key(docs), removal_keys.select("key"), "anti")
    repeated_survivor_keys = removal_keys.where("wins").select("key")
    if repeated_survivor_keys.isEmpty():
        return remaining
    repeated_rows = filter_by_keys(docs, row_key(docs), repeated_survivor_keys)
    return remaining.union(
        repeated_rows.groupBy(row_key(repeated_rows))
        .agg(first(pack_row(repeated_rows)).alias("row"))
        .select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize one row per document with its `key`, `doc_id`, shingle set `size` and duplicate `group` id."""
    doc_texts = select_id_and_text(docs)
    keyed = doc_texts.select(
        row_key(doc_texts).alias("key"),
        digest(doc_texts["text"]).alias("digest"),
        "doc_id",
        "text",
    )
    doc_keys, sketches = run_concurrently(
        docs.sparkSession,
        lambda: stage(keyed.drop("text")),
        lambda: _sketch_distinct_texts(keyed, similarity),
    )
    candidates = _find_lsh_candidates(sketches)
    buckets = candidates.withColumns(
        {"group": explode("buckets"), "payload": col("bitmap")}
    )
    fetch = partial(_join_texts, keyed, candidates)
    overlap_filter = partial(_filter_by_shingle_overlap, fetch, similarity)
    unverified = find_linked_components(
        buckets.select(*MEMBER_COLUMNS),
        partial(BitmapFilter, similarity),
        overlap_filter,
    )
    members = fetch(unverified).withColumns(
        {"group": col("root"), "payload": col("text").cast("binary")}
    )
    verified = find_linked_components(
        stage(members.select(*MEMBER_COLUMNS)), partial(JaccardVerifier, similarity)
    )
    groups = sketches.join(verified, "node", "left").select(
        "digest", "size", coalesce("root", "node").alias("group")
    )
    return stage(salted_join(doc_keys, groups, ["digest"]).drop("digest"))


def _sketch_distinct_texts(keyed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize one row per distinct text with its `node` id, its sketch and the key of one source row."""

    def sketch_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["digest"],
            batch["key"],
            *compute_minhash_sketches(batch["text"], similarity),
        ]

    schema = "digest binary, key binary, size long, bands array<long>, bitmap binary"
    sketches = map_slices(keyed.drop("doc_id"), sketch_batch, schema).dropDuplicates(
        ["digest"]
    )
    return stage(sketches.withColumn("node", monotonically_increasing_id()))


def _find_lsh_candidates(sketches: DataFrame) -> DataFrame:
    """Return texts that share a band, with their `buckets`. The original of many edited copies has the highest `rank`.

    Near-duplicates collide in many bands. To avoid comparing them once per band, buckets are merged if they have the
    same smallest member and sizes of the same order of magnitude.
    """
    bands = sketches.select("node", explode("bands").alias("band"))
    bucket_id = xxhash64(F.min("node"), floor(log10(count("*"))))
    band_counts = bands.groupBy("band").agg(
        count("*").alias("texts"), bucket_id.alias("bucket")
    )
    collisions = salted_join(bands, band_counts.where("texts > 1"), ["band"])
    buckets = collisions.groupBy("node").agg(
        collect_set("bucket").alias("buckets"), F.sum("texts").alias("rank")
    )
    return stage(sketches.select("node", "key", "size", "bitmap").join(buckets, "node"))


def _join_texts(keyed: DataFrame, candidates: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join `text`, `size` and `rank` onto `nodes`, which must be distinct."""
    node_keys = stage(
        nodes.join(candidates.select("node", "key", "size", "rank"), "node")
    )
    matched_texts = filter_by_keys(
        keyed.select("key", "text"), col("key"), node_keys.select("key")
    )
    return matched_texts.dropDuplicates(["key"]).join(node_keys, "key")


def _filter_by_shingle_overlap(
    fetch: Callable, similarity: SimilarityConfig, members: DataFrame, known: DataFrame
) -> DataFrame:
    """Keep the members that share enough shingles with other `known` components to have a near-duplicate in one.

    A pair's intersection is bounded by the shingles either text shares with all other components combined, and the
    other text is at least as large as the group's smallest member.
    """

    def extract_shingles(batch: pa.RecordBatch) -> list:
        return [
            batch["node"],
            batch["root"],
            [
                hashes.view(np.int64)
                for hashes in iter_shingle_sets(batch["text"], similarity)
            ],
        ]

    nodes = (
        members.select("node")
        .distinct()
        .join(known, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    shingle_sets = stage(
        map_slices(
            fetch(nodes), extract_shingles, "node long, root long, shingles array<long>"
        )
    )
    occurrences = shingle_sets.select(
        "node", "root", explode("shingles").alias("shingle")
    )
    shared_shingles = (
        occurrences.groupBy("shingle")
        .agg((F.min("root") < F.max("root")).alias("shared"))
        .where("shared")
    )
    shared_occurrences = salted_join(
        occurrences.drop("root"), shared_shingles, ["shingle"], "semi"
    )
    overlap_counts = shared_occurrences.groupBy("node").agg(count("*").alias("common"))
    min_sizes = members.groupBy("group").agg(F.min("size").alias("smallest"))
    with_bounds = salted_join(
        stage(members.join(overlap_counts, "node")), min_sizes, ["group"]
    )
    min_union_size = col("size") + greatest(col("smallest") - col("common"), lit(0))
    return with_bounds.where(
        100 * col("common") >= similarity.percent * min_union_size
    ).select(members.columns)
