import random

import numpy as np
import pyarrow as pa
import pytest

from acclaim.llm import linking, minhash
from acclaim.llm.components import EDGE_SCHEMA, connected_components
from acclaim.llm.hashing import mix64
from acclaim.llm.minhash import (
    BitmapFilter,
    SimilarityConfig,
    parity_bitmap,
    minhash_signature,
    compute_minhash_sketches,
)
from acclaim.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from acclaim.runtime import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    documents,
    replace_random_words,
    many_partitions,
    make_edge_case_rows,
    prose,
)


def copies():
    """Build rows with edited copies around the threshold, chained overlaps, a shared passage and short texts."""
    original = prose(1, 200)
    chain_words = prose(2, 400).split()
    passage = prose(3, 150)
    boundary_words = prose(4, 24).split()
    texts = [replace_random_words(original, seed, seed % 6) for seed in range(70)]
    texts += [" ".join(chain_words[start : start + 120]) for start in range(0, 240, 8)]
    texts += [f"{passage} {prose(100 + seed, 8 + seed)}" for seed in range(30)]
    # Sharing 17 of 20 shingles meets the 85% threshold exactly; sharing 16 falls below it.
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:21]),
        " ".join(boundary_words[4:]),
    ]
    texts += [
        "One two",
        "one\tTWO\n",
        "one two three",
        "É",
        "é",
        "a " * 30,
        "a " * 5,
        "a " * 4,
    ]
    return list(enumerate(random.Random(0).sample(texts, len(texts))))


def test_clusters_match_brute_force(spark):
    rows = copies() + make_edge_case_rows()
    actual_df = find_near_duplicates(documents(spark, rows), SimilarityConfig(85))
    assert to_multiset(actual_df) == to_multiset(brute_force.near_duplicates(rows, 85))


def test_splitting_buckets_and_groups_into_blocks_preserves_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 6)
    with many_partitions(spark):
        actual = to_multiset(
            find_near_duplicates(documents(spark, copies()), SimilarityConfig(85))
        )
    assert actual == to_multiset(brute_force.near_duplicates(copies(), 85))


def test_shared_template_does_not_trigger_cross_block_comparisons(spark, monkeypatch):
    rows = [(seed, f"{prose(0, 100)} {prose(1 + seed, 20)}") for seed in range(300)]
    compared_row_counts = []
    original_compare = linking._compare

    def compare_spy(blocked_df, *args):
        compared_row_counts.append(blocked_df.count())
        return original_compare(blocked_df, *args)

    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 10)
    monkeypatch.setattr(linking, "_compare", compare_spy)
    duplicates = [(1000 + doc_id, f"{text} more") for doc_id, text in rows[:100]]
    actual_df = find_near_duplicates(
        documents(spark, rows + duplicates), SimilarityConfig(85)
    )
    assert to_multiset(actual_df.select("doc_id", "component_id")) == to_multiset(
        (doc_id, doc_id % 1000) for doc_id, _ in rows + duplicates
    )
    assert (
        compared_row_counts[0] >= len(rows + duplicates) and compared_row_counts[1] == 0
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text, null_id_text = prose(1, 200), prose(2, 200)
    duplicates = [
        (5, text),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
        (9, text),
        (None, null_id_text),
        (None, null_id_text),
    ]
    docs_df = documents(spark, duplicates + make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        {duplicates[1], duplicates[4], *make_edge_case_rows()}
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_merges_chains_and_stars_across_partitions(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000 + leaf, 2500) for leaf in range(3000) if leaf != 1500),
        (9000, 9001),
    ]
    with many_partitions(spark):
        actual = to_multiset(
            connected_components(
                create_local_df(
                    spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
                )
            )
        )
    assert actual == to_multiset(
        (node, component[0])
        for component in (range(200), range(1000, 4000), (9000, 9001))
        for node in component
    )


def test_signature_uses_circular_shifts_of_one_permutation():
    first_permutation, shifts = minhash._permutations(12)
    second_permutation = shifts[:, 0]
    shingles = mix64(np.arange(3000))
    assert np.array_equal(
        np.sort(first_permutation), np.arange(minhash.SLOTS)
    ) and np.array_equal(np.sort(second_permutation), np.sort(first_permutation))
    slots = first_permutation[shingles % minhash.SLOTS]
    assert minhash_signature(shingles, 12).tolist() == [
        np.roll(second_permutation, -shift)[slots].min() for shift in range(12)
    ]


def test_band_collision_rate_at_threshold_matches_expected_probability():
    config = SimilarityConfig(85)
    word_lists = [prose(seed, 104).split() for seed in range(500)]
    full_bands, prefix_bands = (
        compute_minhash_sketches(
            pa.array([" ".join(words[:count]) for words in word_lists]), config
        )[1]
        for count in (104, 89)
    )
    collisions = np.array(full_bands) == np.array(prefix_bands)
    assert collisions.any(axis=1).all() and collisions.mean() == pytest.approx(
        0.85**6, abs=0.02
    )


@pytest.mark.parametrize(("percent", "false_passes"), [(30, 0.15), (85, 0.02)])
def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(
    percent, false_passes
):
    rng = np.random.default_rng(0)
    starts = rng.integers(0, 30, 200)
    sizes = rng.integers(1, 300, 200)
    shingle_sets = [
        set(range(start, start + size)) for start, size in zip(starts, sizes)
    ]
    bitmaps = [
        parity_bitmap(mix64(np.array(list(shingles)))) for shingles in shingle_sets
    ]
    bitmap_filter = BitmapFilter(
        SimilarityConfig(percent),
        np.array([len(shingles) for shingles in shingle_sets]),
        bitmaps,
    )
    passed = np.array(
        [
            bitmap_filter(i, np.arange(len(shingle_sets)))
            for i in range(len(shingle_sets))
        ]
    )
    is_similar = np.array(
        [
            [
                100 * len(left & right) >= percent * len(left | right)
                for right in shingle_sets
            ]
            for left in shingle_sets
        ]
    )
    assert passed[is_similar].all() and passed[~is_similar].mean() < false_passes
