import re

import numpy as np
import pyarrow as pa
import pytest

from acclaim.learning import blocks, sparse
from acclaim.learning.persistence import load_model, save_model
from acclaim.learning.shipping import ship_package
from acclaim.learning.trees import growth, matrices, scoring
from acclaim.learning.trees.forest import Forest
from acclaim.learning.trees.inputs import LogarithmicBins, QuantileBins
from acclaim.learning.trees.matrices import SparseMatrix
from acclaim.learning.trees.nodes import make_node_id
from acclaim.learning.trees.ranking import rank_by_stumps, rank_by_tree
from acclaim.learning.trees.scoring import Cut
from acclaim.learning.trees.sieves import build_column_filters, apply_column_filter
from acclaim.learning.trials import MAIN_TRIAL, Trials, with_trial
from acclaim.operators.splitting import with_holdout
from tests import brute_force
from tests.made_up import to_sorted_pandas, examples, names, make_sparse_features


@pytest.fixture(scope="module")
def dense():
    """Dense data with few enough distinct values that binning keeps every threshold; a third of the rows are identical."""
    rng = np.random.default_rng(0)
    x = rng.integers(-8, 12, size=(900, 6)).astype(float)
    x[600:], x[:, 5] = x[0], 3
    return x, (
        x[:, 0] * np.sign(x[:, 1]) + x[:, 2] + rng.normal(size=900) * 3 > 2
    ).astype(int)


@pytest.fixture(scope="module")
def wide():
    """Sparse data that includes all-zero rows and two fully populated rows."""
    rng = np.random.default_rng(1)
    x = rng.poisson(2 / np.arange(1, 201), size=(400, 200)).astype(float)
    x[:5], x[5:7] = 0, rng.integers(1, 4, size=(2, 200))
    return x, (
        x[:, 1:40:2].sum(axis=1) - x[:, 2:40:2].sum(axis=1) + rng.normal(size=400) > 0.5
    ).astype(int)


def make_sparse_matrix(x, rules):
    rows, columns = np.nonzero(x)
    arrays = {
        "lengths": np.count_nonzero(x, axis=1),
        "columns": columns,
        "bins": x[rows, columns].astype(np.int16),
    }
    return SparseMatrix(arrays, rules, x.shape[1])


def probabilities(estimator, df, *features):
    return to_sorted_pandas(
        estimator.fit(df, *features).transform(df, *features)
    ).probability.to_numpy()


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_tree_truncated_at_each_depth_matches_brute_force(spark, dense, criterion):
    x, y = dense
    df = examples(spark, x, y)
    cuts = [Cut.first(1, depth) for depth in range(1, 9)]
    scored = to_sorted_pandas(
        Forest.single_tree(8, criterion, names(x)).fit(df).score_cuts(cuts, df),
        "asin",
        "candidate",
    )
    expected = brute_force.tree_probabilities_by_depth(x, y, x, 8, criterion)[:, 1:]
    np.testing.assert_allclose(
        scored.probability.to_numpy().reshape(-1, 8), expected, atol=1e-12
    )


def test_sparse_tree_matches_brute_force_and_returns_leaf_ids(spark, wide):
    x, y = wide
    df = examples(spark, x[:, :0], y)
    features = make_sparse_features(spark, x)
    scored = to_sorted_pandas(
        Forest.single_tree(7, "gini").fit(df, features).transform(df, features)
    )
    np.testing.assert_allclose(
        scored.probability,
        brute_force.tree_probabilities_by_depth(x, y, x, 7, "gini")[:, -1],
        atol=1e-12,
    )
    np.testing.assert_allclose(
        scored.probability, scored.groupby("leaf").label.transform("mean"), atol=1e-12
    )


def test_sparse_tree_matches_brute_force_with_many_histogram_partitions(
    spark, wide, monkeypatch
):
    monkeypatch.setattr(growth, "LANE_ENTRIES", 300)
    x, y = wide
    actual = probabilities(
        Forest.single_tree(4, "gini"),
        examples(spark, x[:, :0], y),
        make_sparse_features(spark, x),
    )
    np.testing.assert_allclose(
        actual,
        brute_force.tree_probabilities_by_depth(x, y, x, 4, "gini")[:, -1],
        atol=1e-12,
    )


def test_histogram_compresses_losslessly_to_under_four_bytes_per_entry(wide):
    matrix = make_sparse_matrix(wide[0], Forest.single_tree(4, "gini").rules)
    rows = np.arange(400)
    histogram = matrix.histogram(
        make_node_id(0, np.arange(8, 16)), rows, rows % 8, {"size": np.ones(400)}
    )
    compressed = blocks.compress_counts(histogram)
    np.testing.assert_equal(blocks.decompress_counts(compressed), histogram)
    assert compressed["zstd"].nbytes < 4 * len(histogram["node"])


def test_bin_thresholds_use_all_rows_and_preserve_rare_values(spark):
    flag_expr = "double(id % 5000 = 7) AS flag"
    narrow_expr = "1e9 + id % 1000 AS narrow"
    df = spark.range(200_000).selectExpr(
        "string(id) AS asin", flag_expr, narrow_expr, "int(flag) AS label"
    )
    scored = Forest.single_tree(1, "gini", ("narrow", "flag")).fit(df).transform(df)
    assert scored.selectExpr("sum(prediction)", "sum(prediction * label)").first() == (
        40,
        40,
    )
    (thresholds,) = QuantileBins.learn(with_trial(df), ["narrow"])[0].cuts[MAIN_TRIAL]
    np.testing.assert_allclose(
        np.array(thresholds) - 1e9, np.arange(1, 32) * 1000 / 32, atol=10
    )


def test_merge_histograms_flushes_at_buffer_limit(monkeypatch):
    histogram = {
        name: np.array([0, 1])
        for name in ("node", "column", "bin", "size", "positives", "cells")
    }
    monkeypatch.setattr(growth, "HELD_ENTRIES", 8)
    merged = growth._merge_histograms(
        iter([((0, 0), histogram), ((1, 0), histogram), *[((0, 0), histogram)] * 3])
    )
    assert [(key, arrays["size"].tolist()) for key, arrays in merged] == [
        ((0, 0), [0, 3]),
        ((1, 0), [0, 1]),
        ((0, 0), [0, 1]),
    ]


def test_growing_large_subtrees_in_batches_produces_same_nodes(monkeypatch):
    rng = np.random.default_rng(5)
    key = (MAIN_TRIAL, 0, 4)
    grower = growth.TreeGrower(
        Forest.random(8, 12).rules, QuantileBins(tuple("abcd"), {}), 2**22
    )
    rows = {
        "tree": np.arange(400) % 8,
        "size": np.ones(400),
        "positives": rng.integers(0, 2, 400),
    }
    row_blocks = [
        ((*key, shard), rows | {"bins": rng.integers(0, 32, (400, 4), np.uint8)})
        for shard in range(3)
    ]
    expected = list(grower._finish(key, iter(row_blocks)))
    monkeypatch.setattr(growth, "SUBTREE_CELLS", 600)
    assert [batch["bins"].size for batch in grower._batches(key, iter(row_blocks))] == [
        600
    ] * 8
    np.testing.assert_equal(list(grower._finish(key, iter(row_blocks))), expected)


def test_building_subtree_histograms_in_column_chunks_produces_same_nodes(
    wide, monkeypatch
):
    (x, y), rules, key = wide, Forest.single_tree(15, "gini").rules, (MAIN_TRIAL, 0, 4)
    grower = growth.TreeGrower(rules, LogarithmicBins({MAIN_TRIAL: 200}), 2**22)
    matrix = make_sparse_matrix(x, rules)
    row_blocks = [
        (
            (*key, 0),
            matrix.arrays
            | {"tree": np.zeros(400, int), "size": np.ones(400), "positives": y},
        )
    ]
    expected = list(grower._finish(key, iter(row_blocks)))
    monkeypatch.setattr(growth, "HELD_ENTRIES", 500)
    assert (
        max(len(chunk.arrays["bins"]) for chunk in matrix.strips(500))
        < len(matrix.arrays["bins"]) / 3
    )
    np.testing.assert_equal(list(grower._finish(key, iter(row_blocks))), expected)


def test_sparse_feature_subsets_are_sampled_independently_per_node():
    num_features, nodes = 10_000, np.arange(16)
    columns = np.tile(np.arange(num_features), 16)
    full_rows = {
        "lengths": np.full(16, num_features),
        "columns": columns,
        "bins": np.ones_like(columns),
    }
    matrix = SparseMatrix(full_rows, Forest.random(2, 5).rules, num_features)
    histograms = [
        matrix.histogram(
            make_node_id(tree, 16 + nodes), nodes, nodes, {"size": np.ones(16)}
        )
        for tree in (0, 1)
    ]
    assert np.bincount(histograms[0]["node"]) == pytest.approx(100, abs=35)
    assert len(set(histograms[0]["column"])) == pytest.approx(
        num_features * (1 - 0.99**16), rel=0.08
    )
    assert len({*histograms[0]["column"], *histograms[1]["column"]}) == pytest.approx(
        num_features * (1 - 0.99**32), rel=0.08
    )


def test_sparse_traversal_reaches_same_leaves_without_per_row_lookups(
    wide, monkeypatch
):
    matrix = make_sparse_matrix(wide[0], Forest.random(1, 30).rules)
    rng = np.random.default_rng(4)
    splits = {1}
    for _ in range(60):
        splits.add(2 * rng.choice(sorted(splits)) + rng.integers(2))
    positions = np.array(
        sorted({1, *(2 * position + side for position in splits for side in (0, 1))})
    )
    columns = np.where(
        np.isin(positions, list(splits)), rng.integers(0, 30, len(positions)), -1
    )
    nodes = {
        "id": make_node_id(0, positions),
        "column": columns,
        "threshold": rng.integers(1, 3, len(positions)),
    }
    rows = np.arange(0, 400, 2)
    expected = matrix.walk(nodes, rows, np.zeros(200, int))
    monkeypatch.delattr(SparseMatrix, "lookup")
    assert (matrix.descend(nodes, 0, rows) == expected).all() and len(set(expected)) > 3


def test_column_wise_histogram_for_large_nodes_matches_row_wise(wide, monkeypatch):
    matrix = make_sparse_matrix(wide[0], Forest.random(1, 30).rules)
    rows = np.arange(0, 400, 2)
    histogram_args = (
        make_node_id(0, np.arange(8, 16)),
        rows,
        np.minimum(rows % 13, 7),
        {"size": rows % 3 + 1},
    )
    row_wise_histogram = matrix.histogram(*histogram_args)
    for cell_threshold in (0, 500):
        monkeypatch.setattr(matrices, "_MANY_CELLS", cell_threshold)
        np.testing.assert_equal(matrix.histogram(*histogram_args), row_wise_histogram)


def test_column_filter_keeps_subtree_split_columns_with_few_false_positives(spark):
    ship_package(spark)
    nodes = {
        "id": make_node_id([0, 0, 0, 1], np.array([5, 10, 11, 5])),
        "column": np.array([7, 900, -1, 33]),
    }
    column_filter = build_column_filters(
        blocks.Blocks.of_local(spark, [((MAIN_TRIAL, 0, 5), nodes)])
    )[MAIN_TRIAL, 0]["sieve"]
    columns = np.tile(np.arange(1000), 2)
    row_block = {
        "tree": np.array([0, 0, 1]),
        "lengths": np.array([1000, 0, 1000]),
        "columns": columns,
        "bins": columns,
    }
    filtered = apply_column_filter({5: row_block}, column_filter)[5]
    first_row, empty_row, last_row = map(
        set, np.split(filtered["columns"], np.cumsum(filtered["lengths"])[:-1])
    )
    assert {7, 900} <= first_row and not empty_row and 33 in last_row
    assert (
        len(filtered["columns"]) < 60
        and (filtered["bins"] == filtered["columns"]).all()
    )


def test_scores_are_split_into_bounded_row_batches():
    asins = list(map(str, range(5000)))
    sums = np.arange(140 * 5000).reshape(140, 5000)
    block = blocks.to_numpy_arrays(pa.table({"asin": asins})) | {
        "sums": sums,
        "leaf": np.ones(5000, int),
    }
    batches = [
        batch for _, batch in scoring._split_into_batches((MAIN_TRIAL, 0), block)
    ]
    assert (
        max(batch["sums"].size for batch in batches)
        <= scoring.SCORES_PER_BATCH
        < sums.size
    )
    assert [asin for batch in batches for asin in batch["asin"].to_pylist()] == asins
    assert (np.hstack([batch["sums"] for batch in batches]) == sums).all()


def test_block_tasks_use_system_memory_pool_so_memory_can_be_released(spark):
    def use_mimalloc_pool(batches):
        pa.set_memory_pool(pa.mimalloc_memory_pool())
        return batches

    def get_pool_name(key, arrays):
        return pa.record_batch({"pool": [pa.default_memory_pool().backend_name]})

    ship_package(spark)
    spark.range(0, 64, 1, 64).mapInArrow(use_mimalloc_pool, "id long").collect()
    assert blocks.Blocks.of_local(spark, [((0,), {})]).to_rows(
        get_pool_name, "pool string"
    ).collect() == [("system",)]


def test_sample_weights_are_equivalent_to_repeating_rows(spark, dense):
    (x, y), repeats = dense, np.random.default_rng(3).choice([0, 1, 2, 4], 900)
    actual = probabilities(
        Forest.single_tree(7, "gini", names(x)),
        examples(spark, x, y, weight=repeats / 1000),
    )
    expected = brute_force.tree_probabilities_by_depth(
        np.repeat(x, repeats, axis=0), np.repeat(y, repeats), x, 7, "gini"
    )[:, -1]
    np.testing.assert_allclose(actual[repeats > 0], expected[repeats > 0], atol=1e-12)


def test_fit_raises_when_top_level_nodes_exceed_broadcast_limit(
    spark, dense, monkeypatch
):
    monkeypatch.setattr(growth, "MAX_WAVE_BYTES", 10)
    with pytest.raises(ValueError, match="too many to broadcast"):
        Forest.single_tree(2, "gini", names(dense[0])).fit(examples(spark, *dense))


def test_truncated_forest_matches_forest_trained_with_fewer_shallower_trees(
    spark, dense
):
    x, y = dense
    df = examples(spark, x, y)
    truncated_scores = to_sorted_pandas(
        Forest.random(20, 9, names(x)).fit(df).score_cuts([Cut.first(11, 4)], df)
    )
    assert (
        truncated_scores.probability
        == probabilities(Forest.random(11, 4, names(x)), df.repartition(3))
    ).all()


def test_forest_predictions_are_unchanged_under_tight_size_limits(
    spark, dense, monkeypatch
):
    x, y = dense
    df = examples(spark, x, y)
    forest = Forest.random(10, 7, names(x))
    expected = probabilities(forest, df)
    monkeypatch.setattr(growth, "WAVE_NODES", 1)
    monkeypatch.setattr(sparse, "ROW_CELLS", 500)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 50)
    assert (probabilities(forest, df) == expected).all()


def test_forest_predictions_are_unchanged_when_oversized_rows_are_split(
    spark, wide, monkeypatch
):
    x, y = wide
    df = examples(spark, x[:, :0], y)
    forest = Forest.random(6, 6)
    expected = probabilities(forest, df, make_sparse_features(spark, x))
    monkeypatch.setattr(sparse, "ROW_CELLS", 70)
    features = make_sparse_features(spark, x)
    assert features.giants.count() == 2
    assert (probabilities(forest, df, features) == expected).all()


def test_sparse_forest_generalises_and_round_trips_through_save_and_load(
    spark, wide, tmp_path
):
    x, y = wide
    df = examples(spark, x[:, :0], y)
    features = make_sparse_features(spark, x)
    model = Forest.random(40, 12).fit(df.where("asin < 'P000300'"), features)
    save_model(spark, model, str(tmp_path))
    scored = to_sorted_pandas(model.transform(df, features))
    assert scored.equals(
        to_sorted_pandas(load_model(spark, str(tmp_path)).transform(df, features))
    )
    assert brute_force.area_under_curve(y[300:], scored.probability[300:]) > 0.75


def test_rank_by_tree_matches_recursive_feature_elimination(spark, dense):
    x, y = dense
    df = with_holdout(examples(spark, x, y))
    ranking = to_sorted_pandas(
        rank_by_tree(Trials.tuning(df, 3), names(x), 3, "entropy"), "feature_count"
    )
    fit_mask = (to_sorted_pandas(df).subset == "fit").to_numpy()
    columns = list(range(6))
    for row in ranking[::-1].itertuples():
        gains = np.zeros(len(columns))
        brute_force.tree_probabilities_by_depth(
            x[fit_mask][:, columns], y[fit_mask], x[:0, columns], 3, "entropy", gains
        )
        assert row.feature == f"x{columns.pop(gains.argmin())}"
        assert row.importance == pytest.approx(gains.min() / gains.sum())
    assert ranking.selected.sum() == ranking.mean_f1.argmax() + 1


def test_rank_by_stumps_ranks_informative_feature_first(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 5))
    df = with_holdout(examples(spark, x, (x[:, 3] > 0).astype(int)))
    best = (
        rank_by_stumps(Trials.tuning(df, 3), names(x), 25)
        .orderBy("feature_count")
        .first()
    )
    assert (best.feature, best.rank, best.selected) == (
        "x3",
        1,
        True,
    ) and best.mean_f1 > 0.95
