"""Tests for training one model per group in shared passes over the data."""

import numpy as np
import pytest

from acclaim.learning import blocks, groups
from acclaim.learning.blocks import Blocks, Layout
from acclaim.learning.groups import GroupedLearner
from acclaim.learning.naive_bayes import GaussianNaiveBayes
from acclaim.learning.persistence import load_model, save_model
from acclaim.plans import models
from tests import brute_force
from tests.made_up import to_sorted_pandas, examples, names
from tests.running import counting_jobs

SCORE_COLUMNS = [
    "forest_probability",
    "tree_probability",
    "softmax_probability",
    "probability",
]


def make_grouped_data(spark, num_groups):
    """Build groups with overlapping keys and different labelling rules. The first holds at least a third of the rows."""
    rng = np.random.default_rng(num_groups)
    group_ids = np.append(
        np.zeros(30 * num_groups, int), np.repeat(np.arange(num_groups), 60)
    )
    x = rng.normal(size=(len(group_ids), 4))
    y = (x[np.arange(len(x)), group_ids % 4] + rng.normal(size=len(x)) > 0).astype(int)
    keys = np.array(
        [
            f"P{offset:04d}"
            for offset in np.arange(len(x)) - np.searchsorted(group_ids, group_ids)
        ]
    )
    return examples(spark, x, y, shop=group_ids, asin=keys), names(x)


def test_fits_one_model_per_group_with_near_constant_job_count(spark, tmp_path):
    job_counts = []
    for num_groups in (3, 30):
        df, features = make_grouped_data(spark, num_groups)
        with counting_jobs(spark) as get_job_count:
            model = GroupedLearner(models.build_numeric_ensemble(features), "shop").fit(
                df
            )
            for shop in model.groups:
                save_model(spark, model.of(shop), f"{tmp_path}/{shop}")
            scored = to_sorted_pandas(model.transform(df), "shop", "asin")
        job_counts.append(get_job_count())
    assert job_counts[1] <= job_counts[0] + 5 and len(scored) == 2700
    for shop in (0, 29):
        shop_df = df.where(f"shop = {shop}").drop("shop")
        expected = to_sorted_pandas(
            models.build_numeric_ensemble(features).fit(shop_df).transform(shop_df)
        )[SCORE_COLUMNS]
        np.testing.assert_allclose(
            scored[scored.shop == shop][SCORE_COLUMNS], expected, atol=1e-12
        )
        reloaded = to_sorted_pandas(
            load_model(spark, f"{tmp_path}/{shop}").transform(shop_df)
        )
        np.testing.assert_allclose(reloaded[SCORE_COLUMNS], expected, atol=1e-12)


def test_supports_null_groups_and_folds_and_skips_unknown_groups(spark, tmp_path):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(120, 2))
    y = rng.integers(0, 2, 120)
    folds = np.arange(120, dtype="int32") % 2
    shops = np.array(["a", None, "unknown"] * 40)
    df = examples(spark, x, y, shop=shops, trial=folds)
    model = GroupedLearner(GaussianNaiveBayes(names(x)), "shop").fit(
        df.where("shop IS DISTINCT FROM 'unknown'")
    )
    save_model(spark, model, str(tmp_path))
    scored = to_sorted_pandas(load_model(spark, str(tmp_path)).transform(df))
    expected = np.zeros(120)
    for mask in (
        (shops == shop) & (folds == fold) for shop in model.groups for fold in (0, 1)
    ):
        expected[mask] = brute_force.naive_bayes(x[mask], y[mask], x[mask])
    assert (
        model.groups == [None, "a"]
        and (scored.trial == folds[shops != "unknown"]).all()
    )
    np.testing.assert_allclose(
        scored.probability, expected[shops != "unknown"], atol=1e-10
    )
    np.testing.assert_allclose(
        to_sorted_pandas(model.of("a").transform(df)).probability[shops == "a"],
        expected[shops == "a"],
    )
    with pytest.raises(KeyError):
        model.of("unknown")


def test_small_groups_use_fewer_blocks_than_dominant_group(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 30)
    df = make_grouped_data(spark, 10)[0].selectExpr(
        "int(shop) AS trial", "asin", "label"
    )
    packed_blocks = Blocks.of_rows(df, Layout.of(df)).collect()
    assert (
        np.bincount([trial for (trial, _), _ in packed_blocks]).tolist()
        == [12] + [2] * 9
    )
    assert sum(len(arrays["label"]) for _, arrays in packed_blocks) == 900


def test_empty_input_fits_no_models_and_too_many_groups_raises(spark, monkeypatch):
    df, features = make_grouped_data(spark, 3)
    learner = GroupedLearner(models.build_numeric_ensemble(features), "shop")
    assert learner.fit(df.limit(0)).transform(df).select(SCORE_COLUMNS).count() == 0
    monkeypatch.setattr(groups, "MAX_GROUPS", 2)
    with pytest.raises(ValueError, match="At most 2"):
        learner.fit(df)
