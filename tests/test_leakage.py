"""Test that holdout labels do not leak into model training."""

import pytest

from acclaim.plans import classifiers
from tests import made_up
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def flipped(odd, tmp_path_factory):
    """Write the edge-case tables with their rows reversed and every holdout label flipped."""
    holdout_asins = {
        row.asin for row in odd.bare_examples().where("subset = 'holdout'").collect()
    }
    tables = {
        name: rows[::-1] for name, rows in made_up.make_edge_case_tables().items()
    }
    products = [
        (asin, split, 1 - label if asin in holdout_asins else label)
        for asin, split, label in tables["products"]
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("flipped"), tables | {"products": products}
    )


@pytest.mark.parametrize("job", [classifiers.soft_vote])
def test_probabilities_are_independent_of_holdout_labels_and_row_order(
    spark, odd, flipped, job
):
    assert_same_rows(
        job(spark, flipped).drop("label").toArrow(),
        job(spark, odd).drop("label").toArrow(),
    )
