import numpy as np
import pytest

from acclaim.learning.neighbours import search
from acclaim.learning.neighbours.search import NearestNeighbours
from tests import brute_force
from tests.made_up import to_sorted_pandas, examples, keys, names


@pytest.fixture(scope="module")
def points():
    """Return training points, labels and queries with one-third duplicates, tied distances and one outlier query."""
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.poisson(3, 3300), rng.normal(size=(3300, 3)).round(1)])
    x[::3], x[-1] = x[0], 1e9
    return x[:3000], rng.integers(0, 2, 3000), x[3000:]


def find_neighbours(spark, points, power, approximation_factor=1.0):
    x, y, queries = points
    model = NearestNeighbours(names(x), 9, power).fit(examples(spark, x, y))
    return to_sorted_pandas(
        model.neighbours(
            examples(spark, queries, np.zeros(len(queries))), approximation_factor
        ),
        "asin",
        "rank",
    )


@pytest.mark.parametrize(
    ("power", "box_points", "lane_queries"),
    [(1, 16_384, 65_536), (2, 16_384, 65_536), (1, 40, 25)],
)
def test_neighbours_match_brute_force(
    spark, points, power, box_points, lane_queries, monkeypatch
):
    monkeypatch.setattr(search, "BOX_POINTS", box_points)
    monkeypatch.setattr(search, "LANE_QUERIES", lane_queries)
    monkeypatch.setattr(search, "PART_POINTS", lane_queries // 2)
    x, y, queries = points
    actual, (indices, distances) = find_neighbours(
        spark, points, power
    ), brute_force.nearest_neighbours(x, queries, 9, power)
    assert actual.neighbour_asin.tolist() == keys(len(x))[indices].ravel().tolist()
    assert actual.neighbour_label.tolist() == y[indices].ravel().tolist()
    np.testing.assert_allclose(actual.distance, distances.ravel())


def test_approximate_neighbours_stay_within_distance_bound(spark, points):
    x, _, queries = points
    approx = find_neighbours(spark, points, 1, 0.5).distance
    exact = brute_force.nearest_neighbours(x, queries, 9)[1].ravel()
    assert (
        (approx >= exact).all()
        and (approx <= 2 * exact).all()
        and (approx == exact).mean() > 0.9
    )


@pytest.mark.parametrize("count", [0, 2])
def test_all_examples_vote_when_fewer_than_k(spark, count):
    df = examples(spark, np.array([[0.0], [5], [9]]), np.array([1, 0, 1]))
    scored = to_sorted_pandas(
        NearestNeighbours(("x0",), 9).fit(df.limit(count)).transform(df)
    )
    expected = [[5, 0.5, 0], [5, 0.5, 0], [9, 0.5, 0]] if count else []
    assert (
        scored[["farthest_distance", "probability", "prediction"]].to_numpy().tolist()
        == expected
    )
