"""Tree and forest hyperparameters, and deterministic random sampling.

Every random value is a hash of the seed and the relevant row, node or column. A tree is therefore independent of
partitioning, task retries, the other trees in the forest and any deeper levels trained later.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from acclaim.learning.storable import Storable
from acclaim.operators.splitting import SEED

MAX_DEPTH = 30

# Poisson(1) CDF. The Poisson bootstrap samples with replacement without needing the row count.
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))


@dataclass(frozen=True)
class TreeConfig(Storable):
    """A tree's maximum depth and split criterion, with an optional bootstrap sample index and allowed columns."""

    max_depth: int
    criterion: str = "gini"
    sample: int | None = None
    columns: tuple[int, ...] | None = None

    def __post_init__(self):
        if (
            self.criterion not in ("gini", "entropy")
            or not 1 <= self.max_depth <= MAX_DEPTH
        ):
            raise ValueError(
                f"Trees grow by 'gini' or 'entropy' to a depth of 1 to {MAX_DEPTH}, not as {self}"
            )


@dataclass(frozen=True)
class ForestConfig(Storable):
    """The configuration of every tree. With `subsets`, each node considers about sqrt(n) of the n features."""

    trees: tuple[TreeConfig, ...]
    subsets: bool = False
    seed: int = SEED

    @cached_property
    def max_depths(self) -> np.ndarray:
        """The maximum depth of each tree."""
        return np.array([config.max_depth for config in self.trees])

    @cached_property
    def by_entropy(self) -> np.ndarray:
        """Whether each tree splits by entropy rather than Gini impurity."""
        return np.array([config.criterion == "entropy" for config in self.trees])

    def weights(self, tree: int, row_hashes: np.ndarray) -> np.ndarray:
        """Return each row's bootstrap weight: the number of times it is sampled for the tree."""
        sample = self.trees[tree].sample
        if sample is None:
            return np.ones(len(row_hashes), np.uint8)
        return np.searchsorted(
            _POISSON_CDF, self.draw(sample, row_hashes) / 2**32
        ).astype(np.uint8)

    def draw(self, *keys) -> np.ndarray:
        """Hash integer keys to uniform 32-bit values. The keys are broadcast against each other."""
        state = np.array([self.seed], np.uint64)
        for key in keys:
            state = _splitmix64(state + np.asarray(key).astype(np.uint64))
        return state.astype(np.uint32)


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator (Steele, Lea and Flood, 2014)."""
    state = state + 0x9E3779B97F4A7C15
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return state ^ (state >> 31)
