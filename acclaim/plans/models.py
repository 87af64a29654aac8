"""Classifier definitions shared by the jobs, with their selected features and tuned hyperparameters."""

from collections.abc import Sequence

from acclaim.learning.boosting import AdaBoost
from acclaim.learning.kernel_svm import KernelSvm
from acclaim.learning.logistic import LogisticRegression
from acclaim.learning.naive_bayes import GaussianNaiveBayes
from acclaim.learning.neighbours.search import NearestNeighbours
from acclaim.learning.nets.layers import Architecture
from acclaim.learning.nets.training import NeuralNet
from acclaim.learning.sparse_linear import SparseLinear
from acclaim.learning.trees.forest import Forest
from acclaim.learning.trees.rules import MAX_DEPTH
from acclaim.learning.trees.shallow import entropy_tree, random_forest
from acclaim.learning.voting import SoftVote
from acclaim.operators.features import NUMERIC_FEATURES

# The core set covers activity and sentiment; the wide set adds image, timing and review length features.
CORE_FEATURES = NUMERIC_FEATURES[:14]
WIDE_FEATURES = NUMERIC_FEATURES[:20]

# Features selected by feature elimination for each classifier type.
NAIVE_BAYES_FEATURES = (
    "mean_votes",
    "verified_share",
    "review_majority",
    "review_pos",
    "review_neg",
    "summary_neg",
    "image_share",
    "review_pos_neg_ratio",
    "first_review_scaled",
    "max_votes",
    "review_span_scaled",
)
TREE_FEATURES = (
    "verified_share",
    "review_neg",
    "summary_neg",
    "review_count",
    "review_span_scaled",
)
SMALL_TREE_FEATURES = (
    "verified_share",
    "first_review_time",
    "review_neg",
    "summary_neg",
)
FOREST_FEATURES = (
    "verified_share",
    "review_pos",
    "review_neg",
    "summary_neg",
    "review_pos_neg_ratio",
    "summary_pos_neg_ratio",
    "summary_review_ratio",
)
SOFTMAX_FEATURES = tuple(
    name
    for name in WIDE_FEATURES
    if name not in ("summary_majority", "review_compound")
)
SHALLOW_NET_FEATURES = ("review_majority", "verified_share")

NAIVE_BAYES = GaussianNaiveBayes(NAIVE_BAYES_FEATURES)
LOGISTIC = LogisticRegression(NUMERIC_FEATURES)
SOFTMAX = LogisticRegression.softmax(SOFTMAX_FEATURES)
KERNEL_SVM = KernelSvm(FOREST_FEATURES)
KNN = NearestNeighbours(CORE_FEATURES, count=9)
DEEP_NET = NeuralNet(
    Architecture(NUMERIC_FEATURES, (1024, 512, 256, 128)), l2=0.001, step=0.0005
)
SHALLOW_NET = NeuralNet(
    Architecture(SHALLOW_NET_FEATURES, (16,), "sigmoid", hard_output=True),
    l2=0.0,
    schedule="fixed",
    step=0.02,
    batch=32,
    passes=10,
)

TEXT_LOGISTIC = SparseLinear.logistic()
TEXT_SVM = SparseLinear.svm()
TEXT_TREE = Forest.single_tree(3, "entropy")
TEXT_FOREST = Forest.random(trees=48, max_depth=2)
MIXED_FOREST = Forest.random(trees=100, max_depth=MAX_DEPTH)
TEXT_ENSEMBLE = SoftVote(
    {"forest": TEXT_FOREST, "tree": TEXT_TREE, "logistic": TEXT_LOGISTIC}
)

TREE = entropy_tree(TREE_FEATURES, 5)
FOREST = random_forest(FOREST_FEATURES, trees=28, max_depth=1)
BOOSTING = AdaBoost(
    {
        "naive_bayes": GaussianNaiveBayes(WIDE_FEATURES),
        "tree": entropy_tree(WIDE_FEATURES, 3),
        "forest": random_forest(WIDE_FEATURES, trees=28, max_depth=1),
        "logistic": LogisticRegression(WIDE_FEATURES),
    }
)


def build_numeric_ensemble(features: Sequence[str]) -> SoftVote:
    """Build a soft-voting ensemble of a stump forest, an entropy tree and softmax regression on the same features."""
    return SoftVote(
        {
            "forest": random_forest(features, trees=28, max_depth=1),
            "tree": entropy_tree(features, 5),
            "softmax": LogisticRegression.softmax(features),
        }
    )
