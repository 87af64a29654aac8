"""Single-machine reference implementations of the library's algorithms, kept simple to validate the Spark jobs."""

import json
import re
from collections.abc import Iterator

import numpy as np

SEPARATOR_PATTERN = re.compile(
    r"""(--|\.{2,}|[,:](?![0-9])|[;@#$%&?!*()\[\]{}<>"`«»“”‘’„])"""
)


def tokens(text: str | None) -> list[str]:
    result = []
    for chunk in (text or "").lower().split():
        for index, token in enumerate(SEPARATOR_PATTERN.split(chunk)):
            suffixes = []
            for group in (
                (["."], ["'", "'s", "'m", "'d"], ["'ll", "'re", "'ve", "n't"])
                if index % 2 == 0
                else ()
            ):
                if suffix := next(
                    (
                        candidate
                        for candidate in group
                        if token.endswith(candidate) and token != candidate
                    ),
                    None,
                ):
                    token, suffixes = token.removesuffix(suffix), [suffix, *suffixes]
            result += [token, *suffixes] if token else []
    return result


class JsonIntegerLiteral(str):
    """The source text of a JSON integer."""


def _try_parse_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=JsonIntegerLiteral,
            parse_float=str,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None


def parse_file_records(layout: str, body: str) -> dict[int, object] | None:
    """Return a raw file's records keyed by record number, or None if the file cannot be parsed."""
    if layout == "lines":
        return {
            line_no: _try_parse_json(line)
            for line_no, line in enumerate(body.split("\n"))
            if line.strip()
        }
    parsed = _try_parse_json(body)
    if layout == "records" and isinstance(parsed, list):
        return dict(enumerate(parsed))
    if (
        layout == "columns"
        and isinstance(parsed, dict)
        and all(isinstance(cells, dict) for cells in parsed.values())
    ):
        row_keys = {key for cells in parsed.values() for key in cells}
        if all(key.isdigit() for key in row_keys):
            return {
                int(key): {name: cells.get(key) for name, cells in parsed.items()}
                for key in row_keys
            }
    return None


def is_accepted(record, record_type: str) -> bool:
    if not isinstance(record, dict) or record.get("asin") in (None, ""):
        return False
    checks = {
        "awesomeness": lambda value: isinstance(value, JsonIntegerLiteral)
        and value in ("0", "1")
    }
    if record_type == "review":
        checks = {
            "unixReviewTime": lambda value: isinstance(value, JsonIntegerLiteral)
            and -(2**63) <= int(value) < 2**63,
            "verified": lambda value: isinstance(value, bool),
            "image": lambda value: isinstance(value, list),
        }
    return all(
        record.get(name) is None or check(record[name])
        for name, check in checks.items()
    )


def iter_accepted_records(
    files: list[dict], record_type: str
) -> Iterator[tuple[str, int, dict]]:
    for file in files:
        if file["file_path"].rpartition("/")[2].startswith(f"{record_type}_"):
            for record_no, record in (
                parse_file_records(file["layout"], file["body"]) or {}
            ).items():
                if is_accepted(record, record_type):
                    yield file["file_path"], record_no, record


def review_rows(files: list[dict]) -> list[dict]:
    return [
        {
            "file_path": path,
            "record_no": record_no,
            "category": path.split("/")[0],
            "split": path.split("/")[1],
            "asin": record["asin"],
            "reviewer_id": record.get("reviewerID"),
            "unix_review_time": record.get("unixReviewTime")
            and int(record["unixReviewTime"]),
            "vote": record.get("vote"),
            "verified": record.get("verified"),
            "review_text": record.get("reviewText"),
            "summary": record.get("summary"),
            "image": record.get("image"),
        }
        for path, record_no, record in iter_accepted_records(files, "review")
    ]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def area_under_curve(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = np.sort(scores[labels == 0])
    doubled_ranks = sum(
        np.searchsorted(negatives, scores[labels == 1], side)
        for side in ("left", "right")
    )
    return float(doubled_ranks.mean() / (2 * len(negatives)))


def f1(labels: np.ndarray, predictions: np.ndarray) -> float:
    return 2 * (labels * predictions).sum() / max(labels.sum() + predictions.sum(), 1)


def naive_bayes(
    x: np.ndarray, y: np.ndarray, queries: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    weights = np.ones(len(y)) if weights is None else weights

    def compute_moments(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = np.average(x[mask], axis=0, weights=weights[mask])
        return mean, np.average((x[mask] - mean) ** 2, axis=0, weights=weights[mask])

    scores = []
    for label in (0, 1):
        mean, variance = compute_moments(y == label)
        variance += 1e-9 * (compute_moments(y >= 0)[1].max() or 1)
        neg_log_likelihood = (np.log(variance) + (queries - mean) ** 2 / variance).sum(
            1
        ) / 2
        scores.append(np.log(weights[y == label].sum()) - neg_log_likelihood)
    return sigmoid(scores[1] - scores[0])


def tfidf(counts: np.ndarray, train_counts: np.ndarray) -> np.ndarray:
    """Return L2-normalised TF-IDF vectors using the smoothed IDF of the training rows. Unknown terms get 0."""
    doc_freq = (train_counts > 0).sum(axis=0)
    weights = (
        counts * (doc_freq > 0) * (np.log((1 + len(train_counts)) / (1 + doc_freq)) + 1)
    )
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1)


def fit_linear_model(
    x: np.ndarray, y: np.ndarray, penalty: np.ndarray, hinge: bool = False, weights=1.0
) -> np.ndarray:
    """Return the coefficients that minimise total cross-entropy (or squared hinge) loss plus sum(penalty * w^2) / 2."""
    signed_x, w = x * (2 * y - 1)[:, None], np.zeros(x.shape[1])

    def objective(w: np.ndarray) -> float:
        losses = (
            np.maximum(1 - signed_x @ w, 0) ** 2
            if hinge
            else np.logaddexp(0, -signed_x @ w)
        )
        return (weights * losses).sum() + penalty @ w**2 / 2

    for _ in range(60):
        neg_gradient = (
            2 * np.maximum(1 - signed_x @ w, 0) if hinge else sigmoid(-signed_x @ w)
        )
        curvature = (
            2.0 * (neg_gradient > 0) if hinge else neg_gradient * (1 - neg_gradient)
        )
        neg_gradient = weights * neg_gradient
        curvature = weights * curvature
        step = np.linalg.solve(
            signed_x.T * curvature @ signed_x + np.diag(penalty),
            neg_gradient @ signed_x - penalty * w,
        )
        while objective(w + step) > objective(w):
            step /= 2
        w = w + step
        if np.abs(step).max() < 1e-10:
            break
    return w


def kernel_svm_margins(x: np.ndarray, y: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the margins of an exact RBF-kernel SVM with C=1, fitted by sequential minimal optimisation (SMO)."""

    def rbf_kernel(rows: np.ndarray) -> np.ndarray:
        squared_distances = (rows**2).sum(1)[:, None] + (x**2).sum(1) - 2 * rows @ x.T
        return np.exp(-squared_distances / (x.shape[1] * x.var()))

    gram = rbf_kernel(x)
    signs = 2.0 * y - 1
    dual = np.zeros(len(y))
    lower = np.minimum(signs, 0)
    upper = np.maximum(signs, 0)
    gradient = signs.copy()
    while True:
        i = np.where(dual < upper, gradient, -np.inf).argmax()
        j = np.where(dual > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            return rbf_kernel(queries) @ dual + (gradient[i] + gradient[j]) / 2
        unclipped_step = (gradient[i] - gradient[j]) / max(2 - 2 * gram[i, j], 1e-12)
        step = min(upper[i] - dual[i], dual[j] - lower[j], unclipped_step)
        dual[i], dual[j] = dual[i] + step, dual[j] - step
        gradient -= step * (gram[i] - gram[j])


def nearest_neighbours(
    points: np.ndarray, queries: np.ndarray, k: int, power: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's `k` nearest points, breaking ties by lowest index."""
    distances = np.array(
        [(np.abs(points - query) ** power).sum(1) ** (1 / power) for query in queries]
    ).round(9)
    indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def neighbour_vote(
    labels: np.ndarray, distances: np.ndarray, weighting: str
) -> np.ndarray:
    weights = np.ones_like(distances)
    if weighting == "distance":
        weights = np.where(
            (distances == 0).any(1, keepdims=True),
            distances == 0,
            1 / np.maximum(distances, 1e-300),
        )
    return ((weights * labels).sum(1) > (weights * (1 - labels)).sum(1)).astype(int)


def _impurity(size: np.ndarray, positives: np.ndarray, criterion: str) -> np.ndarray:
    proportions = np.array([positives, size - positives]) / size
    if criterion == "gini":
        return size * (1 - (proportions**2).sum(0))
    return -size * (proportions * np.log2(proportions + (proportions == 0))).sum(0)


def tree_probabilities_by_depth(
    x, y, queries, depth: int, criterion: str, gains: np.ndarray | None = None
) -> np.ndarray:
    """Return each query's class 1 probability at depths 0 to `depth` of a tree built by exhaustive split search."""
    probabilities = np.full((len(queries), depth + 1), y.mean())
    best_split = (1e-9, None, None)
    for column in range(x.shape[1]) if depth and 0 < y.mean() < 1 else ():
        order = np.argsort(x[:, column])
        values = x[order, column]
        cum_positives = np.cumsum(y[order])
        if len(split_indices := np.flatnonzero(np.diff(values) > 0)):
            left = _impurity(split_indices + 1, cum_positives[split_indices], criterion)
            right = _impurity(
                len(y) - split_indices - 1,
                y.sum() - cum_positives[split_indices],
                criterion,
            )
            gain = (_impurity(len(y), y.sum(), criterion) - left - right).round(9)
            if gain.max() > best_split[0]:
                best_split = (
                    gain.max(),
                    column,
                    values[split_indices[gain.argmax()] :][:2].mean(),
                )
    gain, column, threshold = best_split
    if column is not None:
        if gains is not None:
            gains[column] += gain
        for compare in (np.less_equal, np.greater):
            train_mask = compare(x[:, column], threshold)
            query_mask = compare(queries[:, column], threshold)
            probabilities[query_mask, 1:] = tree_probabilities_by_depth(
                x[train_mask],
                y[train_mask],
                queries[query_mask],
                depth - 1,
                criterion,
                gains,
            )
    return probabilities
