"""Brute-force reference implementations for testing the library's statistics and clustering."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd

NORMAL = NormalDist()


def normal_cdf(z: float) -> float:
    return math.erfc(-z / math.sqrt(2)) / 2


def beta_cdf(x: float, a: float, b: float) -> float:
    """Compute the regularised incomplete beta function by quadrature after substituting x = sin²."""
    nodes, weights = np.polynomial.legendre.leggauss(600)
    upper_limit = math.asin(math.sqrt(x))
    angles = (nodes + 1) * upper_limit / 2
    log_norm = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    log_integrand = (
        log_norm
        + (2 * a - 1) * np.log(np.sin(angles))
        + (2 * b - 1) * np.log(np.cos(angles))
    )
    return float(upper_limit * weights @ np.exp(log_integrand))


def student_t_cdf(t: float, df: float) -> float:
    tail = beta_cdf(df / (df + t * t), df / 2, 0.5) / 2
    return tail if t < 0 else 1 - tail


def pooled_t(a: np.ndarray, b: np.ndarray) -> float:
    variance = (np.var(a) * len(a) + np.var(b) * len(b)) / (len(a) + len(b) - 2)
    return float(
        (np.mean(a) - np.mean(b)) / math.sqrt(variance * (1 / len(a) + 1 / len(b)))
    )


def mann_whitney_less(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
    """Return U from all pairwise comparisons and the one-sided p-value for ``a`` being less than ``b``."""
    a, b = np.asarray(a), np.asarray(b)
    u = float((a[:, None] > b).sum() + (a[:, None] == b).sum() / 2)
    ranks = pd.Series(np.concatenate([a, b])).rank()
    sigma = math.sqrt(len(a) * len(b) / len(ranks) * ranks.var())
    return u, normal_cdf((u - len(a) * len(b) / 2 + 0.5) / sigma)


def anova(values: pd.Series, groups: pd.Series) -> tuple[float, float]:
    means = values.groupby(groups).transform("mean")
    dof_between = groups.nunique() - 1
    dof_within = len(values) - groups.nunique()
    f = float(
        ((means - values.mean()) ** 2).sum()
        / dof_between
        / (((values - means) ** 2).sum() / dof_within)
    )
    return f, beta_cdf(
        dof_within / (dof_within + dof_between * f), dof_within / 2, dof_between / 2
    )


def shapiro(values: np.ndarray) -> tuple[float | None, float | None]:
    """Return the Shapiro-Wilk W statistic and p-value, using the explicit vector of Royston's weights."""
    x, n = np.sort(values), len(values)
    if n < 3 or x[0] == x[-1]:
        return None, None
    m = np.array([NORMAL.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    a, u = m / np.linalg.norm(m), n**-0.5
    if n > 3:
        n_tail = 2 if n > 5 else 1
        corrections = [
            np.polyval([-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0], u),
            np.polyval([-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], u),
        ]
        a[:n_tail] -= corrections[:n_tail]
        a[-n_tail:] = -a[:n_tail][::-1]
        a[n_tail:-n_tail] *= math.sqrt(
            1 - 2 * a[:n_tail] @ a[:n_tail]
        ) / np.linalg.norm(a[n_tail:-n_tail])
    w = min(float(np.corrcoef(a, x)[0, 1] ** 2), 1.0)
    if n == 3:
        return w, max(
            6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))), 0.0
        )
    if n <= 11:
        y = -math.log(0.459 * n - 2.273 - math.log(1 - w))
        mean = np.polyval([-0.0006714, 0.025054, -0.39978, 0.544], n)
        std = math.exp(np.polyval([-0.0020322, 0.062767, -0.77857, 1.3822], n))
    else:
        y = math.log(1 - w)
        mean = np.polyval([0.0038915, -0.083751, -0.31082, -1.5861], math.log(n))
        std = math.exp(np.polyval([0.0030302, -0.082676, -0.4803], math.log(n)))
    return w, normal_cdf((mean - y) / std)


def standardise(values: pd.DataFrame | np.ndarray) -> np.ndarray:
    values = np.asarray(values, dtype=float)
    return (values - values.mean(axis=0)) / np.where(
        values.std(axis=0) > 0, values.std(axis=0), 1
    )


def min_max_scale(values: pd.DataFrame) -> np.ndarray:
    values = values.to_numpy(dtype=float)
    return (values - values.min(axis=0)) / np.ptp(values, axis=0)


def with_intercept(features: pd.DataFrame | np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), np.asarray(features, dtype=float)])


def r_squared(actual: pd.Series, predicted: pd.Series) -> float:
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


def f1(actual: pd.Series, predicted: pd.Series) -> float:
    return 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum())


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.linalg.norm(
        np.asarray(points, dtype=float)[:, None] - np.asarray(others, dtype=float),
        axis=2,
    )


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    pdf = pd.DataFrame(points)
    return float(
        ((pdf - pdf.groupby(np.asarray(labels)).transform("mean")) ** 2).sum().sum()
    )


def kmeans_labels(points: np.ndarray, k: int) -> np.ndarray:
    """Return the cluster labels from the best of ten k-means++ runs."""
    rng, runs = np.random.default_rng(1), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            cost = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=cost / cost.sum())]]
            )
        for _ in range(40):
            labels = pairwise_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        runs.append(labels)
    return min(runs, key=lambda labels: within_cluster_sum_of_squares(points, labels))


def silhouette_samples(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    distances = pairwise_distances(points, points)
    scores = []
    for row, label in zip(distances, labels, strict=True):
        n_peers = (labels == label).sum() - 1
        intra = row[labels == label].sum() / max(n_peers, 1)
        inter = min(
            row[labels == other].mean() for other in np.unique(labels) if other != label
        )
        scores.append(
            (inter - intra) / max(intra, inter)
            if n_peers and max(intra, inter)
            else 0.0
        )
    return np.array(scores)


def agglomerate(points: np.ndarray, n_clusters: int, linkage: str) -> list[list[int]]:
    """Return the row indices of each cluster, recomputing all linkage distances from scratch at every merge."""
    distances = pairwise_distances(points, points)
    clusters = [[row] for row in range(len(points))]

    def linkage_distance(a: list[int], b: list[int]) -> float:
        if linkage == "ward":
            return (
                len(a)
                * len(b)
                / len(a + b)
                * ((points[a].mean(axis=0) - points[b].mean(axis=0)) ** 2).sum()
            )
        return {"single": np.min, "complete": np.max}[linkage](distances[np.ix_(a, b)])

    while len(clusters) > n_clusters:
        a, b = min(
            ((a, b) for a in clusters for b in clusters if a < b),
            key=lambda pair: linkage_distance(*pair),
        )
        clusters = [cluster for cluster in clusters if cluster not in (a, b)] + [
            sorted(a + b)
        ]
    return sorted(clusters)


def single_linkage(keys: list, points: np.ndarray) -> list[tuple]:
    """Build the single-linkage merge table by scanning all pairs in distance order, breaking ties by key."""
    order = sorted(range(len(keys)), key=keys.__getitem__)
    first, second = np.triu_indices(len(keys), 1)
    distances = pairwise_distances(points[order], points[order])[first, second]
    clusters, merges = np.arange(len(keys)), []
    for pair in np.argsort(distances, kind="stable"):
        left, right = sorted((clusters[first[pair]], clusters[second[pair]]))
        if left != right:
            clusters[clusters == right] = left
            size = int((clusters == left).sum())
            merges.append(
                (
                    len(merges) + 1,
                    keys[order[left]],
                    keys[order[right]],
                    float(distances[pair]),
                    size,
                )
            )
    return merges


def ward_costs(points: np.ndarray) -> np.ndarray:
    """Return each Ward merge's increase in the sum of squares, ascending, using a nearest-neighbour chain."""
    centroids = np.array(points, dtype=float)
    sizes = np.ones(len(points))
    chain = [0]
    costs = []
    while len(costs) < len(points) - 1:
        last = chain[-1]
        cost = ((centroids - centroids[last]) ** 2).sum(axis=1) / (
            1 / sizes + 1 / sizes[last]
        )
        cost[last] = np.inf
        if len(chain) == 1 or cost.min() < cost[chain[-2]]:
            chain.append(cost.argmin())
            continue
        pair = chain[-2:]
        costs.append(cost.min())
        centroids[pair[0]], sizes[pair[0]] = (
            np.average(centroids[pair], axis=0, weights=sizes[pair]),
            sizes[pair].sum(),
        )
        centroids[last], chain = np.inf, chain[:-2] or pair[:1]
    return np.sort(costs)


def normalised_cuts(points: np.ndarray, *labellings: np.ndarray) -> list[float]:
    """Return each labelling's normalised cut on the full ``exp(-distance²)`` graph, computed in row batches."""
    indicators = [
        np.equal.outer(labels, np.unique(labels)).astype(float)
        for labels in map(np.asarray, labellings)
    ]
    weights, squared_norms = [0] * len(indicators), (points**2).sum(axis=1)
    for batch in np.array_split(np.arange(len(points)), len(points) // 20 + 1):
        affinity = np.exp(
            2 * points[batch] @ points.T - squared_norms[batch, None] - squared_norms
        )
        affinity[np.arange(len(batch)), batch] = 0
        weights = [
            total + mask[batch].T @ (affinity @ mask)
            for total, mask in zip(weights, indicators, strict=True)
        ]
    return [float((1 - np.diag(total) / total.sum(axis=1)).sum()) for total in weights]


def dbscan(keys: list, points: np.ndarray, eps: float, min_samples: int) -> list[tuple]:
    """Return ``(key, is_core, label)`` for each point, using the full adjacency matrix."""
    adjacency = pairwise_distances(points, points) <= eps
    core, labels = adjacency.sum(axis=1) >= min_samples, {}
    for seed in sorted(np.flatnonzero(core), key=keys.__getitem__):
        if seed not in labels:
            reached = np.arange(len(keys)) == seed
            while (
                expanded := adjacency[reached].any(axis=0) & core
            ).sum() > reached.sum():
                reached = expanded
            labels |= dict.fromkeys(np.flatnonzero(reached), keys[seed])
    return [
        (
            key,
            bool(core[row]),
            min(
                (labels[other] for other in np.flatnonzero(adjacency[row] & core)),
                default=None,
            ),
        )
        for row, key in enumerate(keys)
    ]
