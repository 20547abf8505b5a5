"""NumPy and pandas reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import hashlib
import math
from typing import NamedTuple

import numpy as np
import pandas as pd

from tests.support import read_pandas


def solve_exact_ranks(edges: pd.DataFrame) -> pd.Series:
    """Compute exact PageRank by solving the linear system ``rank = 0.15 + 0.85 * inflow``."""
    edges = edges.dropna(subset=["src", "dst"])
    codes, pages = pd.factorize(pd.concat([edges.src, edges.dst]))
    src, dst = np.split(codes, 2)
    transition = np.zeros((len(pages), len(pages)))
    np.add.at(transition, (dst, src), 1 / np.bincount(src)[src])
    ranks = np.linalg.solve(
        np.eye(len(pages)) - 0.85 * transition, np.full(len(pages), 0.15)
    )
    return pd.Series(ranks, index=pages)


def filter_finite_vectors(
    df: pd.DataFrame, dim: int, column: str = "features"
) -> pd.DataFrame:
    is_valid = [
        v is not None and len(v) == dim and np.isfinite(v).all() for v in df[column]
    ]
    return df[is_valid]


def to_matrix(vectors: pd.Series, dim: int = 11) -> np.ndarray:
    return np.array(list(vectors), dtype=float).reshape(-1, dim)


class ReferenceGaussian:
    """A multivariate Gaussian computed with the pseudo-inverse and pseudo-determinant."""

    def __init__(self, points: np.ndarray) -> None:
        self.n, dim = points.shape
        self.mean = points.mean(axis=0)
        self.covariance = np.cov(points.T)
        cutoff = dim * 2.0**-52
        self.precision = np.linalg.pinv(self.covariance, cutoff, hermitian=True)
        eigvals = np.linalg.eigvalsh(self.covariance)
        nonzero_eigvals = eigvals[eigvals > cutoff * eigvals.max()]
        self.rank = len(nonzero_eigvals)
        self.constant = dim * math.log(2 * math.pi) + np.log(nonzero_eigvals).sum()

    def contributions(self, points: np.ndarray) -> np.ndarray:
        rows = [d * (self.precision @ d) for d in points - self.mean]
        return np.reshape(rows, points.shape)

    def distance2(self, points: np.ndarray) -> np.ndarray:
        return self.contributions(points).sum(axis=1)

    def log_density(self, points: np.ndarray) -> np.ndarray:
        return -(self.constant + self.distance2(points)) / 2


class ThresholdResult(NamedTuple):
    step: int | None
    epsilon: float
    f1: float
    tp: int | None
    fp: int | None
    fn: int | None


def sweep_thresholds(scores, labels, steps: int = 1000) -> list[ThresholdResult]:
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels, dtype=float)
    results = []
    for step, epsilon in enumerate(np.linspace(scores.min(), scores.max(), steps + 1)):
        flagged = scores < epsilon
        tp = int((labels[flagged] == 1).sum())
        fp = int((labels[flagged] == 0).sum())
        fn = int((labels[~flagged] == 1).sum())
        f1 = 2 * tp / (2 * tp + fp + fn) if tp else 0.0
        results.append(ThresholdResult(step, float(epsilon), f1, tp, fp, fn))
    return results


def find_best_threshold(scores, labels) -> ThresholdResult:
    fallback = ThresholdResult(None, 0.0, 0.0, None, None, None)
    results = sweep_thresholds(scores, labels) if len(scores) else []
    return max([fallback, *results], key=lambda result: result.f1)


def usable_ratings(folder: str, table: str = "ratings") -> pd.DataFrame:
    """Read the valid ratings and add the ``draw`` hash that assigns each row to a data split."""
    df = read_pandas(folder, table).dropna(subset=["user_id", "item_id"])
    return with_split_hash(
        df[np.isfinite(df.rating)].astype({"user_id": "int64", "item_id": "int64"})
    )


def with_split_hash(df: pd.DataFrame) -> pd.DataFrame:
    keys = [
        f"42:{user}:{item}" for user, item in zip(df.user_id, df.item_id, strict=True)
    ]
    return df.assign(
        draw=[int(hashlib.md5(k.encode()).hexdigest()[:8], 16) / 2**32 for k in keys]
    )


def compute_top_k(
    queries: dict, candidates: dict, k: int, excluded=(), decimals=None
) -> list[tuple]:
    """Score every pair and return the top ``k`` rows per query as ``(query, rank, candidate, score)``."""
    excluded, rows = set(excluded), []
    ids = list(candidates)
    vectors = np.array(list(candidates.values()), dtype=float)
    for query, vector in queries.items():
        scores = (vectors * np.array(vector, dtype=float)).sum(axis=1)
        scores = scores if decimals is None else scores.round(decimals)
        ranked = [
            ids[n]
            for n in np.lexsort((ids, -scores))
            if (query, ids[n]) not in excluded
        ]
        score_by_id = dict(zip(ids, scores.tolist(), strict=True))
        rows += [
            (query, rank, candidate, score_by_id[candidate])
            for rank, candidate in enumerate(ranked[:k], 1)
        ]
    return rows


def solve_ridge(
    vectors: np.ndarray, targets: np.ndarray, reg_param: float = 0.1
) -> np.ndarray:
    penalty = reg_param * len(targets) * np.eye(vectors.shape[1])
    return np.linalg.solve(vectors.T @ vectors + penalty, vectors.T @ targets)
