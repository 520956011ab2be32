"""Brute-force reference implementations for validating the library on small tables."""

import hashlib
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from turnout.schema import CLEANED_COLUMNS, FEATURES, SOURCE_COLUMNS


def md5_of_fields(row: dict) -> str:
    text = "|".join(str(row[name]) for name in SOURCE_COLUMNS if row[name] is not None)
    return hashlib.md5(text.encode()).hexdigest()


def parse_time(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.strptime(text or "", "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None
    return timestamp if f"{timestamp.isoformat()}Z" == text else None


def load_usable_history(data_dir: str) -> pd.DataFrame:
    return prepare_usable_rows(pq.read_table(f"{data_dir}/cleaned_history.parquet"))


def prepare_usable_rows(history: pa.Table) -> pd.DataFrame:
    """Drop rows with nulls and add ``bucket``, ``is_test`` and a balanced class ``weight``."""
    rows = (
        history.select(["entry_id", "batch_no", *CLEANED_COLUMNS])
        .drop_null()
        .to_pandas()
    )
    digests = (
        hashlib.md5(str(key).encode()).hexdigest() for key in rows.appointment_id
    )
    rows = rows.assign(bucket=[int(digest[:8], 16) % 100 for digest in digests])
    return rows.assign(is_test=rows.bucket >= 80, weight=compute_class_weights(rows))


def compute_class_weights(rows: pd.DataFrame) -> pd.Series:
    return len(rows) / (2 * rows.groupby("label").label.transform("size"))


def compute_pairwise_concordance(labels, scores) -> np.ndarray:
    """Compare no-shows (rows) with attended appointments (columns): 1 if the no-show scores higher, 0.5 on a tie."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[None, labels == 0]) + 1) / 2


def auc(labels, scores) -> float:
    """Compute ROC AUC from ranks. Equivalent to the mean of ``compute_pairwise_concordance``."""
    positive_ranks = pd.Series(np.asarray(scores)).rank()[np.asarray(labels) == 1]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scores) - len(positive_ranks)
    )


def log_loss(labels, margins, weights=None) -> float:
    return np.average(
        np.logaddexp(0, margins) - np.asarray(labels) * margins, weights=weights
    )


def isotonic_fit(values, labels, query_points) -> np.ndarray:
    """Fit isotonic regression with the max-min formula over interval means and interpolate at ``query_points``."""
    points, point_indices = np.unique(values, return_inverse=True)
    counts, sums = (
        np.append(0, np.bincount(point_indices, weights).cumsum())
        for weights in (None, labels)
    )
    means = (sums[None, 1:] - sums[:-1, None]) / np.maximum(
        counts[None, 1:] - counts[:-1, None], 1
    )
    return np.interp(
        query_points,
        points,
        [means[: i + 1, i:].min(axis=1).max() for i in range(len(points))],
    )


class ReferenceLogisticRegression:
    """L2-regularised logistic regression on unit-variance features, fitted to individual rows by Newton's method.

    If ``l1_share`` is nonzero, the L2 solution warm-starts proximal gradient descent on the elastic net objective.
    """

    def __init__(
        self,
        rows: pd.DataFrame,
        weights=None,
        strength: float = 0.01,
        l1_share: float = 0.0,
    ):
        self.rows, self.strength = rows, strength
        self.weights = np.asarray(
            compute_class_weights(rows) if weights is None else weights, float
        )
        self.deviations = rows[list(FEATURES)].std().to_numpy()
        design = self._design(rows)
        norm_weights = self.weights / self.weights.sum()
        penalty = np.diag([strength] * len(FEATURES) + [0])
        self.terms = np.zeros(len(FEATURES) + 1)
        for _ in range(30):
            probs = 1 / (1 + np.exp(-design @ self.terms))
            gradient = (
                design.T @ (norm_weights * (probs - rows.label.to_numpy()))
                + penalty @ self.terms
            )
            hessian = (design.T * norm_weights * probs * (1 - probs)) @ design + penalty
            self.terms -= np.linalg.solve(hessian, gradient)
        if l1_share:
            means = np.append(norm_weights @ design[:, :-1], 0)
            centred = design - means
            penalties = np.diag(penalty)
            self.terms[-1] += means @ self.terms
            for _ in range(300):
                probs = 1 / (1 + np.exp(-centred @ self.terms))
                updated = self.terms - centred.T @ (
                    norm_weights * (probs - rows.label.to_numpy())
                )
                soft_thresholded = np.sign(updated) * np.maximum(
                    np.abs(updated) - l1_share * penalties, 0
                )
                self.terms = soft_thresholded / (1 + (1 - l1_share) * penalties)
            self.terms[-1] -= means @ self.terms

    def margins(self, rows: pd.DataFrame) -> np.ndarray:
        return self._design(rows) @ self.terms

    def auc(self, rows: pd.DataFrame) -> float:
        return auc(rows.label, self.margins(rows))

    def loss(self, coefficients: np.ndarray) -> float:
        """Return the L2-regularised training loss for ``coefficients``, whose last element is the intercept."""
        data_loss = log_loss(
            self.rows.label, self._design(self.rows) @ coefficients, self.weights
        )
        return data_loss + self.strength / 2 * (coefficients[:-1] ** 2).sum()

    def _design(self, rows: pd.DataFrame) -> np.ndarray:
        scaled = rows[list(FEATURES)].to_numpy(float) / np.where(
            self.deviations > 0, self.deviations, np.inf
        )
        return np.column_stack([scaled, np.ones(len(rows))])
