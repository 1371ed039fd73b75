"""Dense, brute-force reference implementations of the library's blocked and tiled algorithms."""

import numpy as np
import pandas as pd


class Matrix:
    """A dense user-item matrix built from the first three columns of ``pairs``, with both axes sorted by ID."""

    def __init__(self, pairs: pd.DataFrame, items=None):
        user_ids, item_ids, weights = (pairs[name] for name in pairs.columns[:3])
        self.users = pd.Index(sorted(set(user_ids)))
        self.items = pd.Index(sorted(set(item_ids if items is None else items)))
        self.values = np.zeros((len(self.users), len(self.items)))
        np.add.at(
            self.values, self._places(user_ids, item_ids), weights.to_numpy(float)
        )

    def mask(self, users, items) -> np.ndarray:
        pair_mask = np.zeros(self.values.shape, bool)
        pair_mask[self._places(users, items)] = True
        return pair_mask

    def _places(self, users, items) -> tuple[np.ndarray, np.ndarray]:
        indices = self.users.get_indexer(users), self.items.get_indexer(items)
        assert np.min(indices, initial=0) >= 0, "an id is not in the matrix"
        return indices


def implicit_loss(
    users, items, observed, confidence, user_penalty, item_penalty
) -> float:
    weighted_squared_error = (confidence * (observed - users @ items.T) ** 2).sum()
    return (
        weighted_squared_error
        + user_penalty @ (users**2).sum(axis=1)
        + item_penalty @ (items**2).sum(axis=1)
    )


def refit_implicit(fixed_factors, observed, confidence, penalty) -> np.ndarray:
    """Solve the implicit ALS update exactly for each matrix row, given ``fixed_factors``."""
    identity = np.eye(fixed_factors.shape[1])
    return np.array(
        [
            np.linalg.solve(
                (fixed_factors.T * c) @ fixed_factors + ridge * identity,
                fixed_factors.T @ (c * p),
            )
            for p, c, ridge in zip(observed, confidence, penalty)
        ]
    )


def recommend_top_n(users: dict, items: dict, n: int, seen=frozenset()) -> list[tuple]:
    """Score all unseen items and return the top ``n`` per user as ``(user, rank, item, score)`` rows."""
    rows = []
    for user, user_vector in users.items():
        unseen = [item for item in items if (user, item) not in seen]
        ranking = sorted(
            (-float(np.dot(user_vector, items[item])), item) for item in unseen
        )
        rows += [
            (user, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(ranking[:n], 1)
        ]
    return rows


def auc(positives, negatives) -> float | None:
    """Return the fraction of positive-negative pairs where the positive scores higher. Ties count as half."""
    if len(positives) == 0 or len(negatives) == 0:
        return None
    return float(np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
