"""Loss functions and hyperparameters for matrix factorisation models.

With one side's vectors held fixed, each objective reduces to one small least-squares problem per user
or item. An objective defines how a pair contributes to that problem and how the solution maps to a
vector. The training loop is in :mod:`shelfrank.models.training`.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, array_repeat, concat, get, lit

from shelfrank.columns import BIAS, FEATURES, USER
from shelfrank.operators.matrix import CONFIDENCE_ALPHA
from shelfrank.operators.preferences import RATING_SCALE


@dataclass(frozen=True, kw_only=True)
class Objective(ABC):
    """Base class for ALS objectives.

    Equations are always solved in double precision; ``double_precision`` also stores vectors as doubles.

    In the methods, ``side`` is the id column being solved and ``fixed_vectors`` holds the opposite
    side's vectors in their storage precision.
    """

    factors: int
    iterations: int
    regularisation: float
    seed: int = 0
    double_precision: bool = False

    covers_unobserved: ClassVar[bool] = False
    """Whether every unobserved pair is treated as a 0 with confidence 1."""
    ends_with_users: ClassVar[bool] = False
    """Whether users must be solved once more after the last iteration."""

    def __post_init__(self):
        min_factors = 1 if self.covers_unobserved else 0
        if (
            self.factors < min_factors
            or self.iterations < 1
            or self.regularisation <= 0
        ):
            raise ValueError(f"cannot train {self}")

    @property
    def vector_type(self) -> str:
        return "array<double>" if self.double_precision else "array<float>"

    def parameters(self) -> dict:
        return {"objective": type(self).__name__, **asdict(self)}

    def first_vector(self, features: Column) -> Column:
        """Build an item's initial vector from its initial features."""
        return features

    def regressors(self, fixed_vectors: np.ndarray) -> np.ndarray:
        """Return the design matrix row for each fixed vector."""
        return fixed_vectors

    def offsets(self, fixed_vectors: np.ndarray, global_mean: float) -> np.ndarray:
        """Return the constant term of the prediction for each fixed vector."""
        return np.zeros(len(fixed_vectors))

    @abstractmethod
    def pair_terms(
        self, row_counts: np.ndarray, weight_sums: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each pair's curvature, target and observation count from its row count and weight sum.

        A pair with regressors ``v`` adds ``curvature * v v'`` to the left-hand side of its normal
        equations and ``target * v`` to the right-hand side.
        """

    def penalty(self, observations: np.ndarray) -> np.ndarray:
        """Return the L2 penalty weight on each solution's squared distance from its prior."""
        return self.regularisation * observations

    def summands(self, side: str, fixed_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield auxiliary columns, one value per fixed vector, to be summed for :meth:`prior` and :meth:`vectors`."""
        return iter(())

    def prior(self, side: str, sums: np.ndarray) -> np.ndarray | None:
        """Return the prior means that solutions are regularised towards, or None for a zero prior."""
        return None

    def vectors(
        self,
        side: str,
        solutions: np.ndarray,
        observations: np.ndarray,
        sums: np.ndarray,
    ) -> np.ndarray:
        """Convert solutions to the vectors used to solve the opposite side."""
        return solutions

    def model_columns(self, side: str, vector: Column) -> list[Column]:
        """Return the output columns of the trained model's table."""
        return [self._part(vector, 0).alias(FEATURES)]

    def _part(self, vector: Column, start: int) -> Column:
        return F.slice(vector, start + 1, self.factors)


@dataclass(frozen=True, kw_only=True)
class ImplicitFeedback(Objective):
    """Implicit feedback objective (Hu, Koren and Volinsky, 2008).

    Observed pairs are 1s with confidence ``1 + alpha * weight``, and a vector's regularisation scales
    with its pair count. This matches the loss of Spark's implicit ALS.
    """

    factors: int = 150
    iterations: int = 5
    regularisation: float = 0.1
    alpha: float = 1.0

    covers_unobserved: ClassVar[bool] = True

    def confidence(self, weights: np.ndarray) -> np.ndarray:
        return 1 + self.alpha * weights

    def pair_terms(self, row_counts, weight_sums, offsets):
        confidence = self.confidence(weight_sums)
        return confidence - 1, confidence, np.ones(len(weight_sums))


@dataclass(frozen=True, kw_only=True)
class ScaledConfidence(ImplicitFeedback):
    """Implicit feedback objective with confidence ``alpha * weight``, which may be below 1.

    A vector's regularisation is independent of its pair count.
    """

    factors: int = 20
    iterations: int = 20
    alpha: float = CONFIDENCE_ALPHA

    def confidence(self, weights):
        return self.alpha * weights

    def penalty(self, observations):
        return np.full(len(observations), float(self.regularisation))


@dataclass(frozen=True, kw_only=True)
class BiasedRatings(Objective):
    """Squared error of ``mean + user bias + item bias + dot product`` on the observed ratings.

    See Koren, Bell and Volinsky (2009). Biases and features are fitted jointly and regularised once
    per rating. With zero factors, only the biases are fitted. The vector layout is ``[bias, features]``.
    """

    factors: int = 100
    iterations: int = 20
    regularisation: float = 0.02
    scale: tuple[float, float] = RATING_SCALE

    def first_vector(self, features):
        return array_prepend(features, 0.0)

    def regressors(self, fixed_vectors):
        return np.column_stack(
            [
                np.ones(len(fixed_vectors), fixed_vectors.dtype),
                fixed_vectors[:, 1 : 1 + self.factors],
            ]
        )

    def offsets(self, fixed_vectors, global_mean):
        return global_mean + fixed_vectors[:, 0].astype(np.float64)

    def pair_terms(self, row_counts, weight_sums, offsets):
        return row_counts, weight_sums - row_counts * offsets, row_counts

    def model_columns(self, side, vector):
        return [
            get(vector, 0).cast("double").alias(BIAS),
            self._part(vector, 1).alias(FEATURES),
        ]


@dataclass(frozen=True, kw_only=True)
class SvdPlusPlus(BiasedRatings):
    """SVD++: a rating model that also learns from which items a user rated (Koren, 2008).

    Each item has a second vector, ``implied``. A user's ``features`` are their ``own_features`` plus
    the implied vectors of their ``d`` distinct items, summed and divided by ``sqrt(d)``. Each rating
    regularises every parameter it involves, so the gradient for an implied vector is zero at the mean
    of ``own_features / sqrt(d)`` over its item's users, weighted by their rating counts. Updating it
    to that mean never increases the loss.

    The vector layout is ``[bias, features, implied]`` for items and
    ``[bias, features, own_features, sqrt(d), rating count]`` for users.
    """

    factors: int = 20

    ends_with_users: ClassVar[bool] = True

    def first_vector(self, features):
        return concat(
            super().first_vector(features), array_repeat(lit(0.0), self.factors)
        )

    def summands(self, side, fixed_vectors):
        aux_features = fixed_vectors[:, 1 + self.factors : 1 + 2 * self.factors]
        if side == USER:
            sqrt_degrees = rating_counts = np.ones(len(fixed_vectors))
        else:
            sqrt_degrees, rating_counts = (
                fixed_vectors[:, index].astype(np.float64) for index in (-2, -1)
            )
        for column in aux_features.T:
            yield column * rating_counts / sqrt_degrees
        yield rating_counts

    def prior(self, side, sums):
        if side != USER:
            return None
        return np.column_stack(
            [np.zeros(len(sums)), sums[:, :-1] / np.sqrt(sums[:, [-1]])]
        )

    def vectors(self, side, solutions, observations, sums):
        if side != USER:
            return np.column_stack([solutions, sums[:, :-1] / sums[:, [-1]]])
        own_features = (solutions - self.prior(side, sums))[:, 1:]
        return np.column_stack(
            [solutions, own_features, np.sqrt(sums[:, -1]), observations]
        )

    def model_columns(self, side, vector):
        aux_features = self._part(vector, 1 + self.factors)
        column_name = "own_features" if side == USER else "implied"
        return [*super().model_columns(side, vector), aux_features.alias(column_name)]
