"""Batched solvers for the small ridge regressions of one user or item block, run within a task.

Each problem is ``(G + V' diag(curvature) V + penalty I) x = V' target + penalty prior``. ``V`` has
one row per pair, and ``G`` is an optional Gram matrix shared by all problems.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Growth factor between size classes. Problems in the same class are padded to a common size.
_SIZE_CLASS_RATIO = 1.2
_VALUES_PER_BATCH = 100_000
_MAX_CONDITION = 1000


class LeastSquaresProblems(NamedTuple):
    """Problems in CSR layout: problem ``i`` has the non-empty range of pairs ``starts[i]:starts[i + 1]``."""

    starts: np.ndarray
    partner_of_pair: np.ndarray
    regressors: np.ndarray
    curvature: np.ndarray
    target: np.ndarray

    def batches(
        self, problem_idx: np.ndarray, room: int = 1
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Batch the selected problems by size, yielding their indices and the pair offsets up to the padded size.

        Each problem counts as at least ``room`` pairs towards the batch size limit.
        """
        sizes = np.diff(self.starts)[problem_idx]
        size_classes = np.ceil(np.log(sizes) / np.log(_SIZE_CLASS_RATIO))
        for size_class in np.unique(size_classes):
            in_class = size_classes == size_class
            indices = problem_idx[in_class]
            pair_offsets = np.arange(sizes[in_class].max())
            batch_size = max(
                1,
                _VALUES_PER_BATCH
                // (max(len(pair_offsets), room) * self.regressors.shape[1]),
            )
            for start in range(0, len(indices), batch_size):
                yield indices[start : start + batch_size], pair_offsets

    def stacked(
        self, batch: np.ndarray, pair_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Gather a batch's ``V``, curvature and target at ``pair_offsets``, in double precision."""
        starts = self.starts[batch, None]
        is_valid = pair_offsets < self.starts[batch + 1, None] - starts
        pair_idx = starts + pair_offsets * is_valid
        return (
            self.regressors.take(self.partner_of_pair[pair_idx], axis=0).astype(
                np.float64, copy=False
            ),
            np.multiply(self.curvature[pair_idx], is_valid, dtype=np.float64)[
                ..., None
            ],
            (self.target[pair_idx] * is_valid)[..., None],
        )

    def sides(self, problem_idx: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each batch with its left- and right-hand side data terms. Large problems are summed in chunks."""
        num_unknowns = self.regressors.shape[1]
        for batch, pair_offsets in self.batches(problem_idx, room=num_unknowns):
            lhs = rhs = 0
            for chunk in _batch_slices(len(pair_offsets), num_unknowns):
                v, curvature, target = self.stacked(batch, pair_offsets[chunk])
                rhs += v.mT @ target
                if curvature.min() < 0:
                    lhs += v.mT @ (curvature * v)
                else:
                    # Multiplying a matrix by its own transpose takes half the work of a general product.
                    v *= np.sqrt(curvature)
                    lhs += v.mT @ v
            yield batch, lhs, rhs


def solve(
    problems: LeastSquaresProblems,
    penalty: np.ndarray,
    gram: np.ndarray | None,
    prior: np.ndarray | None,
) -> np.ndarray:
    """Solve each problem exactly and return one solution per row."""
    num_unknowns = problems.regressors.shape[1]
    is_small = np.diff(problems.starts) < num_unknowns
    solutions = np.empty((len(penalty), num_unknowns))
    if is_small.any():
        for batch, batch_solutions in _solve_per_pair(
            problems, is_small, penalty, gram, prior
        ):
            solutions[batch] = batch_solutions
    for batch, lhs, rhs in problems.sides(np.flatnonzero(~is_small)):
        solutions[batch] = _solve_normal_equations(
            lhs, rhs[..., 0], batch, penalty, gram, prior
        )
    return solutions


def gram_matrix(vectors: np.ndarray) -> np.ndarray:
    """Compute ``V' V`` in double precision, in chunks to avoid copying all of ``V``."""
    chunks = (
        vectors[row_slice].astype(np.float64)
        for row_slice in _batch_slices(*vectors.shape)
    )
    return sum(chunk.T @ chunk for chunk in chunks)


def normal_equations(problems: LeastSquaresProblems) -> np.ndarray:
    """Pack each problem's data terms into a row that can be summed across blocks.

    A row holds the right-hand side, followed by the upper triangle of the left-hand side.
    """
    num_unknowns = problems.regressors.shape[1]
    triu_idx = np.flatnonzero(np.tri(num_unknowns, dtype=bool).T)
    equations = np.empty((len(problems.starts) - 1, num_unknowns + len(triu_idx)))
    for batch, lhs, rhs in problems.sides(np.arange(len(equations))):
        equations[batch, :num_unknowns] = rhs[..., 0]
        equations[batch, num_unknowns:] = lhs.reshape(len(batch), -1).take(
            triu_idx, axis=1
        )
    return equations


def is_well_conditioned(
    problems: LeastSquaresProblems, penalty: np.ndarray, gram: np.ndarray | None
) -> np.ndarray:
    """Check whether each solution is stable when its :func:`normal_equations` are rounded to single precision.

    The error is bounded by the trace of the data term divided by the smallest eigenvalue of the full left-hand side.
    """
    starts = problems.starts[:-1]
    squared_norms = np.einsum(
        "ij,ij->i", problems.regressors, problems.regressors, dtype=np.float64
    )
    trace = np.add.reduceat(
        np.abs(problems.curvature) * squared_norms[problems.partner_of_pair], starts
    )
    min_eigenvalue = penalty
    if gram is not None:
        # Negative curvature cancels part of the Gram matrix.
        gram_weight = 1 + np.minimum.reduceat(problems.curvature, starts).clip(-1, 0)
        min_eigenvalue = penalty + gram_weight * np.linalg.eigvalsh(gram)[0]
    return trace <= _MAX_CONDITION * min_eigenvalue


def solve_normal_equations(
    equations: np.ndarray,
    penalty: np.ndarray,
    gram: np.ndarray | None,
    prior: np.ndarray | None,
) -> np.ndarray:
    """Like :func:`solve`, but takes summed :func:`normal_equations` as input."""
    # With k unknowns, a row holds k + k (k + 1) / 2 values.
    num_unknowns = round((np.sqrt(9 + 8 * equations.shape[1]) - 3) / 2)
    rows, columns = np.triu_indices(num_unknowns)
    packed_idx = np.empty((num_unknowns, num_unknowns), np.intp)
    packed_idx[rows, columns] = packed_idx[columns, rows] = num_unknowns + np.arange(
        len(rows)
    )
    solutions = np.empty((len(equations), num_unknowns))
    for batch in _batch_slices(len(equations), num_unknowns**2):
        lhs = equations[batch].take(packed_idx, axis=1)
        rhs = equations[batch, :num_unknowns]
        solutions[batch] = _solve_normal_equations(
            lhs, rhs, batch, penalty, gram, prior
        )
    return solutions


def _solve_per_pair(
    problems: LeastSquaresProblems,
    is_selected: np.ndarray,
    penalty: np.ndarray,
    gram: np.ndarray | None,
    prior: np.ndarray | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Solve the selected problems with the Woodbury identity, yielding each batch and its solutions.

    In the Gram matrix's eigenbasis, everything except the data term is diagonal. A problem with fewer
    pairs than unknowns can then be solved with one equation per pair, which is about 20x cheaper for
    a typical interaction history and 150 factors.
    """
    is_used = np.zeros(len(problems.regressors), bool)
    is_used[
        problems.partner_of_pair[np.repeat(is_selected, np.diff(problems.starts))]
    ] = True
    regressors = problems.regressors[is_used].astype(np.float64, copy=False)
    eigenvalues, basis = (
        (np.zeros(regressors.shape[1]), None) if gram is None else np.linalg.eigh(gram)
    )
    if basis is not None:
        for chunk in _batch_slices(*regressors.shape):
            regressors[chunk] = regressors[chunk] @ basis
        prior = None if prior is None else prior @ basis
    compact_idx = np.cumsum(is_used, dtype=np.int32) - 1
    problems = problems._replace(
        regressors=regressors, partner_of_pair=compact_idx[problems.partner_of_pair]
    )

    for batch, pair_offsets in problems.batches(np.flatnonzero(is_selected)):
        v, curvature, target = problems.stacked(batch, pair_offsets)
        diagonal = eigenvalues + penalty[batch, None]
        baseline = 0
        if prior is not None:
            # Start from the solution without any pairs, then solve for the correction from the data term.
            baseline = penalty[batch, None] * prior[batch] / diagonal
            target = target - curvature * (v @ baseline[..., None])
        scaled = (v * (1 / diagonal)[:, None, :]).mT
        solutions = (
            baseline
            + (scaled @ _solve_shifted(curvature * (v @ scaled), 1, target))[..., 0]
        )
        yield batch, solutions if basis is None else solutions @ basis.T


def _solve_normal_equations(
    lhs: np.ndarray,
    rhs: np.ndarray,
    batch: np.ndarray | slice,
    penalty: np.ndarray,
    gram: np.ndarray | None,
    prior: np.ndarray | None,
) -> np.ndarray:
    if prior is not None:
        rhs = rhs + penalty[batch, None] * prior[batch]
    if gram is not None:
        lhs += gram
    return _solve_shifted(lhs, penalty[batch, None], rhs[..., None])[..., 0]


def _batch_slices(rows: int, width: int) -> Iterator[slice]:
    batch_size = max(1, _VALUES_PER_BATCH // width)
    return (slice(start, start + batch_size) for start in range(0, rows, batch_size))


def _solve_shifted(
    lhs: np.ndarray, shift: np.ndarray | int, rhs: np.ndarray
) -> np.ndarray:
    diag_idx = np.arange(lhs.shape[-1])
    lhs[:, diag_idx, diag_idx] += shift
    return np.linalg.solve(lhs, rhs)
