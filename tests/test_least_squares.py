import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.models import least_squares


@settings(deadline=None, database=None, derandomize=True)
@given(
    sizes=st.lists(st.integers(1, 30), min_size=1, max_size=12),
    unknowns=st.integers(1, 12),
    has_gram=st.booleans(),
    has_prior=st.booleans(),
)
def test_both_solvers_match_per_problem_dense_solve(
    sizes, unknowns, has_gram, has_prior
):
    rng = np.random.default_rng(sizes)
    regressors = rng.normal(size=(30, unknowns))
    regressor_indices = np.concatenate([rng.permutation(30)[:size] for size in sizes])
    # A confidence below 1 gives a negative weight; the Gram matrix keeps the system positive definite.
    weights = rng.uniform(-0.9 if has_gram else 0, 5, len(regressor_indices))
    target = rng.normal(size=len(regressor_indices))
    penalty = rng.uniform(0.01, 1, len(sizes))
    gram = regressors.T @ regressors if has_gram else None
    prior = rng.normal(size=(len(sizes), unknowns)) if has_prior else None
    offsets = np.cumsum([0, *sizes])

    expected = []
    for i, pair_slice in enumerate(map(slice, offsets, offsets[1:])):
        v = regressors[regressor_indices[pair_slice]]
        lhs = (v.T * weights[pair_slice]) @ v + penalty[i] * np.eye(unknowns)
        rhs = v.T @ target[pair_slice] + (penalty[i] * prior[i] if has_prior else 0)
        expected.append(np.linalg.solve(lhs + (gram if has_gram else 0), rhs))

    problems = least_squares.LeastSquaresProblems(
        offsets, regressor_indices, regressors, weights, target
    )
    equations = least_squares.normal_equations(problems)
    assert np.allclose(least_squares.solve(problems, penalty, gram, prior), expected)
    assert np.allclose(
        least_squares.solve_normal_equations(equations, penalty, gram, prior), expected
    )
