"""Approximate search that scores each user only against the candidate items for their cluster."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, concat

from shelfrank.columns import FEATURES, ITEM, RANK, USER
from shelfrank.functions.draws import hash_uniform
from shelfrank.functions.vectors import is_nonzero_vector
from shelfrank.operators.matrix import filter_by_users
from shelfrank.operators.search import best_matches
from shelfrank.operators.taste_cells import fit_cells
from shelfrank.storage.scratch import materialize, materialize_with_count, release

TRIAL_USERS = 500


def approximate_matches(
    users: DataFrame,
    items: DataFrame,
    n: int,
    *,
    exclude: DataFrame | None = None,
    cosine: bool = False,
    recall: float = 0.97,
    seed: int = 0,
) -> DataFrame:
    """Approximate :func:`best_matches` at a lower cost, targeting the given ``recall``.

    Candidate list sizes are calibrated on exact results for ``TRIAL_USERS`` sampled users. Scores are exact.
    Users with fewer than ``n`` matches fall back to exact search, so approximation never shortens a list.
    """
    exclude = None if exclude is None else materialize(exclude)

    def run_exact_search(query_users: DataFrame) -> DataFrame:
        excluded_pairs = (
            None if exclude is None else filter_by_users(exclude, query_users)
        )
        return best_matches(
            query_users, items, n, exclude=excluded_pairs, cosine=cosine
        )

    sample = (
        users.filter(is_nonzero_vector(FEATURES))
        .orderBy(hash_uniform(seed + 1, USER))
        .limit(TRIAL_USERS)
    )
    sample_users = materialize(sample)
    exact = run_exact_search(sample_users).join(
        broadcast(sample_users.withColumnRenamed(FEATURES, "asker")), USER
    )
    calibration_vectors = items.join(broadcast(exact), ITEM).select(
        concat("asker", FEATURES).alias(FEATURES)
    )
    cells = fit_cells(users, items, calibration_vectors, recall, cosine, seed)
    release(sample_users)

    matches = materialize(best_matches(*cells, n, exclude=exclude, cosine=cosine))
    completed_users = matches.filter(col(RANK) == n).select(USER)
    fallback_users, fallback_count = materialize_with_count(
        users.join(completed_users, USER, "left_anti")
    )
    if fallback_count == 0:
        return matches
    return matches.join(fallback_users, USER, "left_anti").unionByName(
        run_exact_search(fallback_users)
    )
