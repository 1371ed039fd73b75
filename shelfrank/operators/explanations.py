"""Recommendations explained by the past purchase that contributes most (Hu, Koren and Volinsky, 2008, section 5).

With item factors fixed, a user's optimal vector is ``W`` times the sum of ``confidence * item vector`` over their
pairs, where ``W`` is the inverse of their normal equation matrix. A score therefore decomposes into one term per pair.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.arrays import to_matrix
from shelfrank.columns import FEATURES, ITEM, PAIR, RANK, SCORE, USER, WEIGHT
from shelfrank.functions.draws import hash_bucket
from shelfrank.models.objectives import ImplicitFeedback
from shelfrank.operators.lookup import skew_aware_join
from shelfrank.operators.matrix import filter_by_items
from shelfrank.operators.search import DECIMALS, best_matches
from shelfrank.storage.scratch import materialize

# User histories longer than this are split into slices, and their normal equation terms are summed.
SLICE_PAIRS = 5000


def recommend_with_explanations(
    items: DataFrame, pairs: DataFrame, objective: ImplicitFeedback, n: int
) -> DataFrame:
    """Fit a vector for each user in ``pairs`` and return their top ``n`` unseen ``items`` with explanations.

    Rows are ``(user_id, rank, item_id, score, because_of, contribution)``: ``because_of`` is the user's item that
    contributes most to the score. Scores and contributions are compared at nine decimals, with ties broken by lower
    id. Pairs whose item is not in ``items`` are ignored.
    """
    items = items.select(ITEM, FEATURES)
    pairs = materialize(filter_by_items(pairs.select(*PAIR, WEIGHT), items))
    slice_counts = (
        pairs.groupBy(USER)
        .agg(ceil(F.count("*") / SLICE_PAIRS).alias("slices"))
        .where("slices > 1")
    )
    enriched_pairs = skew_aware_join(
        skew_aware_join(pairs, materialize(slice_counts), [USER]),
        items,
        [ITEM],
        "inner",
        sample_from=pairs,
    )
    histories = materialize(
        enriched_pairs.groupBy(
            USER, hash_bucket(ITEM, coalesce("slices", lit(1))).alias("slice")
        ).agg(sort_array(collect_list(struct(ITEM, WEIGHT, FEATURES))).alias("history"))
    )
    user_ddl, item_ddl = (
        f"{key} {pairs.schema[key].dataType.simpleString()}" for key in PAIR
    )

    terms = _map_rows(
        histories,
        partial(_compute_normal_equation_terms, objective),
        f"{user_ddl}, terms array<double>",
    )
    terms = terms.groupBy(USER).agg(sort_array(collect_list("terms")).alias("terms"))
    solve = partial(_solve, objective, _compute_gram_matrix(items, objective.factors))
    users = materialize(
        _map_rows(
            terms, solve, f"{user_ddl}, {FEATURES} array<double>, inverse array<double>"
        )
    )

    ranked = materialize(best_matches(users, items, n, exclude=pairs, rounded=True))
    entries = collect_list(struct(RANK, ITEM, SCORE, FEATURES)).alias("entries")
    recommendations = (
        skew_aware_join(ranked, items, [ITEM], "inner")
        .groupBy(USER)
        .agg(entries)
        .join(users.drop(FEATURES), USER)
    )
    reasons = f"{user_ddl}, reasons array<struct<{RANK} int, {item_ddl}, contribution double>>"
    reasons = _map_rows(
        histories.join(recommendations, USER),
        partial(_find_top_contributors, objective),
        reasons,
    )
    top_contributor = min_by(
        struct(col(ITEM).alias("because_of"), "contribution"),
        struct(-F.round("contribution", DECIMALS), ITEM),
    )
    explanations = (
        reasons.select(USER, inline("reasons"))
        .groupBy(USER, RANK)
        .agg(top_contributor.alias("reason"))
    )
    return ranked.join(explanations, [USER, RANK]).select(
        USER, RANK, ITEM, SCORE, "reason.*"
    )


def _compute_gram_matrix(items: DataFrame, factors: int) -> np.ndarray:
    """Sum the outer products of all item vectors. This term accounts for the unobserved pairs."""
    elements = items.select(FEATURES, posexplode(FEATURES).alias("row", "left"))
    elements = elements.select(
        "row", "left", posexplode(FEATURES).alias("column", "right")
    )
    gram = np.zeros((factors, factors))
    for row, column, total in (
        elements.groupBy("row", "column")
        .agg(F.sum(expr("double(left) * right")))
        .collect()
    ):
        gram[row, column] = total
    return gram


def _unpack_history(
    objective: ImplicitFeedback, row: pa.StructScalar
) -> tuple[np.ndarray, np.ndarray]:
    history = row["history"].values
    return _features(history), objective.confidence(history.field(WEIGHT).to_numpy())


def _features(entries: pa.StructArray) -> np.ndarray:
    return (
        entries.field(FEATURES)
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(entries), -1)
    )


def _compute_normal_equation_terms(
    objective: ImplicitFeedback, row: pa.StructScalar
) -> dict:
    """Pack a slice's pair count and its right- and left-hand side normal equation terms into one array."""
    vectors, confidence = _unpack_history(objective, row)
    lhs = (vectors.T * (confidence - 1)) @ vectors
    return {
        "terms": np.concatenate([[len(vectors)], confidence @ vectors, lhs.ravel()])
    }


def _solve(objective: ImplicitFeedback, gram: np.ndarray, row: pa.StructScalar) -> dict:
    count, rhs, lhs = np.split(
        to_matrix(row["terms"].values).sum(axis=0), [1, 1 + len(gram)]
    )
    inverse = np.linalg.inv(
        gram + lhs.reshape(gram.shape) + objective.penalty(count) * np.eye(len(gram))
    )
    return {FEATURES: inverse @ rhs, "inverse": inverse.ravel()}


def _find_top_contributors(objective: ImplicitFeedback, row: pa.StructScalar) -> dict:
    (vectors, confidence), entries = (
        _unpack_history(objective, row),
        row["entries"].values,
    )
    inverse = row["inverse"].values.to_numpy().reshape(objective.factors, -1)
    contributions = _features(entries) @ inverse @ vectors.T * confidence
    top_indices = contributions.round(DECIMALS).argmax(axis=1)
    top_items = row["history"].values.field(ITEM).take(top_indices).to_pylist()
    return {
        "reasons": list(
            zip(
                entries.field(RANK).to_pylist(),
                top_items,
                contributions[np.arange(len(top_indices)), top_indices],
            )
        )
    }


def _map_rows(
    rows: DataFrame, row_fn: Callable[[pa.StructScalar], dict], schema: str
) -> DataFrame:
    """Apply ``row_fn`` to each row and return the user id with the resulting columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                {USER: row[USER].as_py(), **row_fn(row)}
                for row in batch.to_struct_array()
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return rows.mapInArrow(map_batches, schema)
