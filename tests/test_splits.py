import hashlib
import math
import random
from fractions import Fraction

import pytest

from shelfrank.operators import splits
from tests.support import assert_same_rows, rows_of

SCHEMA = "user_id long, item_id long, weight double"


def compute_expected_split(
    rows: list[tuple], test_fraction: float, seed: int = 0
) -> list[tuple]:
    def sort_key(row):
        return hashlib.md5(f"{seed}:{row[0]}:{row[1]}".encode()).hexdigest(), row[2]

    test_size = math.ceil(Fraction(str(test_fraction)) * len(rows))
    return [
        (*row, index < test_size)
        for index, row in enumerate(sorted(rows, key=sort_key))
    ]


@pytest.mark.parametrize(
    ("size", "share", "hidden"),
    [
        (11, 0.2, 3),
        (10, 0.3, 3),
        (100, 0.07, 7),
        (1, 0.2, 1),
        (0, 0.2, 0),
        (9, 0, 0),
        (9, 1, 9),
    ],
)
def test_exact_split_rounds_test_size_up(spark, size, share, hidden):
    rows = [(user, user % 3, 1.0) for user in range(size)]
    split_rows = rows_of(
        splits.exact_pair_split(spark.createDataFrame(rows, SCHEMA), share, seed=5)
    )
    assert sum(row[-1] for row in split_rows) == hidden
    assert_same_rows(split_rows, compute_expected_split(rows, share, seed=5))


@pytest.mark.parametrize("rows_for_one_task", [0, 100_000])
def test_exact_split_handles_duplicates_at_boundary(
    spark, many_partitions, monkeypatch, rows_for_one_task
):
    monkeypatch.setattr(splits, "_ROWS_FOR_ONE_TASK", rows_for_one_task)
    rows = [(user, 1, 0.5) for user in range(40)] + [
        (7, 7, n % 9 / 10) for n in range(900)
    ]
    split_df = splits.exact_pair_split(spark.createDataFrame(rows, SCHEMA), 0.3)
    assert_same_rows(rows_of(split_df), compute_expected_split(rows, 0.3))


@pytest.mark.parametrize(
    "split",
    [
        lambda df, seed: splits.exact_row_split(df, 0.3, seed),
        lambda df, seed: splits.random_row_split(df, 0.2, seed),
        lambda df, seed: splits.random_pair_split(df, 0.2, seed),
        lambda df, seed: splits.assign_row_folds(df, {"fold": 3}, seed),
        lambda df, seed: splits.assign_pair_folds(df, 5, seed),
    ],
    ids=["exact rows", "random rows", "random pairs", "row folds", "pair folds"],
)
def test_splits_depend_on_seed_but_not_row_order_or_partitioning(spark, split):
    rows = [(n % 40, n % 7, 0.5) for n in range(600)]
    ordered_df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    shuffled_df = spark.createDataFrame(
        random.Random(0).sample(rows, len(rows)), SCHEMA
    ).repartition(5)
    assert (
        rows_of(split(shuffled_df, 0))
        == rows_of(split(ordered_df, 0))
        != rows_of(split(ordered_df, 1))
    )


def test_rejects_fraction_outside_unit_interval(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.random_pair_split(spark.createDataFrame([], SCHEMA), 20)
