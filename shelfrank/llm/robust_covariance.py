"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

A group's estimate is the mean and covariance of its most concentrated subset. It is found by concentration
steps, or C-steps (Rousseeuw and Van Driessen, 1999): select the vectors closest to the current estimate and
refit on them. Each step is one pass over all vectors. Tasks aggregate moments by group and distance band,
so the closest subset is found without sorting, and no task has to hold an entire group in memory.

C-steps only find a local minimum, so two initializations run in the same passes and the one with the lower
determinant is selected (Hubert, Rousseeuw and Verdonck, 2012). One uses the covariance from the first pass. A tight
cluster of outliers can inflate that enough to mask itself, so the other uses a spherical covariance with the same center.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from shelfrank.arrays import to_lists, to_matrix
from shelfrank.functions.draws import hash_bucket
from shelfrank.operators.lookup import skew_aware_join
from shelfrank.storage.scratch import materialize, release

_BLOCK_VECTORS = 2000
_BANDS = 64
_BANDS_PER_DOUBLING = 4
_NEAREST_BAND = 2**-5
_RUN_COLUMNS = ["group", "from_ball", "log_determinant"]
_RUN_SCHEMA = "group long, from_ball boolean, log_determinant double"
_BAND_SCHEMA = f"{_RUN_SCHEMA}, band long, sums array<double>"
_ESTIMATE_SCHEMA = (
    f"{_RUN_SCHEMA}, center array<double>, precision array<double>, change double"
)


class _Estimate(NamedTuple):
    center: np.ndarray
    precision: np.ndarray
    """The inverse covariance matrix, flattened in row-major order."""


@dataclass(frozen=True)
class RobustCovarianceConfig:
    """Parameters for MCD estimation.

    ``support`` is the fraction of each group used for the fit. ``ridge`` is added to every variance so that a
    small deviation in a near-constant feature does not yield an infinite distance. Each group's estimate is
    shrunk toward the pooled estimate, with equal weights at ``trusted_size`` vectors. Iteration stops when
    every log-determinant changes by less than ``tolerance``, or after ``max_steps``.
    """

    support: float = 0.6
    ridge: float = 1.0
    trusted_size: float = 25.0
    tolerance: float = 0.02
    max_steps: int = 20


def fit_robust_covariance(
    vectors: DataFrame,
    n_dims: int,
    config: RobustCovarianceConfig = RobustCovarianceConfig(),
) -> DataFrame:
    """Fit an MCD estimate per group and return a materialized table of ``group``, ``center`` and ``precision``.

    The input has the columns ``group`` (long) and ``vector``. Vectors are deduplicated within each group, so
    heavy duplication cannot bias the estimate.
    """
    blocks = _pack(vectors)
    pooled_blocks = blocks.withColumn("group", col("pool"))
    # A zero precision matrix makes all vectors equidistant, so the first step yields the ordinary sample moments.
    zero_estimate = _Estimate(np.zeros(n_dims), np.zeros(n_dims**2))
    pooled_df = _run_concentration_steps(
        pooled_blocks, zero_estimate, replace(config, trusted_size=0)
    )
    pooled_estimate = _Estimate(
        *map(np.array, pooled_df.select(*_Estimate._fields).first() or zero_estimate)
    )
    estimates = _run_concentration_steps(blocks, pooled_estimate, config)
    release(blocks, pooled_df)
    return estimates


def squared_mahalanobis_distance(
    vector: list[Column], center: Column, precision: Column
) -> Column:
    """Compute the squared Mahalanobis distance of a vector given as one column per dimension."""
    n_dims = len(vector)
    centered = zip_with(array(*vector), center, lambda value, mean: value - mean)

    def quadratic_form(x: Column) -> Column:
        return sum(
            x[i] * sum(precision[i * n_dims + j] * x[j] for j in range(n_dims))
            for i in range(n_dims)
        )

    return transform(array(centered), quadratic_form)[0]


def _pack(vectors: DataFrame) -> DataFrame:
    """Deduplicate vectors and pack them into bounded-size blocks per ``group``, all with the same ``pool`` key."""
    distinct_df = materialize(vectors.select("group", "vector").distinct())
    block_counts = materialize(
        distinct_df.groupBy("group").agg(
            ceil(count("*") / _BLOCK_VECTORS).alias("blocks")
        )
    )
    blocks = materialize(
        skew_aware_join(distinct_df, block_counts, ["group"], "inner")
        .groupBy(
            "group",
            xxhash64("group", hash_bucket("vector", col("blocks"))).alias("block"),
        )
        .agg(flatten(sort_array(collect_list("vector"))).alias("vectors"))
        .withColumn("pool", lit(0).cast("long"))
    )
    release(distinct_df, block_counts)
    return blocks


def _run_concentration_steps(
    blocks: DataFrame, prior: _Estimate, config: RobustCovarianceConfig
) -> DataFrame:
    """Run C-steps for every group, using ``prior`` as both the initial estimate and the shrinkage target."""
    matrix_size = len(prior.center) + 1
    sums = array(
        *(F.sum(col("sums")[i]) for i in range(matrix_size * (matrix_size + 1) // 2))
    ).alias("sums")
    initial_cols = {
        name: lit(values.tolist()) for name, values in prior._asdict().items()
    }
    runs_df = blocks.withColumn("from_ball", explode(lit([False, True])))
    current_df = runs_df.withColumns(initial_cols | {"log_determinant": lit(np.inf)})
    stale_estimates = []

    def update_group(bands: pa.Table) -> pa.Table:
        return _update_estimate(bands, prior, config)

    for _ in range(config.max_steps):
        bands = (
            current_df.mapInArrow(_compute_band_moments, _BAND_SCHEMA)
            .groupBy(*_RUN_COLUMNS, "band")
            .agg(sums)
        )
        updated_df = bands.groupBy("group", "from_ball").applyInArrow(
            update_group, _ESTIMATE_SCHEMA
        )
        metrics = Observation()
        estimates = materialize(
            updated_df.observe(metrics, F.max("change").alias("change"))
        )
        release(*stale_estimates)
        if (metrics.get["change"] or 0) < config.tolerance:
            break
        current_df = skew_aware_join(blocks, estimates, ["group"], "inner")
        stale_estimates = [estimates]
    best_fit = F.min(struct("log_determinant", "from_ball", *_Estimate._fields))
    best_df = materialize(
        estimates.groupBy("group").agg(
            *(best_fit[name].alias(name) for name in _Estimate._fields)
        )
    )
    release(estimates)
    return best_df


def _compute_band_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of the summed outer products of ``(1, *vector)`` per block and distance band."""
    for batch in batches:
        for block in batch.to_struct_array():
            center, precision, flat = (
                block[name].values.to_numpy()
                for name in ("center", "precision", "vectors")
            )
            vectors = flat.reshape(-1, len(center))
            centered = vectors - center
            sq_distances = (
                centered @ precision.reshape(len(center), -1) * centered
            ).sum(axis=1)
            log_distances = np.log2(np.maximum(sq_distances / _NEAREST_BAND, 1))
            bands = np.minimum(log_distances * _BANDS_PER_DOUBLING, _BANDS - 1).astype(
                np.int64
            )
            augmented, unique_bands = np.column_stack(
                [np.ones(len(vectors)), vectors]
            ), np.unique(bands)
            moments = np.array(
                [
                    augmented[bands == band].T @ augmented[bands == band]
                    for band in unique_bands
                ]
            )
            sums = to_lists(moments[:, *np.triu_indices(len(center) + 1)])
            key_cols = {
                name: pa.repeat(block[name], len(unique_bands)) for name in _RUN_COLUMNS
            }
            yield pa.record_batch(key_cols | {"band": unique_bands, "sums": sums})


def _update_estimate(
    bands: pa.Table, prior: _Estimate, config: RobustCovarianceConfig
) -> pa.Table:
    """Compute a group's next estimate from its closest bands, giving the boundary band a fractional weight."""
    sums = to_matrix(bands.sort_by("band")["sums"])
    n_dims = len(prior.center)
    counts = sums[:, 0]
    support_size = config.support * counts.sum()
    band_weights = ((support_size - (np.cumsum(counts) - counts)) / counts).clip(0, 1)
    moments = np.zeros((n_dims + 1, n_dims + 1))
    upper_indices = np.triu_indices(n_dims + 1)
    moments[upper_indices] = moments.T[upper_indices] = (
        band_weights @ sums / support_size
    )
    center = moments[0, 1:]
    covariance = (moments[1:, 1:] - np.outer(center, center)) * _consistency_factor(
        config.support, n_dims
    )
    estimate = _Estimate(
        center, np.linalg.inv(covariance + config.ridge * np.eye(n_dims)).ravel()
    )

    weight = 1 / (1 + (config.trusted_size / counts.sum()) ** 2)
    center, precision = (
        weight * value + (1 - weight) * prior_value
        for value, prior_value in zip(estimate, prior)
    )
    prev_log_determinant = bands["log_determinant"][0].as_py()
    if prev_log_determinant == np.inf and bands["from_ball"][0].as_py():
        precision = np.eye(n_dims).ravel() / (
            np.trace(covariance) / n_dims + config.ridge
        )
    log_determinant = -np.linalg.slogdet(precision.reshape(n_dims, n_dims))[1]
    return pa.table(
        {
            "group": bands["group"][:1],
            "from_ball": bands["from_ball"][:1],
            "log_determinant": [log_determinant],
            "center": [center],
            "precision": [precision],
            "change": [abs(log_determinant - prev_log_determinant)],
        }
    )


def _consistency_factor(support: float, n_dims: int) -> float:
    """Return the factor that corrects the covariance of Gaussian data trimmed to the closest ``support`` fraction."""
    radii = np.linspace(0, np.sqrt(n_dims) + 8, 1000)[1:]
    density = np.exp((n_dims - 1) * np.log(radii) - radii**2 / 2)
    in_support = np.cumsum(density) <= support * density.sum()
    return n_dims / np.average(radii[in_support] ** 2, weights=density[in_support])
