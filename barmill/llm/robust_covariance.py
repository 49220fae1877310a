"""Minimum covariance determinant (MCD) estimates for groups of any size.

The estimate is the mean and covariance of a group's most concentrated subset (the support). It is
computed with the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): select the
subset closest to the current estimate, refit on it, and repeat while the determinant decreases.
Several initialisations run in parallel, and the one with the smallest determinant is selected. As
in the regularised MCD of Boudt et al. (2020), the identity is added to every covariance matrix, so
constant features and heavily duplicated vectors cannot make it singular.

Each iteration scans all rows without sorting or collecting any group. Tasks aggregate the moments
of their vectors into narrow bins of distance from the centre (shells), and the moments of the
support are the sum over the innermost shells.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.operators.joins import BROADCAST_BYTES, salted_join
from barmill.runtime import checkpoint, get_task_slots

SUPPORT_FRACTION = 0.6
MAX_ITERATIONS = 30
_LOG_DET_TOLERANCE = 0.01
_BLOCK_ROWS = 2048
_ROWS_PER_TASK = 2_000_000
# Squared distances from 2 ** -12 to 2 ** 12 are binned into log-spaced shells 9% apart.
_SHELLS_PER_OCTAVE = 8
_N_SHELLS = 24 * _SHELLS_PER_OCTAVE
_MAX_OPEN_GROUPS = 256
_SEARCH_SCHEMA = "group string, start bigint, log_det double"
_SHELL_SUMS_SCHEMA = f"{_SEARCH_SCHEMA}, shells binary, moments binary"
_ESTIMATES_SCHEMA = (
    f"{_SEARCH_SCHEMA}, centre array<double>, whitening array<double>, settled boolean"
)


def fit(df: DataFrame, n_dims: int, support: float = SUPPORT_FRACTION) -> DataFrame:
    """Fit an MCD estimate of ``vector`` per non-null ``group``, with support fraction ``support``.

    ``df`` also needs an ``id`` column, which is used to split large groups. In the result,
    ``whitening`` is the inverse Cholesky factor of the covariance, in row-major order. If a group
    has not converged (``settled``) after ``MAX_ITERATIONS``, its last estimate is kept and a
    warning is logged.
    """
    initial_centres = checkpoint(
        df.groupBy("group").agg(_starts(n_dims), F.count("*").alias("size"))
    )
    n_groups, n_rows = initial_centres.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()

    block_id = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / _BLOCK_ROWS))
    blocks = checkpoint(
        _salted_join_by_group(
            df, initial_centres.select("group", "size"), n_groups, n_dims
        )
        .groupBy("group", block_id.alias("id"))
        .agg(F.flatten(F.collect_list("vector")).alias("vectors"))
        .repartition(
            max(get_task_slots(df.sparkSession), n_rows // _ROWS_PER_TASK),
            "group",
            "id",
        )
    )
    estimates = initial_centres.select(
        "group",
        F.posexplode("centres").alias("start", "centre"),
        F.lit(np.eye(n_dims).ravel()).alias("whitening"),
        F.lit(math.inf).alias("log_det"),
        F.lit(False).alias("settled"),
    )

    def run_c_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _update_estimate(batches, n_dims, support)

    for _ in range(MAX_ITERATIONS):
        updated_estimates = (
            _salted_join_by_group(
                blocks, estimates.filter(~F.col("settled")), n_groups, n_dims
            )
            .mapInArrow(partial(_shell_sums, n_dims=n_dims), _SHELL_SUMS_SCHEMA)
            .groupBy("group")
            .applyInArrow(run_c_step, _ESTIMATES_SCHEMA)
        )
        merged = estimates.filter("settled").unionByName(updated_estimates)
        estimates = checkpoint(merged.coalesce(get_task_slots(df.sparkSession)))
        if not (n_unconverged := estimates.filter(~F.col("settled")).count()):
            break
    else:
        logging.getLogger(__name__).warning(
            "%d estimates have not settled", n_unconverged
        )
    best_estimate = F.min_by(F.struct("*"), F.struct(F.round("log_det", 6), "start"))
    return checkpoint(
        estimates.groupBy("group").agg(best_estimate.alias("least")).select("least.*")
    )


def with_distance(df: DataFrame, estimates: DataFrame, n_dims: int) -> DataFrame:
    """Add ``distance``, the Mahalanobis distance of each ``vector`` from its group's estimate."""
    deviations = [F.col("vector")[dim] - F.col("centre")[dim] for dim in range(n_dims)]

    def whiten_component(row: int) -> Column:
        return sum(
            F.col("whitening")[row * n_dims + dim] * deviations[dim]
            for dim in range(row + 1)
        )

    distance = F.sqrt(sum(whiten_component(row) ** 2 for row in range(n_dims)))
    joined = _salted_join_by_group(df, estimates, estimates.count(), n_dims, "left")
    return joined.select(*df.columns, distance.alias("distance"))


def chi_squared_quantile(level: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if _chi_squared_level(middle, dof) < level else (low, middle)
        )
    return high


def _chi_squared_level(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF using the power series of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    term = total = math.exp(
        shape * math.log(half_value) - half_value - math.lgamma(shape + 1)
    )
    while term > 1e-17 * total:
        shape += 1
        term *= half_value / shape
        total += term
    return total


def _starts(n_dims: int) -> Column:
    """Build the aggregate for a group's initial centres: its median, mean and a random member."""
    coordinates = [F.col("vector")[dim] for dim in range(n_dims)]
    # Round to suppress small run-to-run differences in the approximate median.
    median = F.array(
        *(F.rint(F.percentile_approx(value, 0.5, 1000)) for value in coordinates)
    )
    mean = F.array(*map(F.avg, coordinates))
    return F.array(median, mean, F.min_by("vector", F.xxhash64("id"))).alias("centres")


def _salted_join_by_group(
    df: DataFrame, lookup_df: DataFrame, n_groups: int, n_dims: int, how: str = "inner"
) -> DataFrame:
    bytes_per_group = 8 * (n_dims + 4) ** 2
    if n_groups * bytes_per_group <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), "group", how)
    return salted_join(df, lookup_df, ["group"], spread_by=["id"], how=how)


def _shell_sums(
    batches: Iterator[pa.RecordBatch], n_dims: int
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of ``(1, vector)`` per group, initialisation and distance shell."""
    sums = defaultdict(lambda: np.zeros((_N_SHELLS, (n_dims + 1) ** 2)))

    def flush() -> Iterator[pa.RecordBatch]:
        while sums:
            (group, start, log_det), moments = sums.popitem()
            shells = np.flatnonzero(moments[:, 0])
            key_columns = {"group": [group], "start": [start], "log_det": [log_det]}
            binary_columns = {
                "shells": [shells.tobytes()],
                "moments": [moments[shells].tobytes()],
            }
            yield pa.record_batch(key_columns | binary_columns)

    for batch in batches:
        for block in batch.to_struct_array():
            vectors, centre, whitening = (
                block[name].values.to_numpy().reshape(-1, n_dims)
                for name in ("vectors", "centre", "whitening")
            )
            sq_distances = np.square((vectors - centre) @ whitening.T).sum(axis=1)
            log_sq_distances = np.log2(np.maximum(sq_distances, np.finfo(float).tiny))
            shells = np.clip(
                log_sq_distances * _SHELLS_PER_OCTAVE + _N_SHELLS / 2, 0, _N_SHELLS - 1
            )
            augmented = np.insert(vectors, 0, 1.0, axis=1)
            outer_products = np.einsum("ni,nj->nij", augmented, augmented).reshape(
                len(augmented), -1
            )
            key = tuple(block[name].as_py() for name in ("group", "start", "log_det"))
            for total, column in zip(sums[key].T, outer_products.T):
                total += np.bincount(shells.astype(np.int64), column, _N_SHELLS)
            if len(sums) > _MAX_OPEN_GROUPS:
                yield from flush()
    yield from flush()


def _update_estimate(
    batches: Iterator[pa.RecordBatch], n_dims: int, support: float
) -> pa.RecordBatch:
    moments = np.zeros((_N_SHELLS, n_dims + 1, n_dims + 1))
    for batch in batches:
        for row in batch.to_pylist():
            shells = np.frombuffer(row["shells"], np.int64)
            moments[shells] += np.frombuffer(row["moments"]).reshape(
                -1, n_dims + 1, n_dims + 1
            )

    # The shell at the support boundary gets a fractional weight.
    shell_counts = moments[:, 0, 0]
    remaining_support = support * shell_counts.sum() - (
        np.cumsum(shell_counts) - shell_counts
    )
    support_moments = np.tensordot(
        np.clip(remaining_support / np.maximum(shell_counts, 1), 0, 1), moments, axes=1
    )
    support_moments /= support_moments[0, 0]
    centre = support_moments[0, 1:]
    # The consistency factor corrects for the trimmed tails and is exact for Gaussian data.
    consistency_factor = support / _chi_squared_level(
        chi_squared_quantile(support, n_dims), n_dims + 2
    )
    covariance = consistency_factor * (
        support_moments[1:, 1:] - np.outer(centre, centre)
    ) + np.eye(n_dims)
    log_det = np.linalg.slogdet(covariance)[1]
    return pa.record_batch(
        {
            "group": [row["group"]],
            "start": [row["start"]],
            "log_det": [log_det],
            "centre": [centre],
            "whitening": [np.linalg.inv(np.linalg.cholesky(covariance)).ravel()],
            "settled": [bool(log_det > row["log_det"] - _LOG_DET_TOLERANCE)],
        }
    )
