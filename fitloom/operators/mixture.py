"""Full-covariance Gaussian mixture models, fitted by expectation-maximisation (Dempster, Laird and Rubin, 1977).

MLlib's ``GaussianMixture`` accepts no initial model and chooses its own number of iterations. Here one scan of the
cached rows runs one EM iteration for any number of mixtures, and only their weighted moments leave the executors.
Densities are computed in log space to avoid underflow for distant points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from fitloom.errors import ModelError
from fitloom.execution import create_small_df
from fitloom.functions.arrays import argmax
from fitloom.operators.centers import (
    to_finite_array,
    collect_model_rows,
    nearest_center,
)
from fitloom.operators.kmeans import MAX_ITERATIONS, kmeans_fit, kmeans_sse
from fitloom.operators.matrices import CachedBlocks, VectorScan, to_matrix, to_vectors
from fitloom.sources.progress import FitCheckpoint

MIXTURE_SCHEMA = "k int, component int, weight double, center array<double>, cov array<array<double>>"

# A covariance is singular if the other dimensions leave less than this fraction of any dimension's variance unexplained.
SINGULARITY_TOLERANCE = 1e-12


class Mixture(NamedTuple):
    """The weights, means and covariance matrices of k components."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the mixture to a DataFrame in the format read by :func:`load_mixtures`."""
        components = zip(
            self.weights.tolist(),
            self.means.tolist(),
            self.covariances.tolist(),
            strict=True,
        )
        return create_small_df(
            spark,
            [(len(self.weights), i, *params) for i, params in enumerate(components)],
            MIXTURE_SCHEMA,
        )


class SufficientStats(NamedTuple):
    """E-step sums for one mixture. The moments are weighted by responsibility and centred on the previous means."""

    log_likelihood: np.ndarray
    responsibility: np.ndarray
    first_moments: np.ndarray
    second_moments: np.ndarray


class MixtureFit(NamedTuple):
    """A fitted mixture, and the log-likelihood of the rows before each iteration."""

    model: Mixture
    log_likelihoods: list[float]


def load_mixtures(model_df: DataFrame, k: int | None = None) -> dict[int, Mixture]:
    """Load and validate the mixtures in a ``(k, component, weight, center, cov)`` table, optionally only for ``k``."""
    mixtures = {}
    for n_components, rows in collect_model_rows(model_df, k).items():
        weights = to_finite_array(
            [row.weight for row in rows], 1, f"the weights for k = {n_components}"
        )
        means = to_finite_array(
            [row.center for row in rows], 2, f"the means for k = {n_components}"
        )
        covariances = to_finite_array(
            [row.cov for row in rows], 3, f"the covariances for k = {n_components}"
        )
        if weights.min() <= 0 or not np.isclose(weights.sum(), 1):
            raise ModelError(
                f"the weights for k = {n_components} must be positive and sum to 1"
            )
        if covariances.shape != (*means.shape, means.shape[1]) or not np.allclose(
            covariances, covariances.mT
        ):
            raise ModelError(
                f"the covariances for k = {n_components} must be symmetric and as wide as the means"
            )
        mixtures[n_components] = Mixture(weights, means, covariances)
        _cholesky(covariances)
    return mixtures


def gmm_init(blocks: VectorScan, means: np.ndarray) -> Mixture:
    """Initialise a mixture with equal weights, the given means and the global sample covariance for every component."""
    single_gaussian = Mixture(np.ones(1), means[:1], np.eye(blocks.width)[None])
    (stats,) = gmm_e_step(blocks, [single_gaussian])
    if (n_rows := round(stats.responsibility[0])) < 2:
        raise ModelError("a sample covariance needs at least two rows")
    covariance = gmm_m_step(single_gaussian, stats).covariances * n_rows / (n_rows - 1)
    return Mixture(
        np.full(len(means), 1 / len(means)),
        means,
        covariance.repeat(len(means), axis=0),
    )


def gmm_init_kmeans(
    blocks: CachedBlocks,
    initial_centers: np.ndarray,
    max_iterations: int = MAX_ITERATIONS,
) -> Mixture:
    """Initialise a mixture from the proportions, centres and diagonal sample covariances of k-means clusters.

    A cluster with fewer than two rows has NaN variances, which makes the mixture invalid as an initial model.
    """
    centers = kmeans_fit(blocks, [initial_centers], max_iterations)[0].centers
    sizes, sse = kmeans_sse(blocks, [centers])[0]
    variances = sse / np.where(sizes > 1, sizes - 1, np.nan)[:, None]
    return Mixture(
        sizes / max(blocks.n_rows, 1),
        centers,
        np.stack([np.diag(diagonal) for diagonal in variances]),
    )


def gmm_e_step(blocks: VectorScan, models: Sequence[Mixture]) -> list[SufficientStats]:
    """Run the E-step for all mixtures in one scan and return their sufficient statistics."""
    scorers = [_MixtureScorer(model) for model in models]

    def compute_block_stats(points: np.ndarray) -> Iterator:
        for scorer in scorers:
            responsibilities, log_likelihoods = scorer.responsibilities(points)
            first_moments, second_moments = [], []
            for responsibility, mean in zip(
                responsibilities, scorer.means, strict=True
            ):
                deviations = (points - mean).T
                first_moments.append(deviations @ responsibility)
                second_moments.append((deviations * responsibility) @ deviations.T)
            yield from (
                log_likelihoods.sum(),
                responsibilities.sum(axis=1),
                first_moments,
                second_moments,
            )

    shapes = [
        shape for model in models for shape in ((), *(param.shape for param in model))
    ]
    totals = iter(blocks.sum(compute_block_stats, shapes))
    return [
        SufficientStats(*(next(totals) for _ in SufficientStats._fields))
        for _ in models
    ]


def gmm_m_step(model: Mixture, stats: SufficientStats, ridge: float = 0.0) -> Mixture:
    """Re-estimate the mixture from its sufficient statistics, adding ``ridge`` to every variance."""
    totals = stats.responsibility
    if not (totals > 0).all():
        raise ModelError(
            f"component {np.argmin(totals > 0)} of {len(totals)} is responsible for no row"
        )
    mean_shifts = stats.first_moments / totals[:, None]
    raw_covariances = (
        stats.second_moments / totals[:, None, None]
        - mean_shifts[:, :, None] * mean_shifts[:, None, :]
    )
    covariances = (raw_covariances + raw_covariances.mT) / 2 + ridge * np.eye(
        mean_shifts.shape[1]
    )
    _cholesky(covariances)
    return Mixture(totals / totals.sum(), model.means + mean_shifts, covariances)


def gmm_fit(
    blocks: CachedBlocks,
    initial_models: Sequence[Mixture],
    iterations: int,
    ridge: float = 0.0,
    progress_dir: str | None = None,
) -> list[MixtureFit]:
    """Run exactly ``iterations`` EM iterations from each initial model, without checking for convergence.

    If ``progress_dir`` is set, every iteration is checkpointed, and a later call with the same rows and settings
    resumes after the last completed iteration.
    """
    settings = [
        blocks.checksum,
        iterations,
        ridge,
        *(param for initial in initial_models for param in initial),
    ]
    checkpoint = FitCheckpoint(blocks.table.sparkSession, progress_dir, *settings)
    state = checkpoint.load()
    fits = (
        _deserialize_fits(state, len(initial_models))
        if state
        else [MixtureFit(initial, []) for initial in initial_models]
    )
    while fits and len(fits[0].log_likelihoods) < iterations:
        stats_per_model = gmm_e_step(blocks, [fit.model for fit in fits])
        fits = [
            MixtureFit(
                gmm_m_step(model, stats, ridge), [*history, float(stats.log_likelihood)]
            )
            for (model, history), stats in zip(fits, stats_per_model, strict=True)
        ]
        checkpoint.save(len(fits[0].log_likelihoods), _serialize_fits(fits))
    return fits


def gmm_log_likelihood(blocks: CachedBlocks, models: Sequence[Mixture]) -> list[float]:
    """Compute the total log-likelihood of the rows under each mixture in one scan."""
    scorers = [_MixtureScorer(model) for model in models]

    def sum_log_likelihoods(points: np.ndarray) -> Iterator[float]:
        return (scorer.responsibilities(points)[1].sum() for scorer in scorers)

    return [
        float(total) for total in blocks.sum(sum_log_likelihoods, [()] * len(models))
    ]


def gmm_contingency_matrix(
    blocks: CachedBlocks, centers: np.ndarray, model: Mixture
) -> np.ndarray:
    """Count points by nearest centre (rows) and most probable component (columns) in one scan."""
    scorer = _MixtureScorer(model)
    shape = (len(centers), len(model.weights))

    def count_assignments(points: np.ndarray) -> list[np.ndarray]:
        flat_indices = nearest_center(points, centers) * shape[
            1
        ] + scorer.responsibilities(points)[0].argmax(axis=0)
        return [np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(shape)]

    return blocks.sum(count_assignments, [shape])[0].astype(np.int64)


def gaussian_density(df: DataFrame, model: Mixture) -> DataFrame:
    """Add a ``log_densities`` column with each component's unweighted Gaussian log-density."""
    return df.withColumn(
        "log_densities", _score_components(_MixtureScorer(model).log_densities, model)
    )


def gmm_predict_proba(df: DataFrame, model: Mixture) -> DataFrame:
    """Add a ``probabilities`` column with each component's posterior probability."""
    scorer = _MixtureScorer(model)
    return df.withColumn(
        "probabilities",
        _score_components(lambda points: scorer.responsibilities(points)[0], model),
    )


def gmm_predict(df: DataFrame, model: Mixture) -> DataFrame:
    """Add ``probabilities`` and the most probable ``component``, breaking ties by lowest index."""
    return gmm_predict_proba(df, model).withColumn(
        "component", argmax(col("probabilities"))
    )


class _MixtureScorer:
    """A mixture factorised once for scoring. Results have one row per component and one column per point."""

    def __init__(self, model: Mixture):
        factors = _cholesky(model.covariances)
        self.means = model.means
        self.log_weights = np.log(model.weights)[:, None]
        self.whiteners = np.linalg.inv(factors)
        self.log_scales = np.log(np.sqrt(2 * np.pi) * np.linalg.diagonal(factors)).sum(
            axis=1, keepdims=True
        )

    def log_densities(self, points: np.ndarray) -> np.ndarray:
        sq_mahalanobis = np.empty((len(self.means), len(points)))
        for out_row, mean, whitener in zip(
            sq_mahalanobis, self.means, self.whiteners, strict=True
        ):
            whitened = whitener @ (points - mean).T
            np.einsum("ij,ij->j", whitened, whitened, out=out_row)
        return (
            -0.5 * np.fmin(sq_mahalanobis, np.finfo(np.float64).max) - self.log_scales
        )

    def responsibilities(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the responsibilities and each point's log-likelihood."""
        log_joint = self.log_densities(points) + self.log_weights
        max_log_joint = log_joint.max(axis=0)
        scaled_joint = np.exp(log_joint - max_log_joint)
        total = scaled_joint.sum(axis=0)
        return scaled_joint / total, max_log_joint + np.log(total)


def _cholesky(covariances: np.ndarray) -> np.ndarray:
    factors = np.empty_like(covariances)
    for i, covariance in enumerate(covariances):
        singular_error = ModelError(
            f"the covariance of component {i} of {len(covariances)} is singular"
        )
        try:
            factors[i] = np.linalg.cholesky(covariance)
        except np.linalg.LinAlgError as error:
            raise singular_error from error
        if not (
            np.diag(factors[i]) ** 2 > SINGULARITY_TOLERANCE * np.diag(covariance)
        ).all():
            raise singular_error
    return factors


def _score_components(
    score_fn: Callable[[np.ndarray], np.ndarray], model: Mixture
) -> Column:
    width = model.means.shape[1]

    @arrow_udf("array<double>")
    def score_batch(vectors: pa.Array) -> pa.Array:
        return to_vectors(
            score_fn(np.asfortranarray(to_matrix(vectors, width), np.float64)).T
        )

    return score_batch("features")


def _serialize_fits(fits: list[MixtureFit]) -> dict[str, np.ndarray]:
    fit_states = [model._asdict() | {"history": history} for model, history in fits]
    return {
        f"{name}_{i}": value
        for i, fit_state in enumerate(fit_states)
        for name, value in fit_state.items()
    }


def _deserialize_fits(state: dict[str, np.ndarray], n_fits: int) -> list[MixtureFit]:
    return [
        MixtureFit(
            Mixture(*(state[f"{name}_{i}"] for name in Mixture._fields)),
            state[f"history_{i}"].tolist(),
        )
        for i in range(n_fits)
    ]
