"""Gaussian classifiers (naive Bayes and LDA) fitted from per-class moments."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
    struct,
    var_pop,
    zip_with,
)

from fitloom.errors import ModelError
from fitloom.functions.scalars import array_literal
from fitloom.operators.classifiers.models import (
    MAX_CLASSES,
    Classes,
    LinearModel,
    NaiveBayesModel,
    collect_class_rows,
)
from fitloom.operators.moments import covariance

VARIANCE_SMOOTHING = 1e-9  # Fraction of the largest feature variance that is added to every naive Bayes variance.
SINGULAR_CONDITION = 1e12
ROUNDING_NOISE = 1e-13  # A standard deviation below this fraction of the mean is treated as floating-point error.


def class_moments(train: DataFrame) -> DataFrame:
    """Compute ``(label, dim, n_rows, mean, variance)`` using the population variance. Supports streaming input."""
    exploded_df = train.select("label", posexplode("features").alias("dim", "value"))
    return exploded_df.groupBy("label", "dim").agg(
        count("*").alias("n_rows"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
    )


def gaussian_naive_bayes(
    train: DataFrame, width: int, max_classes: int = MAX_CLASSES
) -> NaiveBayesModel:
    """Fit Gaussian naive Bayes in one scan."""
    return naive_bayes_from_moments(class_moments(train), width, max_classes)


def naive_bayes_from_moments(
    moments_df: DataFrame, width: int, max_classes: int = MAX_CLASSES
) -> NaiveBayesModel:
    """Build a naive Bayes model from :func:`class_moments` output. Variance smoothing allows single-row classes."""
    classes, counts, means, variances = collect_class_moments(
        moments_df, width, max_classes
    )
    priors = counts / counts.sum()
    total_var = priors @ (variances + (means - priors @ means) ** 2)
    if not has_variance(total_var, means).any():
        raise ModelError("no feature varies in the training rows")
    smoothed = variances + VARIANCE_SMOOTHING * total_var.max()
    return NaiveBayesModel(
        classes,
        np.log(priors) - np.log(2 * np.pi * smoothed).sum(axis=1) / 2,
        means,
        smoothed,
    )


def linear_discriminant(
    train: DataFrame, width: int, max_classes: int = MAX_CLASSES
) -> LinearModel:
    """Fit linear discriminant analysis in two scans: class means, then the pooled within-class covariance."""
    classes, counts, means, _ = collect_class_moments(
        class_moments(train), width, max_classes
    )
    class_mean = array_literal(means.tolist(), "array<array<double>>")[
        classes.index(col("label"))
    ]
    centered_df = train.select(
        zip_with("features", class_mean, lambda value, mean: value - mean).alias(
            "features"
        )
    )
    cov_table = (
        covariance(centered_df, width)
        .toArrow()
        .sort_by([("i", "ascending"), ("j", "ascending")])
    )
    scatter = cov_table["cov"].to_numpy().reshape(width, width) * (counts.sum() - 1)
    pooled_cov = scatter / max(counts.sum() - len(counts), 1)
    stds = np.sqrt(np.diag(pooled_cov))
    if (
        not has_variance(stds**2, means).all()
        or np.linalg.cond(pooled_cov / np.outer(stds, stds)) > SINGULAR_CONDITION
    ):
        raise ModelError("the pooled covariance of the training rows is singular")
    weights = np.linalg.solve(pooled_cov, means.T).T
    return LinearModel(
        classes,
        np.log(counts / counts.sum()) - (weights * means).sum(axis=1) / 2,
        weights,
    )


def collect_class_moments(
    moments_df: DataFrame, width: int, max_classes: int
) -> tuple[Classes, np.ndarray, np.ndarray, np.ndarray]:
    """Collect :func:`class_moments` output to the driver as ``(classes, counts, means, variances)``."""
    sorted_moments = sort_array(
        collect_list(struct("dim", "n_rows", "mean", "variance"))
    )
    agg_exprs = [
        sorted_moments[name].alias(name) for name in ("n_rows", "mean", "variance")
    ]
    classes, stats = collect_class_rows(
        moments_df.groupBy("label").agg(*agg_exprs), max_classes
    )
    if stats["mean"].shape[1] != width or not np.isfinite(stats["variance"]).all():
        raise ModelError(
            f"every training vector must hold exactly {width} finite numbers"
        )
    return classes, stats["n_rows"][:, 0], stats["mean"], stats["variance"]


def has_variance(variances: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the features whose variance exceeds floating-point rounding error."""
    return variances > (ROUNDING_NOISE * np.abs(means).max(axis=0)) ** 2
