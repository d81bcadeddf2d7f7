"""Single-process reference implementations, written from the algorithms' definitions, to validate the Spark jobs."""

from collections import Counter
from fractions import Fraction
from math import floor

import numpy as np


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.stack(
        [((points.astype(float) - target) ** 2).sum(axis=1) for target in targets],
        axis=1,
    )


def lloyd(points: np.ndarray, initial_centers: np.ndarray, max_iterations: int = 300):
    """Run k-means and return the final centers, each point's cluster and squared distance, and the iteration count."""
    centers = initial_centers.astype(float)
    previous_assignments = None
    n_iterations = 0
    while n_iterations < max_iterations:
        assignments = squared_distances(points, centers).argmin(axis=1)
        n_iterations = n_iterations + 1
        if (
            previous_assignments is not None
            and (assignments == previous_assignments).all()
        ):
            break
        previous_assignments = assignments
        for cluster in np.unique(assignments):
            members = points[assignments == cluster]
            centers[cluster] = members[0] + (members - members[0]).mean(axis=0)
    sq_distances = squared_distances(points, centers)
    return centers, sq_distances.argmin(axis=1), sq_distances.min(axis=1), n_iterations


def log_densities(
    points: np.ndarray, means: np.ndarray, covariances: np.ndarray
) -> np.ndarray:
    columns = [
        ((points - mean) @ np.linalg.inv(cov) * (points - mean)).sum(axis=1)
        + np.linalg.slogdet(2 * np.pi * cov)[1]
        for mean, cov in zip(means, covariances, strict=True)
    ]
    return -np.stack(columns, axis=1) / 2


def responsibilities(points: np.ndarray, model) -> tuple[np.ndarray, float]:
    """Return each point's component responsibilities and the total log-likelihood."""
    log_joint = log_densities(points, *model[1:]) + np.log(model[0])
    log_likelihoods = np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
    return np.exp(log_joint - log_likelihoods), log_likelihoods.sum()


def em(points: np.ndarray, model, iterations: int, ridge: float = 0.0):
    for _ in range(iterations):
        posteriors = responsibilities(points, model)[0].T
        means = [
            np.average(points, axis=0, weights=posterior) for posterior in posteriors
        ]
        covariances = [
            np.cov(points.T, aweights=posterior, ddof=0)
            + ridge * np.eye(points.shape[1])
            for posterior in posteriors
        ]
        model = posteriors.mean(axis=1), np.array(means), np.array(covariances)
    return model


def nearest(
    queries: np.ndarray, corpus: np.ndarray, k: int, decimals: int | None = None
):
    """Return the row indices and squared distances of the k nearest neighbors, breaking ties by lowest index."""
    sq_distances = squared_distances(corpus, queries).T
    sq_distances = sq_distances if decimals is None else sq_distances.round(decimals)
    indices = np.argsort(sq_distances, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(sq_distances, indices, axis=1)


def majority_vote(labels) -> str:
    return Counter(labels).most_common(1)[0][0]


def discriminant_scores(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray
) -> tuple[list[str], np.ndarray]:
    classes = sorted(set(labels.tolist()))
    groups = [train[labels == label] for label in classes]
    scatter = sum(
        (group - group.mean(axis=0)).T @ (group - group.mean(axis=0))
        for group in groups
    )
    pooled_covariance = scatter / (len(train) - len(classes))
    log_likelihoods = log_densities(
        test,
        [group.mean(axis=0) for group in groups],
        [pooled_covariance] * len(classes),
    )
    return classes, log_likelihoods + np.log([len(group) for group in groups])


def naive_bayes_scores(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray
) -> tuple[list[str], np.ndarray]:
    classes = sorted(set(labels.tolist()))
    groups = [train[labels == label] for label in classes]
    covariances = [
        np.diag(group.var(axis=0) + 1e-9 * train.var(axis=0).max()) for group in groups
    ]
    log_likelihoods = log_densities(
        test, [group.mean(axis=0) for group in groups], covariances
    )
    return classes, log_likelihoods + np.log([len(group) for group in groups])


def resize_bilinear(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize by bilinear interpolation, using two integer-valued weight matrices so float64 products are exact."""

    def build_weights(source_size: int, target_size: int) -> np.ndarray:
        matrix = np.zeros((target_size, source_size))
        for i in range(target_size):
            position = (i + Fraction(1, 2)) * source_size / target_size - Fraction(1, 2)
            for tap in (floor(position), floor(position) + 1):
                matrix[i, min(max(tap, 0), source_size - 1)] += int(
                    (1 - abs(position - tap)) * 2 * target_size
                )
        return matrix

    channels = (
        build_weights(image.shape[0], height)
        @ image.transpose(2, 0, 1).astype(float)
        @ build_weights(image.shape[1], width).T
    )
    return (
        (channels.transpose(1, 2, 0) + 2 * height * width) // (4 * height * width)
    ).astype(np.uint8)


def forward_pass(
    layers: list[tuple[np.ndarray, np.ndarray]], image: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the flattened convolutional features and the output logit for one image."""
    activations = image.astype(float)
    for kernel, bias in (layer for layer in layers if layer[0].ndim == 4):
        height, width = activations.shape[0] - 2, activations.shape[1] - 2
        taps = (
            activations[i : i + height, j : j + width] @ kernel[i, j].astype(float)
            for i, j in np.ndindex(3, 3)
        )
        activations = np.maximum(sum(taps) + bias, 0)[
            : height // 2 * 2, : width // 2 * 2
        ]
        activations = activations.reshape(height // 2, 2, width // 2, 2, -1).max(
            axis=(1, 3)
        )
    features = activations = activations.ravel()
    for kernel, bias in (layer for layer in layers if layer[0].ndim == 2):
        output = activations @ kernel + bias
        activations = np.maximum(output, 0)
    return features, output.item()
