"""Nearest-neighbour joins and classification between tables of any size."""

from fitloom.operators.neighbors.search import (
    approximate_neighbors,
    knn_join,
    nearest_neighbors,
    neighbor_rows,
)
from fitloom.operators.neighbors.voting import (
    knn_accuracy_sweep,
    knn_classify,
    majority_vote,
)

__all__ = [
    "approximate_neighbors",
    "knn_classify",
    "majority_vote",
    "nearest_neighbors",
    "neighbor_rows",
]
