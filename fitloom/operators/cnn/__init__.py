"""A CNN for binary image classification, with data-parallel training and inference on Spark."""

__all__ = []
