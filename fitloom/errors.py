"""Custom exceptions and warnings raised by jobs."""


class DataError(ValueError):
    """The input data violates a validation rule requested by the caller."""


class ModelError(ValueError):
    """A saved model is malformed, or a model cannot be fitted from the data."""


class ConvergenceWarning(UserWarning):
    """Fitting reached the iteration limit before converging, so the model may be inaccurate."""
