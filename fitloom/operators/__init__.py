"""Operators that transform DataFrames or fit models on them.

Model operators share one input schema: a unique ``id``, a fixed-length ``features`` array of finite numbers,
and, for supervised models, a ``label``.
"""
