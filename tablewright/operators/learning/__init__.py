"""Supervised learning with MLlib: preprocessing, estimators, ensembles, validation and hyperparameter tuning.

Estimators read the vector column ``features`` and the column ``label``. Validation reads the
``split`` and ``fold`` columns that :mod:`tablewright.operators.splits` adds.
"""
