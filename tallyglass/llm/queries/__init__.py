"""Predefined jobs over a data directory: ``tables`` reads it, and ``reports`` and ``stages`` apply the operators."""
