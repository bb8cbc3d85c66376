"""Feature preprocessing, models and evaluation metrics.

A fitted model is a small, immutable set of parameters that can be saved and loaded. Fitting reduces the
training data to fixed-size aggregates on the executors; input rows are never collected to the driver.
"""
