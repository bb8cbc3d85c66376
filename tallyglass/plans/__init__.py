"""Ready-made analyses, one package per data set.

Each query is a function of a session and a data folder that returns a DataFrame. A job that also stores
something takes an optional ``out_dir``. Where SQL can state a query's result, a file named after the
function lies beside it, in DuckDB's dialect, and the tests hold the two to the same answer.
"""
