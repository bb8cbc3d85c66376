"""Evaluation metrics, returned as single-row DataFrames. Rows missing the actual or predicted value are ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, least, try_divide, var_pop, when

from tallyglass.functions.columns import as_column
from tallyglass.operators.nulls import with_keys


def accuracy(
    df: DataFrame,
    actual: str,
    predicted: str = "predicted",
    output_column: str = "accuracy",
) -> DataFrame:
    """Compute the fraction of correct predictions, or null if there are no rows."""
    is_correct = (as_column(actual) == as_column(predicted)).cast("int")
    return with_keys(df, [actual, predicted]).agg(avg(is_correct).alias(output_column))


def regression_metrics(
    df: DataFrame, actual: str, predicted: str = "predicted"
) -> DataFrame:
    """Compute ``mse``, ``r2`` and the shared axis range for a predicted-versus-actual plot.

    ``r2`` is null if the actual values are all equal.
    """
    aggregates = regression_aggregates(
        as_column(actual).cast("double"), as_column(predicted)
    )
    return with_keys(df, [actual, predicted]).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def regression_aggregates(actual: Column, predicted: Column) -> dict[str, Column]:
    """Build the aggregates for ``regression_metrics``. In each row, the inputs must be both null or both numeric."""
    mse = avg((actual - predicted) ** 2)
    return {
        "mse": mse,
        "r2": 1 - try_divide(mse, when(F.min(actual) < F.max(actual), var_pop(actual))),
        "axis_min": F.min(least(actual, predicted)),
        "axis_max": F.max(greatest(actual, predicted)),
    }
