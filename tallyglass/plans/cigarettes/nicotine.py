"""OLS regressions of nicotine on tar and carbon monoxide for king-size and menthol cigarettes."""

from pyspark.sql import DataFrame, SparkSession

from tallyglass.models import ols
from tallyglass.sources.tables import Table

CIGARETTE_TESTS = Table(
    "cigarette_tests",
    "test_id bigint, kg_tar double, kg_nic double, kg_co double, mn_tar double, mn_nic double, mn_co double, "
    "fl_tar double, fl_nic double, fl_co double",
)
FORMULAS = {"kg": "kg_nic ~ kg_tar + kg_co", "mn": "mn_nic ~ mn_tar + mn_co"}


def nicotine_ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regression's coefficients, with standard errors, t-tests and confidence intervals."""
    return ols.build_coefficient_table(
        spark, ols.fit_formulas(CIGARETTE_TESTS.read(spark, data_dir), FORMULAS)
    )


def nicotine_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regression's fit statistics: sums of squares, R-squared, adjusted R-squared and the F-test."""
    return ols.build_fit_summary(
        spark, ols.fit_formulas(CIGARETTE_TESTS.read(spark, data_dir), FORMULAS)
    )
