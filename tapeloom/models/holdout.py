"""Time-based train/test split shared by the forecasting models. The latest two weeks are held out for testing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

TEST_DAYS = 14


def first_test_day(df: DataFrame) -> Column:
    """Return the first of the ``TEST_DAYS`` calendar days that end at the latest ``date`` in ``df``."""
    max_date = df.agg(F.max("date")).first()[0]
    return lit(max_date and max_date - timedelta(days=TEST_DAYS - 1)).cast("date")
