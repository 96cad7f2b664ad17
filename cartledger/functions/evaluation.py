"""Helpers to control how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive ``expression`` so it is evaluated once per row. Use in ``withColumn``.

    Otherwise the optimizer inlines the expression into every filter that references the column.
    """
    return explode(array(expression))
