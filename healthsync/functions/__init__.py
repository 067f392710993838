"""Column expressions. Each returns a Column built from Spark's own functions,
so it runs inside generated code on the executors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """A top-level column by its exact name, even when the name holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")
