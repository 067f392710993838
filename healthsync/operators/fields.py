"""Row and column hygiene: required fields, schema conforming, test categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthsync.config import TEST_CATEGORY_ID
from healthsync.functions import col


def require_fields(df: DataFrame, cols, allow_empty: bool = True) -> DataFrame:
    """Rows where every column in ``cols`` is present.

    With ``allow_empty=False`` an empty text counts as missing too, as it
    does for ids a payload must carry.
    """
    keep = F.lit(True)
    for name in cols:
        c = col(name)
        present = c.isNotNull()
        if not allow_empty and isinstance(df.schema[name].dataType, T.StringType):
            present = present & (c != "")
        keep = keep & present
    return df.where(keep)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly the columns of ``schema``, in its order and types.

    Known columns are cast (strictly: a value that does not fit fails the
    job instead of turning into null), absent ones are added as typed nulls
    and unknown ones are dropped.
    """
    present = set(df.columns)
    out = []
    for field in schema.fields:
        if field.name in present:
            out.append(col(field.name).cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)


def exclude_category(df: DataFrame, column: str = "module", category: int = TEST_CATEGORY_ID) -> DataFrame:
    """Drop rows of the test category; rows without a category are dropped too."""
    return df.where(col(column).isNotNull() & (col(column) != category))
