"""Id/value lists: pivot them to named columns and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_value(array_col: str, key_field: str, key: str, value_field: str = "value") -> Column:
    """Value of the last entry whose ``key_field`` equals ``key``; null when none.

    A repeated id resolves to its last entry, unknown ids are never read, and
    an empty or null list gives null. Pure array expressions, so no shuffle.
    """
    matches = F.filter(F.col(array_col), lambda x: x[key_field] == F.lit(key))
    return F.try_element_at(matches, F.lit(-1))[value_field]


def pivot_pairs(array_col: str, mapping: dict, key_field: str, value_field: str = "value") -> list[Column]:
    """One column per ``{output name: id}`` entry of ``mapping``."""
    return [last_value(array_col, key_field, key, value_field).alias(name) for name, key in mapping.items()]


def unpivot_pairs(columns: list[tuple[str, Column]], key_field: str, value_field: str = "value",
                  extra: dict | None = None) -> Column:
    """Columns to an id/value list in the given order, skipping null values.

    ``columns`` holds (id, text value) pairs; ``extra`` adds constant fields to
    each entry, such as who stored the value.
    """
    extra = extra or {}
    entries = []
    for key, value in columns:
        fields = [F.lit(v).cast("string").alias(k) for k, v in extra.items()]
        fields += [F.lit(key).alias(key_field), value.cast("string").alias(value_field)]
        entries.append(F.struct(*fields))
    if not entries:
        return F.array()
    return F.filter(F.array(*entries), lambda e: e[value_field].isNotNull())


def is_digits_long(c) -> Column:
    """True when the text is ASCII digits only and fits a long."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(r"\A[0-9]+\z") & c.try_cast("long").isNotNull()
