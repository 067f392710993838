"""Runnable jobs: each is a function of (spark, folder) that reads the raw
tables from ``folder`` and returns the job's result as a DataFrame.

Parameters that a scheduled run would pass (the as-of date, program codes,
import options) have defaults here; the library functions underneath take
them explicitly.

Several jobs have a reference SQL statement (``<name>.sql`` beside this
module) that states the same result over the raw tables registered as views
under their own names; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import SparkSession

from healthsync.sources.tables import read_tables

# Date the scheduled jobs treat as today unless told otherwise.
DEFAULT_AS_OF = dt.date(2026, 6, 30)


def tables(spark: SparkSession, folder: str, names=None) -> dict:
    """Raw tables of ``folder`` as lazy DataFrames; starts a fresh lookup cache."""
    from healthsync.sources.metadata import clear_lookup_cache

    clear_lookup_cache()
    return read_tables(spark, folder, names)


# Alphabet and moduli of derived ids, as in healthsync.functions.uid.
_UID_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def _duck_uid(key_text: str) -> str:
    """DuckDB expression of the derived id of a ':'-joined key text."""
    parts = []
    for i in range(11):
        modulus = 52 if i == 0 else 62
        number = f"(('0x' || substr(sha256({key_text}), {4 * i + 1}, 4))::INTEGER % {modulus})"
        parts.append(f"substr('{_UID_ALPHABET}', {number} + 1, 1)")
    return "(" + " || ".join(parts) + ")"


def _expand_uids(text: str) -> str:
    marker = "HASH_UID("
    while marker in text:
        start = text.index(marker)
        depth, i = 1, start + len(marker)
        while depth:
            depth += {"(": 1, ")": -1}.get(text[i], 0)
            i += 1
        inner = text[start + len(marker):i - 1]
        text = text[:start] + _duck_uid(inner) + text[i:]
    return text


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def reference_sql(name: str, **params) -> str:
    """The reference SQL of a job, self-contained, with its parameters filled in.

    ``{{part}}`` includes the shared fragment ``part.sqlpart``; ``HASH_UID(text)``
    expands to the derived-id expression of a key text.
    """
    text = _read(f"{name}.sql")
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        text = text[:start] + _read(text[start + 2:end].strip() + ".sqlpart").rstrip() + text[end + 2:]
    defaults = {"as_of": DEFAULT_AS_OF.isoformat()}
    defaults.update(params)
    for key, value in defaults.items():
        text = text.replace("{" + key + "}", str(value))
    return _expand_uids(text)


def sql_names() -> list[str]:
    """Names of the jobs that have a reference SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
