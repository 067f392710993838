"""Stable 11-character system ids derived from a namespace and a natural key.

An id is 11 characters from A-Z, a-z, 0-9 and starts with a letter. It is
built from the SHA-256 hex digest of ``namespace:key1:key2...`` (null keys
written as \\N): character i (0 to 10) is hex digits 4i..4i+3 read as a
number, modulo 62 (52 for the first, so it is a letter), used as an index into
the alphabet. The same key always gives the same id, so a retried task or a
rerun plan produces the ids it produced before.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alphabet of system ids: upper-case letters, lower-case letters, digits.
UID_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
NULL_KEY = "\\N"


def key_text(*keys) -> Column:
    """Keys joined by ':' as text, null keys written as \\N."""
    parts = []
    for k in keys:
        c = F.col(k) if isinstance(k, str) else k
        parts.append(F.coalesce(c.cast("string"), F.lit(NULL_KEY)))
    return F.concat_ws(":", *parts)


def hash_uid(namespace: str | Column, *keys) -> Column:
    """The derived id of a namespace and natural key."""
    ns = F.lit(namespace) if isinstance(namespace, str) else namespace
    digest = F.sha2(F.concat_ws(":", ns, key_text(*keys)), 256)
    chars = []
    for i in range(11):
        number = F.conv(F.substring(digest, 4 * i + 1, 4), 16, 10).cast("int")
        index = number % F.lit(52 if i == 0 else 62)
        chars.append(F.substring(F.lit(UID_ALPHABET), index + 1, 1))
    return F.concat(*chars)


def assign_uid(existing, namespace: str, *keys) -> Column:
    """Keep an existing id unless it is null or empty; otherwise derive one."""
    e = F.col(existing) if isinstance(existing, str) else existing
    return F.coalesce(F.nullif(e, F.lit("")), hash_uid(namespace, *keys))
