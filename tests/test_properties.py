"""Randomized checks of the pair pivot and derived ids against plain Python."""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from healthsync.functions.pairs import last_value
from healthsync.functions.uid import UID_ALPHABET, hash_uid

KEYS = ["a", "b", "c", None]
pairs = st.lists(st.tuples(st.sampled_from(KEYS), st.one_of(st.none(), st.text(max_size=4))), max_size=6)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), pairs), min_size=1, max_size=20))
def test_last_value_matches_python(spark, rows):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)],
                               "i int, l array<struct<k:string,value:string>>")
    got = {r["i"]: (r["a"], r["b"]) for r in
           df.select("i", last_value("l", "k", "a").alias("a"), last_value("l", "k", "b").alias("b")).collect()}
    for i, r in enumerate(rows):
        want = {}
        for k, v in r or []:
            if k is not None:
                want[k] = v
        assert got[i] == (want.get("a"), want.get("b"))


def python_uid(text: str) -> str:
    digest = hashlib.sha256(text.encode("utf-8")).hexdigest()
    return "".join(UID_ALPHABET[int(digest[4 * i:4 * i + 4], 16) % (52 if i == 0 else 62)] for i in range(11))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-10**12, 10**12)),
                          st.one_of(st.none(), st.text(max_size=8))), min_size=1, max_size=15))
def test_hash_uid_matches_python(spark, keys):
    df = spark.createDataFrame(keys, "n long, s string")
    got = [r["u"] for r in df.select(hash_uid("event", "n", "s").alias("u")).collect()]
    for (n, s), u in zip(keys, got):
        text = "event:" + ("\\N" if n is None else str(n)) + ":" + ("\\N" if s is None else s)
        assert u == python_uid(text)
        assert len(u) == 11 and u[0].isalpha()
