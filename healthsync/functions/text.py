"""Text rules: profile decoding, scores, course classes, test stages and status flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_gender(c) -> Column:
    """Profile gender code '1' is Male and '2' Female; anything else is null."""
    c = _c(c)
    return F.when(c == "1", "Male").when(c == "2", "Female")


def unassigned_to_null(c, width: int = 100) -> Column:
    """Null for 'unassigned' in any case, else the first ``width`` characters."""
    c = _c(c)
    return F.when(F.lower(c) == "unassigned", F.lit(None)).otherwise(F.substring(c, 1, width))


def sister_flag(c) -> Column:
    """'YES' when the flag is 1, else 'NO' (also for null or a missing profile)."""
    return F.when(_c(c) == 1, "YES").otherwise("NO")


def percent_score(raw, maximum) -> Column:
    """raw / max * 100 rounded half-up to 2 places in exact decimal, then double.

    Null when max is 0 or either side is null.
    """
    raw, maximum = _c(raw), _c(maximum)
    ratio = F.try_divide(raw * F.lit(100).cast("decimal(3,0)"), maximum)
    return F.round(ratio, 2).cast("double")


def course_category(name) -> Column:
    """MEDICAL if the name holds '-med-' in any case, else MANAGEMENT for '-mgt-', else null."""
    lowered = F.lower(_c(name))
    return (F.when(lowered.contains("-med-"), "MEDICAL")
            .when(lowered.contains("-mgt-"), "MANAGEMENT"))


# A word boundary: the text edge or a character that is not a letter, mark,
# digit or connector. The pre-test word is 'pre' or 'pré', the é either
# precomposed (U+00E9) or 'e' plus a combining acute (U+0301); only its first
# letter may be upper case.
_EDGE = r"[^\p{L}\p{M}\p{Nd}\p{Pc}]"
PRE_TEST_PATTERN = r"(^|" + _EDGE + r")[pP]r(e|\x{e9}|e\x{301})($|" + _EDGE + r")"
POST_TEST_PATTERN = r"(^|" + _EDGE + r")[pP]ost($|" + _EDGE + r")"


def course_stage(item_name) -> Column:
    """PRE_TEST, POST_TEST or null for a grade item name."""
    c = _c(item_name)
    return (F.when(c.rlike(PRE_TEST_PATTERN), "PRE_TEST")
            .when(c.rlike(POST_TEST_PATTERN), "POST_TEST"))


def completion_code(state) -> Column:
    """'1' for any non-zero completion state, '0' for zero or null."""
    s = _c(state)
    return F.when(s.isNotNull() & (s != 0), "1").otherwise("0")


def bool_text(c) -> Column:
    """A boolean as the text 'true' or 'false'; null stays null."""
    c = _c(c)
    return F.when(c, "true").when(~c, "false")


def map_codes(c, mapping: dict, default=None) -> Column:
    """Replace a label by its code from ``mapping``; unmapped or null gives ``default``."""
    c = _c(c)
    default_col = F.lit(default).cast("string")
    if not mapping:
        return default_col
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.when(c.isNotNull(), F.try_element_at(lookup, c)), default_col)


def digits_to_long(c) -> Column:
    """Integer text (optional sign, leading zeros allowed) to long; null otherwise."""
    c = _c(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("long"))


def text_to_double(c) -> Column:
    """Decimal text to double; null when it is not a plain number."""
    c = _c(c)
    return F.when(c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), c.try_cast("double"))


def number_text(c, places: int | None = None) -> Column:
    """A number as payload text: integers plainly, decimals with ``places`` digits."""
    c = _c(c)
    if places is None:
        return c.cast("string")
    return c.cast(f"decimal(38,{places})").cast("string")
