"""Lookups over the health system's metadata table.

Metadata rows (programs, attributes, data elements, option sets, org-unit
groups, datasets, relay sources) number in the hundreds and do not grow with
the data. Code-to-id maps that shape a query (which column holds which
attribute) are read to the driver once; membership lists
that filter facts (org units of a program) stay DataFrames and are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def clear_lookup_cache() -> None:
    """Forget collected lookups; jobs call this when they start reading tables."""
    _INDEX.clear()


def of_kind(meta: DataFrame, kind: str) -> DataFrame:
    """Metadata rows of one kind."""
    return meta.where(F.col("kind") == kind)


# Kinds whose rows are read to the driver as lookups. Org-unit rows and the
# org-unit and member lists of programs, groups and datasets stay in Spark.
LOOKUP_KINDS = ("program", "program_stage", "tracked_entity_type", "attribute", "data_element",
                "category_option_combo", "option_set", "relay_source", "dataset", "org_unit_group")


_INDEX: dict = {}


def index(meta: DataFrame) -> list:
    """Lookup-sized metadata rows (uid, kind, code, name, parent, program_type,
    options, list lengths), read in one job and shared by every lookup made
    with the same metadata DataFrame; a new read of the table reads them anew."""
    held = _INDEX.get(id(meta))
    if held is not None and held[0] is meta:
        return held[1]
    rows = meta.where(F.col("kind").isin(*LOOKUP_KINDS)).select(
        "uid", "kind", "code", "name", "parent", "program_type", "options",
        F.coalesce(F.size("org_units"), F.lit(0)).alias("n_org_units"),
        F.coalesce(F.size("members"), F.lit(0)).alias("n_members"))
    found = rows.collect()
    if len(_INDEX) > 64:
        _INDEX.clear()
    _INDEX[id(meta)] = (meta, found)
    return found


def rows_of(meta: DataFrame, kind: str, code: str | None = None) -> list:
    """Index rows of one kind (and code)."""
    return [r for r in index(meta) if r["kind"] == kind and (code is None or r["code"] == code)]


def uid_of(meta: DataFrame, kind: str, code: str | None = None) -> str:
    """The uid of the single metadata row of ``kind`` (and ``code``)."""
    found = rows_of(meta, kind, code)
    if len(found) != 1:
        raise LookupError(f"expected one {kind} {code or ''}, found {len(found)}")
    return found[0]["uid"]


def codes(meta: DataFrame, kind: str) -> dict[str, str]:
    """code -> uid for every row of ``kind`` with a code."""
    rows = [r for r in rows_of(meta, kind) if r["code"] is not None]
    return {r["code"]: r["uid"] for r in sorted(rows, key=lambda r: (r["code"], r["uid"]))}


def attribute_uids(meta: DataFrame, fields) -> dict[str, str]:
    """Profile field -> attribute uid, for the fields the metadata defines."""
    by_code = codes(meta, "attribute")
    return {f: by_code[f] for f in fields if f in by_code}


def element_uids(meta: DataFrame, prefix: str, fields) -> dict[str, str]:
    """Field -> data element uid for elements coded ``<prefix><FIELD>``."""
    by_code = codes(meta, "data_element")
    out = {}
    for field in fields:
        code = prefix + field.upper()
        if code in by_code:
            out[field] = by_code[code]
    return out


def element_names(meta: DataFrame, uids) -> dict[str, str]:
    """Display name of each known data element among ``uids``."""
    wanted = set(uids)
    return {r["uid"]: r["name"] for r in rows_of(meta, "data_element") if r["uid"] in wanted}


def option_map(meta: DataFrame, option_set_code: str, key: str = "name", value: str = "code") -> dict:
    """Option ``key`` -> option ``value`` of one option set; a repeated key keeps its last option."""
    out = {}
    for row in sorted(rows_of(meta, "option_set", option_set_code), key=lambda r: r["uid"]):
        for option in row["options"] or []:
            if option[key] is not None:
                out[option[key]] = option[value]
    return out


def program_org_units(meta: DataFrame, program_code: str) -> DataFrame:
    """Org units assigned to a program, as column ``org_unit``. Repeats are
    kept: semi and anti joins ignore them, and callers that need distinct
    units ask for them, so no shuffle is spent here."""
    prog = of_kind(meta, "program").where(F.col("code") == program_code)
    units = prog.select(F.explode("org_units").alias("org_unit"))
    return units


def members(meta: DataFrame, kinds=("program", "org_unit_group", "dataset")) -> DataFrame:
    """Org units of each program, org-unit group and dataset as (scope_id, kind, org_unit).

    Repeated entries collapse; null or empty lists contribute nothing.
    """
    return (meta.where(F.col("kind").isin(*kinds))
            .select(F.col("uid").alias("scope_id"), "kind", F.explode("org_units").alias("org_unit"))
            .distinct())


def names(meta: DataFrame, kind: str, uid_alias: str, name_alias: str) -> DataFrame:
    """(uid, name) of one kind, renamed for a join."""
    return of_kind(meta, kind).select(F.col("uid").alias(uid_alias), F.col("name").alias(name_alias))


def option_rows(meta: DataFrame) -> DataFrame:
    """One row per option of every option set, repeats kept."""
    return (of_kind(meta, "option_set")
            .select(F.col("code").alias("option_set"), F.col("uid").alias("option_set_id"),
                    F.explode("options").alias("o"))
            .select("option_set", "option_set_id", F.col("o.id").alias("uid"),
                    F.col("o.code").alias("code"), F.col("o.name").alias("name")))
