"""Dump sync: bring the dictionary in line with a full registry dump, matching on registry IDs.

The job runs in the order the dictionary's maintainers defined:

1. concept flags of known concepts (strict flag reading);
2. languages and organizations named by known rows, then the entries of known concepts: missing
   terms, definitions and abbreviations are inserted and flag changes of stored entries staged;
3. staged flags applied (staged text never is);
4. languages, organizations and concept types named by new rows, then new concepts and their
   terms, definitions and abbreviations (lenient flag reading).

A dump row is *known* when its concept ID equals a stored concept's registry ID, else *new*.
Every step is a join or an aggregation over whole tables; intermediate results with several
consumers are materialized once, and surrogate keys come from :func:`assign_ids`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.flags import lenient_flag, strict_flag
from termweave.functions.text import non_empty, with_tsvector
from termweave.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from termweave.operators.keys import assign_ids, first_per_key, max_id, unique_lookup
from termweave.operators.update import update_from
from termweave.plans.common import accepted_dump, count_rows, load, ts_lit, union_all
from termweave.sources.tables import read_dump_table
from termweave.sources.validate import ACCEPTED_DUMP_CTE, validate_dump
from termweave.session import RUN_TS, materialize, scratch_store, side_by_side
from termweave.sources import publish
from termweave.sources.schemas import ENTRIES_SCHEMA, USED_DUMP_COLUMNS
from termweave.sources.tables import Dictionary

# Owner roles in the order they are consulted: the first role naming an organization ID names it.
ROLES = ("term", "definition", "abbreviation")

ENTRY_COLUMNS = [f.name for f in ENTRIES_SCHEMA.fields]

CONTENTS = tuple(f"{cls}_content" for cls in ROLES)
#: The texts of a dump row, which make up most of its size.  No step decides by them.
TEXTS = (*CONTENTS, "term_originator_reference", "definition_originator_reference", "abbreviation_originator_ref")


# --------------------------------------------------------------------------- split


def known_rows(dump: DataFrame, concepts: DataFrame) -> DataFrame:
    """Dump rows whose concept ID equals a stored concept's registry ID, with ``id_concept``.

    A registry ID stored on two concepts gives two rows; a null concept ID matches nothing.
    """
    keys = concepts.select(F.col("ext_id").alias("concept_id"), F.col("id").alias("id_concept"))
    return dump.join(keys, "concept_id")


def new_rows(dump: DataFrame, concepts: DataFrame) -> DataFrame:
    """Dump rows whose concept ID is null or equals no stored registry ID."""
    return dump.join(concepts.select(F.col("ext_id").alias("concept_id")), "concept_id", "left_anti")


def with_stored_entries(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Dump rows with the id and flag of the stored entry of each class with the same registry ID; several matches multiply rows."""
    for cls in ROLES:
        stored = entries.where(F.col("terminology_class") == cls).select(
            F.col("ext_id").alias(f"{cls}_id"),
            F.col("id").alias(f"stored_{cls}_id"),
            F.col("is_deprecated").alias(f"stored_{cls}_flag"),
        )
        rows = rows.join(stored, f"{cls}_id", "left")
    return rows


def match_stored(dump: DataFrame, d: Dictionary) -> tuple[DataFrame, DataFrame]:
    """Split accepted dump rows into known and new ones, each known row with what the dictionary holds of it.

    Known rows get ``id_concept`` and, per class, ``stored_<class>_id`` and ``stored_<class>_flag`` of the entry with the same
    registry ID, null if there is none; several matches multiply rows.  Only registry IDs take part in the matching.  The
    texts join once, by the row's term ID, which is unique among accepted rows, and the result is written out.
    """
    links = with_stored_entries(known_rows(dump.select("concept_id", *[f"{cls}_id" for cls in ROLES]), d.concepts), d.terminologicals)
    matches = [c for c in links.columns if c == "id_concept" or c.startswith("stored_")]
    rows = materialize(dump.join(links.select("term_id", *matches), "term_id", "left"))
    known = F.col("id_concept").isNotNull()
    return rows.where(known), rows.where(~known).drop(*matches)


def match_counts(dump: DataFrame, d: Dictionary) -> tuple[DataFrame, DataFrame]:
    """Split accepted dump rows into known and new ones, each known row with how much the dictionary holds of it.

    Known rows get ``id_concept`` and, per class, the number of entries with the same registry ID: ``stored_<class>_entries``
    and, of these, ``stored_<class>_live`` and ``stored_<class>_deprecated``, null if there are none.  A definition on k dump
    rows and on k entries so costs k rows; :func:`match_stored` gives k² for it.  Only registry IDs take part in the matching, and
    the texts join once.
    """
    kinds = ("entries", "live", "deprecated")
    stored = d.terminologicals.where(F.col("ext_id").isNotNull()).groupBy("terminology_class", "ext_id").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(~F.col("is_deprecated")).alias("live"), F.count_if("is_deprecated").alias("deprecated")
    )
    ids = F.array(*[F.struct(F.lit(cls).alias("terminology_class"), F.col(f"{cls}_id").alias("ext_id")) for cls in ROLES])
    links = known_rows(dump.select("concept_id", *[f"{cls}_id" for cls in ROLES]), d.concepts)
    # every row has a term ID, so none is lost here
    items = links.select("term_id", "id_concept", F.explode(ids).alias("item")).select("term_id", "id_concept", "item.*").where(F.col("ext_id").isNotNull())
    counts = [F.sum(F.when(F.col("terminology_class") == cls, F.col(kind))).alias(f"stored_{cls}_{kind}") for cls in ROLES for kind in kinds]
    matches = items.join(stored, ["terminology_class", "ext_id"], "left").repartition("term_id").groupBy("term_id", "id_concept").agg(*counts)
    rows = materialize(dump.join(matches, "term_id", "left"))
    known = F.col("id_concept").isNotNull()
    return rows.where(known), rows.where(~known).drop(*[c for c in matches.columns if c != "term_id"])


# --------------------------------------------------------------------------- step 1


def concept_flag_changes(concepts: DataFrame, dump: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Known concepts whose stored flag differs from a strict reading of their dump flags.

    Distinct (concept, flag) pairs are taken before the join, so a concept with many dump rows
    costs one row.  A null stored flag never changes; when a concept's rows disagree, the value
    that differs from the stored one wins.  Columns: id, ext_id, is_deprecated, updated_at.
    """
    pairs = (
        dump.where(F.col("concept_id").isNotNull())
        .select("concept_id", "concept_is_deprecated")
        .distinct()
        .withColumn("incoming", strict_flag(F.col("concept_is_deprecated")))
        .where(F.col("incoming").isNotNull())
        .select("concept_id", "incoming")
        .distinct()
    )
    stored = concepts.select("id", F.col("ext_id").alias("concept_id"), F.col("is_deprecated").alias("stored"))
    differing = pairs.join(stored, "concept_id").where(
        F.col("stored").isNotNull() & (F.col("incoming") != F.col("stored"))
    )
    return differing.groupBy("id", F.col("concept_id").alias("ext_id")).agg(
        F.max("incoming").alias("is_deprecated")
    ).select("id", "ext_id", "is_deprecated", ts_lit(run_ts).alias("updated_at"))


def apply_concept_flags(concepts: DataFrame, changes: DataFrame) -> DataFrame:
    return update_from(concepts, changes.select("id", "is_deprecated", "updated_at"), "id", ["is_deprecated", "updated_at"])


# --------------------------------------------------------------------------- dimensions


def missing_languages(languages: DataFrame, rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Languages named by ``rows`` with a non-empty registry ID that no stored language carries.

    One row per distinct (ID, code, country, name), so two spellings of one ID give two rows.
    Ids are numbered above the highest stored id.
    """
    cand = (
        rows.select(
            F.col("language_id").alias("ext_id"),
            F.col("language_code").alias("code"),
            "country_code",
            F.col("language_name").alias("name"),
        )
        .where(non_empty(F.col("ext_id")))
        .distinct()
        .join(languages.select("ext_id"), "ext_id", "left_anti")
    )
    numbered, _ = assign_ids(cand.orderBy("ext_id", "code", "country_code", "name"), max_id(languages))
    stamp = ts_lit(run_ts)
    return numbered.select(
        "id", "ext_id", "code", "country_code", "name", F.col("name").alias("description"),
        stamp.alias("created_at"), stamp.alias("updated_at"),
    )


def organization_offers(rows: DataFrame) -> DataFrame:
    """(role rank, organization ID, name) offered by the three owner roles of ``rows``, distinct."""
    offers = [
        rows.select(
            F.lit(rank).alias("role"),
            F.col(f"{role}_organization_id").alias("ext_id"),
            F.col(f"{role}_organization_name").alias("name"),
        )
        for rank, role in enumerate(ROLES, start=1)
    ]
    return union_all(offers).where(non_empty(F.col("ext_id"))).distinct()


def missing_organizations(organizations: DataFrame, rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Organizations named as owners by ``rows`` whose ID no stored organization carries.

    For each ID only the (ID, name) pairs of the first role offering it are inserted.
    """
    offers = organization_offers(rows).join(organizations.select("ext_id"), "ext_id", "left_anti")
    first_role = offers.groupBy("ext_id").agg(F.min("role").alias("role"))
    chosen = offers.join(first_role, ["ext_id", "role"]).select("ext_id", "name").distinct()
    numbered, _ = assign_ids(chosen.orderBy("ext_id", "name"), max_id(organizations))
    stamp = ts_lit(run_ts)
    return numbered.select(
        "id", "ext_id", "name", F.lit(None).cast("string").alias("mail_address"),
        stamp.alias("created_at"), stamp.alias("updated_at"),
    )


def next_type_code(concept_types: DataFrame) -> str | None:
    """Highest stored code read as an integer, plus one, padded (or cut) to two characters."""
    top = concept_types.agg(F.max(F.expr("try_cast(code AS INT)"))).first()[0]
    if top is None:
        return None
    text = str(int(top) + 1)
    return text.rjust(2, "0")[:2]


def missing_concept_types(concept_types: DataFrame, rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Concept types named by ``rows`` whose non-empty ID is not stored; all share the next code."""
    cand = (
        rows.select(F.col("concept_type_id").alias("ext_id"), F.col("concept_type_name").alias("name"))
        .where(non_empty(F.col("ext_id")))
        .distinct()
        .join(concept_types.select("ext_id"), "ext_id", "left_anti")
    )
    numbered, _ = assign_ids(cand.orderBy("ext_id", "name"), max_id(concept_types))
    stamp = ts_lit(run_ts)
    return numbered.select(
        "id", "ext_id", "name", F.lit(None).cast("string").alias("definition"),
        F.lit(next_type_code(concept_types)).cast("string").alias("code"),
        stamp.alias("created_at"), stamp.alias("updated_at"),
    )


def _add(table: DataFrame, rows: DataFrame) -> DataFrame:
    return table.unionByName(rows.select(table.columns))


# --------------------------------------------------------------------------- step 2: known rows


def _org_keys(organizations: DataFrame) -> DataFrame:
    return bounded_broadcast(organizations.select("ext_id", "id"))


def resolve_known(known: DataFrame, d: Dictionary) -> DataFrame:
    """Attach the keys of languages and owners to known rows (see :func:`match_stored`).

    The language is required (rows without one are dropped); the three owners are optional.  Several matches multiply rows.
    """
    langs = bounded_broadcast(d.languages.select(F.col("ext_id").alias("language_id"), F.col("id").alias("language_key")))
    out = known.join(langs, "language_id")
    orgs = _org_keys(d.organizations)
    for role in ROLES:
        out = out.join(
            orgs.select(F.col("ext_id").alias(f"{role}_organization_id"), F.col("id").alias(f"{role}_org_key")),
            f"{role}_organization_id",
            "left",
        )
    return out


def _key_lists(table: DataFrame) -> DataFrame:
    return bounded_broadcast(table.where(F.col("ext_id").isNotNull()).groupBy("ext_id").agg(F.collect_list("id").alias("_keys")))


def with_keys(rows: DataFrame, d: Dictionary) -> DataFrame:
    """Dump rows with the keys of all languages and of each role's owners they match, as arrays.

    Rows without a language are dropped.  Columns: ``languages`` and ``<role>_owners`` (null if there are none).
    """
    out = rows.join(_key_lists(d.languages).select(F.col("ext_id").alias("language_id"), F.col("_keys").alias("languages")), "language_id")
    orgs = _key_lists(d.organizations)
    for role in ROLES:
        owner = f"{role}_organization_id"
        out = out.join(orgs.select(F.col("ext_id").alias(owner), F.col("_keys").alias(f"{role}_owners")), owner, "left")
    return out


def repeats(*leave_out: str, new: bool = False) -> Column:
    """How many rows of :func:`resolve_known` a known row stands for, or of :func:`resolve_new` a new one, leaving out the matches named."""
    matches = {"languages": F.array_size("languages")}
    matches |= {f"{role}_owners": F.array_size(f"{role}_owners") for role in ROLES}
    matches |= {"types": F.array_size("types")} if new else {f"stored_{cls}_entries": F.col(f"stored_{cls}_entries") for cls in ROLES}
    product = F.lit(1).cast("long")
    for name, number in matches.items():
        if name not in leave_out:
            product = product * F.coalesce(number, F.lit(1))
    return product


def repeat_rows(rows: DataFrame, times: Column) -> DataFrame:
    """Each row as many times as ``times`` says, which is at least 1."""
    return rows.withColumn("_repeat", F.explode(F.sequence(F.lit(1).cast("long"), times))).drop("_repeat")


def _to_insert(rows: DataFrame, cls: str, times: Column) -> DataFrame:
    """Rows of :func:`with_keys` as inserts of one class: all languages, all its owners, and ``times`` entries for each pair of them."""
    return rows.withColumns({"language_key": F.col("languages"), f"{cls}_org_key": F.col(f"{cls}_owners"), "_times": times})


def resolve_missing(keyed: DataFrame, terminologicals: DataFrame) -> dict[str, DataFrame]:
    """Per class, the known rows that no stored entry of that class matches, with the keys its insert needs (see :func:`each_entry`)."""
    out = {}
    for cls in ROLES:
        rows = keyed.where(non_empty(F.col(f"{cls}_id")) & F.col(f"stored_{cls}_entries").isNull())
        apart = ["languages", f"{cls}_owners"]
        if cls == "abbreviation":  # it points to the stored term
            terms = terminologicals.where(F.col("terminology_class") == "term")
            rows = rows.join(terms.select(F.col("ext_id").alias("term_id"), F.col("id").alias("stored_term_id")), "term_id", "left")
            apart.append("stored_term_entries")
        out[cls] = _to_insert(rows, cls, repeats(*apart)).withColumn(f"stored_{cls}_id", F.lit(None).cast("long"))
    return out


def number_inserts(inserts: DataFrame, start: int) -> tuple[DataFrame, int]:
    """Give each insert a range of ids above ``start`` that has room for all its entries, and write the inserts out.

    The ranges are equally long, so ids may be left out.  Returns the inserts, with the first id of each, and the end of the last range.
    """
    entries = F.col("_times") * F.array_size("language_id") * F.coalesce(F.array_size("organization_id"), F.lit(1))
    placed, last = assign_ids(inserts.withColumn("_entries", entries), 0, "_place")
    room = max_id(placed, "_entries")
    return placed.withColumn("id", start + 1 + (F.col("_place") - 1) * room).drop("_place"), start + last * room


def each_entry(inserts: DataFrame) -> DataFrame:
    """The entries that numbered inserts stand for: ``_times`` for each pair of a language and an owner.

    What is computed for an insert before this, like its search vector, is computed once for all its entries.
    """
    languages = F.array_size("language_id")
    owner = F.floor(F.col("_nth") / languages) % F.array_size("organization_id")
    return inserts.withColumn("_nth", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_entries") - 1))).withColumns({
        "id": F.col("id") + F.col("_nth"),
        "language_id": F.get("language_id", (F.col("_nth") % languages).cast("int")),
        "organization_id": F.get("organization_id", owner.cast("int")),
    }).drop("_nth", "_times", "_entries")


RESOLVED_KNOWN_COLUMNS = [
    "term_id", "id_concept", "language_key", "term_org_key", "definition_org_key",
    "abbreviation_org_key", "stored_term_id", "stored_definition_id", "stored_abbreviation_id",
]


def _entry(
    cls: str,
    ext_id: str,
    content: str,
    reference: str,
    flag: str,
    org_key: str,
    term_ref: Column,
    concept_ref: Column,
    run_ts: dt.datetime,
    step: int,
) -> list[Column]:
    stamp = ts_lit(run_ts)
    return [
        F.col(ext_id).alias("ext_id"),
        F.lit(cls).alias("terminology_class"),
        F.col(content).alias("content"),
        F.col(reference).alias("orginator_reference"),
        lenient_flag(F.col(flag)).alias("is_deprecated"),
        F.col("language_key").alias("language_id"),
        F.col(org_key).alias("organization_id"),
        term_ref.cast("long").alias("term_id"),
        concept_ref.cast("long").alias("concept_id"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
        F.lit(step).alias("_step"),
        F.col("term_id").alias("_source"),
    ]


def known_term_inserts(resolved: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Terms of known concepts not yet stored: non-empty term and owner IDs, no stored match."""
    gate = non_empty(F.col("term_id")) & non_empty(F.col("term_organization_id")) & F.col("stored_term_id").isNull()
    return resolved.where(gate).select(
        *_entry("term", "term_id", "term_content", "term_originator_reference", "term_is_deprecated",
                "term_org_key", F.lit(None), F.col("id_concept"), run_ts, 1), "_times"
    )


def known_definition_inserts(resolved: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Definitions of known concepts not yet stored, once per dump row carrying them."""
    gate = (
        non_empty(F.col("definition_id"))
        & non_empty(F.col("definition_organization_id"))
        & F.col("stored_definition_id").isNull()
    )
    return resolved.where(gate).select(
        *_entry("definition", "definition_id", "definition_content", "definition_originator_reference",
                "definition_is_deprecated", "definition_org_key", F.lit(None), F.col("id_concept"), run_ts, 1), "_times"
    )


def known_abbreviation_inserts(resolved: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Abbreviations of known concepts not yet stored; no owner is required.

    The parent is the term stored before the run (null when the term is inserted in this run).
    """
    gate = non_empty(F.col("abbreviation_id")) & F.col("stored_abbreviation_id").isNull()
    return resolved.where(gate).select(
        *_entry("abbreviation", "abbreviation_id", "abbreviation_content", "abbreviation_originator_ref",
                "abbreviation_is_deprecated", "abbreviation_org_key", F.col("stored_term_id"), F.lit(None),
                run_ts, 1), "_times"
    )


def _flag_offers(keyed: DataFrame) -> dict[str, tuple[DataFrame, Column]]:
    """Per class, the known rows whose flag differs from that of a stored entry, and how many such entries each has."""
    offers = {}
    for cls in ROLES:
        gate = non_empty(F.col(f"{cls}_id"))
        if cls != "abbreviation":
            gate = gate & non_empty(F.col(f"{cls}_organization_id"))
        differing = F.when(lenient_flag(F.col(f"{cls}_is_deprecated")), F.col(f"stored_{cls}_live")).otherwise(F.col(f"stored_{cls}_deprecated"))
        offers[cls] = keyed.where(gate & (differing > 0)), differing
    return offers


def _differing_entries(offers: DataFrame, entries: DataFrame) -> DataFrame:
    """``offers`` (terminology_class, ext_id, is_deprecated and more) with the id of each stored entry whose flag is another one."""
    stored = entries.select("terminology_class", "ext_id", "id", F.col("is_deprecated").alias("_stored"))
    return offers.join(stored, ["terminology_class", "ext_id"]).where(F.col("is_deprecated") != F.col("_stored")).drop("_stored")


def _offered_flag(cls: str) -> list[Column]:
    return [F.lit(cls).alias("terminology_class"), F.col(f"{cls}_id").alias("ext_id"), lenient_flag(F.col(f"{cls}_is_deprecated")).alias("is_deprecated")]


def staged_flag_changes(keyed: DataFrame, entries: DataFrame) -> DataFrame:
    """Flag changes of stored entries matched by known rows, one row per matching row of :func:`resolve_known`.

    Columns: terminology_class, id (stored entry), is_deprecated (incoming, lenient), content
    (the dump's text, never applied), ext_id (the dump's ID; null for abbreviations).
    """
    offers = union_all(
        [
            rows.select(*_offered_flag(cls), F.col(f"{cls}_content").alias("content"), repeats(f"stored_{cls}_entries").alias("_times"))
            for cls, (rows, _) in _flag_offers(keyed).items()
        ]
    )
    ext = F.when(F.col("terminology_class") != "abbreviation", F.col("ext_id"))
    return repeat_rows(_differing_entries(offers, entries), F.col("_times")).select(
        "terminology_class", "id", "is_deprecated", "content", ext.alias("ext_id")
    )


def count_staged(keyed: DataFrame) -> DataFrame:
    """The number of :func:`staged_flag_changes` per class as (metric, value), without making their rows."""
    return union_all(
        [
            rows.agg(F.coalesce(F.sum(differing * repeats(f"stored_{cls}_entries")), F.lit(0)).alias("value")).select(F.lit(f"{cls}s_staged").alias("metric"), "value")
            for cls, (rows, differing) in _flag_offers(keyed).items()
        ]
    )


def flag_updates(keyed: DataFrame, entries: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One (id, is_deprecated, updated_at) per stored entry with a staged change."""
    offers = union_all([rows.select(*_offered_flag(cls)) for cls, (rows, _) in _flag_offers(keyed).items()]).distinct()
    return _differing_entries(offers, entries).select("id", "is_deprecated", ts_lit(run_ts).alias("updated_at"))


def apply_flag_updates(entries: DataFrame, updates: DataFrame) -> DataFrame:
    return update_from(entries, updates, "id", ["is_deprecated", "updated_at"])


# --------------------------------------------------------------------------- step 4: new rows


def resolve_new(new: DataFrame, d: Dictionary) -> DataFrame:
    """Attach keys to new rows: language and concept type required, three owners optional."""
    langs = bounded_broadcast(d.languages.select(F.col("ext_id").alias("language_id"), F.col("id").alias("language_key")))
    types = bounded_broadcast(d.concept_types.select(F.col("ext_id").alias("concept_type_id"), F.col("id").alias("type_key")))
    out = new.where(non_empty(F.col("concept_type_id"))).join(langs, "language_id").join(types, "concept_type_id")
    orgs = _org_keys(d.organizations)
    for role in ROLES:
        out = out.join(
            orgs.select(F.col("ext_id").alias(f"{role}_organization_id"), F.col("id").alias(f"{role}_org_key")),
            f"{role}_organization_id",
            "left",
        )
    return out


def with_new_keys(new: DataFrame, d: Dictionary) -> DataFrame:
    """New rows as in :func:`resolve_new`, but one row each: ``types`` and the columns of :func:`with_keys` hold all keys they match."""
    types = _key_lists(d.concept_types).select(F.col("ext_id").alias("concept_type_id"), F.col("_keys").alias("types"))
    return with_keys(new.where(non_empty(F.col("concept_type_id"))).join(types, "concept_type_id"), d)


def _concept_key() -> Column:
    """Rows of one registry concept share a concept; a row without concept ID gets its own."""
    return F.when(F.col("concept_id").isNotNull(), F.concat(F.lit("c:"), F.col("concept_id"))).otherwise(
        F.concat(F.lit("t:"), F.col("term_id"))
    )


def new_concepts(resolved_new: DataFrame, start: int, run_ts: dt.datetime) -> tuple[DataFrame, int]:
    """One concept per registry concept ID (and per row without one), numbered above ``start``.

    Flag (lenient) and type come from the row with the lowest term ID, then lowest type key.
    Columns: id, ext_id, is_deprecated, concept_type_id, created_at, updated_at, source_term_id,
    _ckey (the concept key used to link entries).
    """
    keyed = resolved_new.withColumn("_ckey", _concept_key())
    winners = first_per_key(
        keyed, ["_ckey"], ["term_id", "type_key"], ["term_id", "concept_id", "type_key", "concept_is_deprecated"]
    )
    numbered, last = assign_ids(winners, start)
    stamp = ts_lit(run_ts)
    return (
        numbered.select(
            "id",
            F.col("concept_id").alias("ext_id"),
            lenient_flag(F.col("concept_is_deprecated")).alias("is_deprecated"),
            F.col("type_key").alias("concept_type_id"),
            stamp.alias("created_at"),
            stamp.alias("updated_at"),
            F.col("term_id").alias("source_term_id"),
            "_ckey",
        ),
        last,
    )


def _with_new_concept(keyed_new: DataFrame, concepts_added: DataFrame) -> dict[str, DataFrame]:
    """Per class, the rows of :func:`with_new_keys` with their new concept and the keys an insert needs."""
    links = concepts_added.select("_ckey", F.col("id").alias("new_concept_id"))
    linked = keyed_new.withColumn("_ckey", _concept_key()).join(links, "_ckey")
    return {cls: _to_insert(linked, cls, repeats("languages", f"{cls}_owners", new=True)) for cls in ROLES}


def new_term_inserts(linked: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Terms of new concepts: non-empty language, term and owner IDs (stored IDs are not checked)."""
    gate = non_empty(F.col("language_id")) & non_empty(F.col("term_id")) & non_empty(F.col("term_organization_id"))
    return linked.where(gate).select(
        *_entry("term", "term_id", "term_content", "term_originator_reference", "term_is_deprecated",
                "term_org_key", F.lit(None), F.col("new_concept_id"), run_ts, 2), "_times",
    )


def new_definition_inserts(linked: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Definitions of new concepts, once per dump row carrying them."""
    gate = (
        non_empty(F.col("language_id"))
        & non_empty(F.col("definition_id"))
        & non_empty(F.col("definition_organization_id"))
    )
    return linked.where(gate).select(
        *_entry("definition", "definition_id", "definition_content", "definition_originator_reference",
                "definition_is_deprecated", "definition_org_key", F.lit(None), F.col("new_concept_id"), run_ts, 2), "_times",
    )


def new_abbreviation_candidates(linked: DataFrame) -> DataFrame:
    """Rows of new concepts that carry an abbreviation to insert (an owner is required here)."""
    gate = (
        non_empty(F.col("language_id"))
        & non_empty(F.col("abbreviation_id"))
        & non_empty(F.col("abbreviation_organization_id"))
    )
    return linked.where(gate)


def parent_terms(terms: DataFrame) -> DataFrame:
    """(parent_ext_id, parent_id) for registry term IDs carried by exactly one term entry."""
    return unique_lookup(
        terms.select(F.col("ext_id").alias("parent_ext_id"), F.col("id").alias("parent_id")),
        "parent_ext_id",
        "parent_id",
    )


def new_abbreviation_inserts(candidates: DataFrame, parents: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Abbreviations of new concepts, linked to the unique term with the row's term ID (else null)."""
    joined = candidates.join(parents, candidates["term_id"] == parents["parent_ext_id"], "left")
    return joined.select(
        *_entry("abbreviation", "abbreviation_id", "abbreviation_content", "abbreviation_originator_ref",
                "abbreviation_is_deprecated", "abbreviation_org_key", F.col("parent_id"), F.lit(None), run_ts, 3), "_times",
        F.col("concept_id").alias("concept_ext_id"),
        F.when(F.col("parent_id").isNotNull(), F.col("term_id")).alias("parent_term_ext_id"),
    )


def with_search_column(entries: DataFrame) -> DataFrame:
    """Add ``tsv_content``, the search vector of ``content``."""
    return with_tsvector(entries, F.col("content"))


# --------------------------------------------------------------------------- the whole job


@dataclass
class SyncResult:
    """A dump sync's new dictionary, its side outputs and every step's rows."""

    dictionary: Dictionary
    staged: DataFrame
    rejected: DataFrame
    steps: dict[str, DataFrame] = field(default_factory=dict)
    #: (metric, value) counts of ``staged`` where they are known without its rows
    staged_counts: DataFrame | None = None

    def metrics(self) -> DataFrame:
        """The eleven change counts, one row each."""
        s = self.steps
        staged = self.staged_counts
        if staged is None:
            staged = union_all([count_rows(f"{cls}s_staged", self.staged.where(F.col("terminology_class") == cls)) for cls in ROLES])
        return union_all(
            [
                count_rows("concepts_updated", s["concept_flag_sync"]),
                count_rows("concepts_added", s["create_new_concepts"]),
                count_rows("terms_added_known", s["insert_known_terms"]),
                count_rows("definitions_added_known", s["insert_known_definitions"]),
                count_rows("abbreviations_added_known", s["insert_known_abbreviations"]),
                staged,
                count_rows("terms_added_new", s["insert_new_concept_terms"]),
                count_rows("definitions_added_new", s["insert_new_concept_definitions"]),
                count_rows("abbreviations_added_new", s["insert_new_concept_abbreviations"]),
            ]
        )


def narrow_dump(dump: DataFrame, d: Dictionary) -> DataFrame:
    """The used columns of dump rows, with names only of the languages, owners and concept types that ``d`` lacks.

    Names serve to add missing ones; those of stored ones, on nearly every row, would be shuffled and written for nothing.
    """
    named = {"language_id": (d.languages, ["language_code", "country_code", "language_name"]), "concept_type_id": (d.concept_types, ["concept_type_name"])}
    named |= {f"{role}_organization_id": (d.organizations, [f"{role}_organization_name"]) for role in ROLES}
    stored = {table: table.where(F.col("ext_id").isNotNull()).select("ext_id").distinct() for table in (d.languages, d.concept_types, d.organizations)}
    small = {table for table, ids in stored.items() if ids.count() <= BROADCAST_ROW_LIMIT}
    out = dump.select(USED_DUMP_COLUMNS)
    for key, (table, names) in named.items():
        if table in small:
            ids = F.broadcast(stored[table].select(F.col("ext_id").alias(key), F.lit(True).alias("_stored")))
            out = out.join(ids, key, "left").withColumns({c: F.when(F.col("_stored").isNull(), F.col(c)) for c in names}).drop("_stored")
    return out.select(USED_DUMP_COLUMNS)


def rejected_rows(known: DataFrame, new: DataFrame, d: Dictionary) -> DataFrame:
    """Dump rows the sync drops silently, with the reason.

    Known rows without a resolvable language: ``no_language``.  New rows: ``no_concept_type``
    (empty type ID), else ``no_language``, else ``unresolved_concept_type``.
    """
    langs = d.languages.select(F.col("ext_id").alias("language_id"), F.lit(True).alias("_lang"))
    types = d.concept_types.select(F.col("ext_id").alias("concept_type_id"), F.lit(True).alias("_type"))
    langs_d = langs.distinct()
    known_bad = (
        known.select("term_id", "concept_id", "language_id")
        .join(langs_d, "language_id", "left_anti")
        .distinct()
        .select("term_id", "concept_id", F.lit("no_language").alias("reason"))
    )
    new_checked = (
        new.select("term_id", "concept_id", "language_id", "concept_type_id")
        .join(langs_d, "language_id", "left")
        .join(types.distinct(), "concept_type_id", "left")
    )
    reason = (
        F.when(~non_empty(F.col("concept_type_id")), F.lit("no_concept_type"))
        .when(F.col("_lang").isNull(), F.lit("no_language"))
        .when(F.col("_type").isNull(), F.lit("unresolved_concept_type"))
    )
    new_bad = new_checked.select("term_id", "concept_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    return known_bad.unionByName(new_bad)


def sync_dump(
    d: Dictionary, dump: DataFrame, run_ts: dt.datetime = RUN_TS, known_only: bool = False
) -> SyncResult:
    """Run the whole dump sync on accepted dump rows and return the next dictionary.

    ``dump`` holds one row per term ID.  It is read twice, to match it with the dictionary; all later steps read what that wrote.

    ``known_only`` stops after step 3 (concepts the dictionary already holds): the result then
    carries steps 1 to 3, and its dictionary has no new concepts or entries.
    """
    steps: dict[str, DataFrame] = {}
    dump = narrow_dump(dump, d)

    # Step 1: concept flags.
    known, new = match_counts(dump, d)
    concept_changes = concept_flag_changes(d.concepts, known, run_ts)
    steps["concept_flag_sync"] = concept_changes
    concepts = apply_concept_flags(d.concepts, concept_changes)

    # Step 2a: dimensions named by known rows.  New rows are written out when they are numbered,
    # so a grown dimension table is a scan of the stored one plus a small written table.
    langs_known, orgs_known = side_by_side(
        lambda: missing_languages(d.languages, known, run_ts), lambda: missing_organizations(d.organizations, known, run_ts)
    )
    languages = _add(d.languages, langs_known)
    organizations = _add(d.organizations, orgs_known)
    d2 = d.with_tables(concepts=concepts, languages=languages, organizations=organizations)

    # Step 2b/2c: resolve known rows against the entries as they were before the run.  Each step makes only the combinations of
    # matches that it needs.
    keyed = with_keys(known, d2)
    missing = resolve_missing(keyed, d.terminologicals)
    k_terms = known_term_inserts(missing["term"], run_ts)
    k_defs = known_definition_inserts(missing["definition"], run_ts)
    k_abbrs = known_abbreviation_inserts(missing["abbreviation"], run_ts)
    staged = staged_flag_changes(keyed, d.terminologicals)
    staged_counts = count_staged(keyed)

    # Step 3: apply staged flags.  Step 4a: dimensions named by new rows, seeing step 2's additions.
    updates, *named_by_new = side_by_side(
        lambda: materialize(flag_updates(keyed, d.terminologicals, run_ts)),
        *([] if known_only else [
            lambda: missing_languages(languages, new, run_ts),
            lambda: missing_organizations(organizations, new, run_ts),
            lambda: missing_concept_types(d.concept_types, new, run_ts),
        ]),
    )
    steps["apply_flag_changes"] = updates
    entries = apply_flag_updates(d.terminologicals, updates)

    if known_only:
        steps["resolve_known_rows"] = resolve_known(with_stored_entries(known, d.terminologicals), d2)
        known_numbered = each_entry(number_inserts(union_all([k_terms, k_defs, k_abbrs]), max_id(d.terminologicals))[0])
        for name, cls in (("insert_known_terms", "term"), ("insert_known_definitions", "definition"),
                          ("insert_known_abbreviations", "abbreviation")):
            steps[name] = known_numbered.where(F.col("terminology_class") == cls)
        partial = d2.with_tables(terminologicals=entries)
        return SyncResult(partial, staged, rejected_rows(known, new, d2), steps, staged_counts)

    languages, organizations, concept_types = map(_add, (languages, organizations, d.concept_types), named_by_new)
    d4 = d2.with_tables(languages=languages, organizations=organizations, concept_types=concept_types)
    steps["add_missing_languages"] = languages.join(d.languages.select("id"), "id", "left_anti")
    steps["add_missing_organizations"] = organizations.join(d.organizations.select("id"), "id", "left_anti")
    steps["add_missing_concept_types"] = concept_types.join(d.concept_types.select("id"), "id", "left_anti")

    # Step 4b: new concepts and their entries.
    steps["resolve_new_rows"] = resolve_new(new, d4)
    keyed_new = with_new_keys(new, d4)
    added, _ = new_concepts(keyed_new.withColumn("type_key", F.array_min("types")), max_id(d.concepts), run_ts)
    added_concepts = added
    steps["create_new_concepts"] = added_concepts
    concepts = concepts.unionByName(added_concepts.select(concepts.columns))

    linked = _with_new_concept(keyed_new, added_concepts)
    n_terms = new_term_inserts(linked["term"], run_ts)
    n_defs = new_definition_inserts(linked["definition"], run_ts)

    first_batch, last = number_inserts(union_all([k_terms, k_defs, k_abbrs, n_terms, n_defs]), max_id(d.terminologicals))
    numbered = each_entry(first_batch)

    new_terms_numbered = numbered.where((F.col("_step") == 2) & (F.col("terminology_class") == "term"))
    all_terms = d.terminologicals.where(F.col("terminology_class") == "term").select("ext_id", "id").unionByName(
        new_terms_numbered.select("ext_id", "id")
    )
    n_abbrs = new_abbreviation_inserts(new_abbreviation_candidates(linked["abbreviation"]), parent_terms(all_terms), run_ts)
    second_batch, _ = number_inserts(n_abbrs, last)

    steps["insert_known_terms"] = numbered.where((F.col("_step") == 1) & (F.col("terminology_class") == "term"))
    steps["insert_known_definitions"] = numbered.where(
        (F.col("_step") == 1) & (F.col("terminology_class") == "definition")
    )
    steps["insert_known_abbreviations"] = numbered.where(
        (F.col("_step") == 1) & (F.col("terminology_class") == "abbreviation")
    )
    steps["insert_new_concept_terms"] = new_terms_numbered
    steps["insert_new_concept_definitions"] = numbered.where(
        (F.col("_step") == 2) & (F.col("terminology_class") == "definition")
    )
    steps["insert_new_concept_abbreviations"] = each_entry(second_batch)

    inserts = first_batch.unionByName(second_batch.select(first_batch.columns))
    searchable = [with_search_column(entries.select(ENTRY_COLUMNS)), each_entry(with_search_column(inserts)).select(*ENTRY_COLUMNS, "tsv_content")]

    result_dict = Dictionary(
        concepts=concepts,
        terminologicals=union_all(searchable),
        languages=languages,
        organizations=organizations,
        concept_types=concept_types,
    )
    rejected = rejected_rows(known, new, d4)
    return SyncResult(result_dict, staged, rejected, steps, staged_counts)


# --------------------------------------------------------------------------- entry points on stored tables


def _inputs(spark: SparkSession, data_dir: str) -> tuple[Dictionary, DataFrame]:
    return load(spark, data_dir), accepted_dump(spark, data_dir)


def known_dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted dump rows whose concept is stored: term_id, concept_id, id_concept."""
    d, dump = _inputs(spark, data_dir)
    return known_rows(dump, d.concepts).select("term_id", "concept_id", "id_concept")


KNOWN_DUMP_ROWS_SQL = f"""
WITH {ACCEPTED_DUMP_CTE}
SELECT a.term_id, a.concept_id, c.id AS id_concept FROM accepted_dump a JOIN concepts c ON c.ext_id = a.concept_id
"""


def new_dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted dump rows whose concept is not stored (null concept IDs included)."""
    d, dump = _inputs(spark, data_dir)
    return new_rows(dump, d.concepts).select("term_id", "concept_id", "concept_type_id", "language_id")


NEW_DUMP_ROWS_SQL = f"""
WITH {ACCEPTED_DUMP_CTE}
SELECT term_id, concept_id, concept_type_id, language_id FROM accepted_dump a
WHERE a.concept_id IS NULL OR NOT EXISTS (SELECT 1 FROM concepts c WHERE c.ext_id = a.concept_id)
"""


def concept_flag_sync(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Known concepts whose deprecation flag the sync changes."""
    d, dump = _inputs(spark, data_dir)
    return concept_flag_changes(d.concepts, known_rows(dump, d.concepts), run_ts)


CONCEPT_FLAG_SYNC_SQL = f"""
WITH {ACCEPTED_DUMP_CTE},
readings AS (
    SELECT DISTINCT concept_id,
           CASE WHEN lower(trim(concept_is_deprecated)) IN ('t', 'tr', 'tru', 'true', 'y', 'ye', 'yes', 'on', '1') THEN true
                WHEN lower(trim(concept_is_deprecated)) IN ('f', 'fa', 'fal', 'fals', 'false', 'n', 'no', 'of', 'off', '0') THEN false END AS incoming
    FROM accepted_dump WHERE concept_id IS NOT NULL
)
SELECT DISTINCT c.id, c.ext_id, r.incoming AS is_deprecated, TIMESTAMP '2026-07-01 00:00:00' AS updated_at
FROM readings r JOIN concepts c ON c.ext_id = r.concept_id
WHERE c.is_deprecated IS NOT NULL AND r.incoming IS NOT NULL AND r.incoming <> c.is_deprecated
"""


def add_missing_languages(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Languages the accepted dump rows name but the dictionary lacks."""
    d, dump = _inputs(spark, data_dir)
    return missing_languages(d.languages, dump, run_ts)


def add_missing_organizations(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Owner organizations the dump names but the dictionary lacks: a pass over known rows, then new rows."""
    d, dump = _inputs(spark, data_dir)
    dump = narrow_dump(dump, d)
    first = missing_organizations(d.organizations, known_rows(dump, d.concepts), run_ts)
    second = missing_organizations(_add(d.organizations, first), new_rows(dump, d.concepts), run_ts)
    return first.unionByName(second)


def add_missing_concept_types(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Concept types that new dump rows name but the dictionary lacks, with the next code."""
    d, dump = _inputs(spark, data_dir)
    return missing_concept_types(d.concept_types, new_rows(narrow_dump(dump, d), d.concepts), run_ts)


def run_sync(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS, known_only: bool = False, texts: tuple[str, ...] = TEXTS
) -> SyncResult:
    """The dump sync on stored tables.

    ``texts`` names the dump's texts that the caller reads from the result.  Every step runs on all rows whatever it names, but the
    other texts are null, so that they are neither shuffled nor written.
    """
    d, dump = _inputs(spark, data_dir)
    unread = {c: F.lit(None).cast("string") for c in TEXTS if c not in texts}
    return sync_dump(d, dump.withColumns(unread), run_ts, known_only)


def resolve_known_rows(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Known dump rows with language, owner and stored-entry keys attached (after step 2's dimensions)."""
    return run_sync(spark, data_dir, run_ts, known_only=True, texts=()).steps["resolve_known_rows"].select(RESOLVED_KNOWN_COLUMNS)


_INSERT_COLUMNS = {
    "insert_known_terms": ["id", "ext_id", "terminology_class", "content", "orginator_reference", "is_deprecated",
                           "language_id", "organization_id", "concept_id", "created_at"],
    "insert_known_definitions": ["id", "ext_id", "terminology_class", "content", "is_deprecated", "language_id",
                                 "organization_id", "concept_id", "created_at"],
    "insert_known_abbreviations": ["id", "ext_id", "terminology_class", "content", "is_deprecated", "language_id",
                                   "organization_id", "term_id", "created_at"],
}


def insert_known_terms(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Terms of known concepts the dictionary does not hold yet."""
    steps = run_sync(spark, data_dir, run_ts, known_only=True, texts=("term_content", "term_originator_reference")).steps
    return steps["insert_known_terms"].select(_INSERT_COLUMNS["insert_known_terms"])


def insert_known_definitions(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Definitions of known concepts the dictionary does not hold yet, once per dump row."""
    steps = run_sync(spark, data_dir, run_ts, known_only=True, texts=("definition_content",)).steps
    return steps["insert_known_definitions"].select(_INSERT_COLUMNS["insert_known_definitions"])


def insert_known_abbreviations(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Abbreviations of known concepts the dictionary lacks, linked to the term stored before the run."""
    steps = run_sync(spark, data_dir, run_ts, known_only=True, texts=("abbreviation_content",)).steps
    return steps["insert_known_abbreviations"].select(_INSERT_COLUMNS["insert_known_abbreviations"])


def stage_flag_changes(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Flag changes staged for stored entries of known concepts, repeats kept."""
    return run_sync(spark, data_dir, run_ts, known_only=True, texts=CONTENTS).staged


def apply_flag_changes(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Stored entries whose flag the staged changes set: id, is_deprecated, content, updated_at."""
    d = load(spark, data_dir)
    updates = run_sync(spark, data_dir, run_ts, known_only=True, texts=()).steps["apply_flag_changes"]
    stored = d.terminologicals.select("id", "content")
    return updates.join(stored, "id").select("id", "is_deprecated", "content", "updated_at")


def resolve_new_rows(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """New dump rows with language, concept type and owner keys (after step 4's dimensions)."""
    return run_sync(spark, data_dir, run_ts, texts=()).steps["resolve_new_rows"].select(
        "term_id", "concept_id", "language_key", "type_key", "term_org_key", "definition_org_key", "abbreviation_org_key"
    )


def create_new_concepts(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Concepts created for registry concept IDs the dictionary lacks."""
    return run_sync(spark, data_dir, run_ts, texts=()).steps["create_new_concepts"].select(
        "id", "ext_id", "is_deprecated", "concept_type_id", "created_at", "source_term_id"
    )


def _new_entries(spark: SparkSession, data_dir: str, run_ts: dt.datetime, name: str, text: str) -> DataFrame:
    steps = run_sync(spark, data_dir, run_ts, texts=(text,)).steps
    concepts = steps["create_new_concepts"].select(F.col("id").alias("concept_id"), F.col("ext_id").alias("concept_ext_id"))
    return steps[name].join(concepts, "concept_id", "left")


def insert_new_concept_terms(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Terms of newly created concepts."""
    rows = _new_entries(spark, data_dir, run_ts, "insert_new_concept_terms", "term_content")
    return rows.select("id", "ext_id", "terminology_class", "content", "is_deprecated", "language_id",
                       "organization_id", "concept_ext_id", "created_at")


def insert_new_concept_definitions(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Definitions of newly created concepts, once per dump row."""
    rows = _new_entries(spark, data_dir, run_ts, "insert_new_concept_definitions", "definition_content")
    return rows.select("id", "ext_id", "terminology_class", "content", "is_deprecated", "language_id",
                       "organization_id", "concept_ext_id", "created_at")


def insert_new_concept_abbreviations(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Abbreviations of newly created concepts, linked to their unique parent term."""
    rows = run_sync(spark, data_dir, run_ts, texts=("abbreviation_content",)).steps["insert_new_concept_abbreviations"]
    return rows.select("id", "ext_id", "terminology_class", "content", "is_deprecated", "language_id",
                       "organization_id", "parent_term_ext_id", "concept_id", "created_at")


SYNC_JOB = "dump_sync"


def publish_sync(
    spark: SparkSession,
    d: Dictionary,
    raw_dump: DataFrame,
    root: str,
    run_ts: dt.datetime = RUN_TS,
    stop_after_tables: int | None = None,
    sync: Callable[[Dictionary, DataFrame, dt.datetime], SyncResult] | None = None,
    job: str = SYNC_JOB,
) -> str:
    """Sync ``d`` with a dump as delivered and publish the result under ``root``.

    The five dictionary tables are published with the quarantined dump rows, the staged flag changes and the rejected
    rows.  A dump with no accepted row fails the run.  ``sync`` replaces the sync itself (default
    :func:`sync_dump`) and ``job`` names the run.  Returns the run id.
    """

    def compute() -> publish.JobTables:
        accepted, quarantined = validate_dump(raw_dump, USED_DUMP_COLUMNS, cut=materialize)
        if accepted.isEmpty():
            raise ValueError("the registry dump has no accepted row")
        result = (sync or sync_dump)(d, accepted, run_ts)
        side = {"quarantined_dump_rows": quarantined, "staged_flag_changes": result.staged, "rejected_dump_rows": result.rejected}
        return publish.JobTables(result.dictionary.tables() | side, result.metrics())

    return publish.publish_run(spark, root, job, run_ts, compute, stop_after_tables)


def _stored(spark: SparkSession, data_dir: str) -> tuple[Dictionary, DataFrame]:
    """The dictionary and the dump as delivered."""
    return load(spark, data_dir), read_dump_table(spark, data_dir)


def dump_sync(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The terminologicals table a dump sync publishes, with its search column.

    The run writes every table to a fresh folder in the shared checkpoint location and the result
    is read back from the published run.
    """
    root = scratch_store(spark, SYNC_JOB)
    run_id = publish_sync(spark, *_stored(spark, data_dir), root, run_ts)
    return publish.read_run_table(spark, root, run_id, "terminologicals")


def dump_sync_resume(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """A sync stopped part-way, then rerun: the published entries equal an uninterrupted run's.

    The first attempt stops after two table writes; nothing is published then, so readers keep the
    tables as given.  The rerun with the same ``run_ts`` rewrites the unfinished run folder and
    publishes it; the run log gets the run's messages once.
    """
    root = scratch_store(spark, "dump_sync_resume")
    try:
        publish_sync(spark, *_stored(spark, data_dir), root, run_ts, stop_after_tables=2)
    except publish.RunStopped:
        pass
    if publish.current_version(spark, root) is not None:
        raise RuntimeError("a stopped run must publish nothing")
    run_id = publish_sync(spark, *_stored(spark, data_dir), root, run_ts)
    return publish.read_run_table(spark, root, run_id, "terminologicals").select(
        "ext_id", "terminology_class", "content", "is_deprecated", "created_at", "updated_at"
    )


def run_log_append(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The run log rows a published dump sync appends: one '<metric>: <value>' message per count."""
    root = scratch_store(spark, "run_log")
    run_id = publish_sync(spark, *_stored(spark, data_dir), root, run_ts)
    return publish.read_run_log(spark, root).where(F.col("run_id") == run_id).select("id", "date_log", "message_log")


def sync_metrics(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """The eleven change counts of a dump sync."""
    return run_sync(spark, data_dir, run_ts, texts=()).metrics()


def rejected_dump_rows(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Accepted dump rows a sync drops, with the reason."""
    return run_sync(spark, data_dir, run_ts, texts=()).rejected


def census_after_sync(spark: SparkSession, data_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Live terms and definitions per class and concept type, counted on the dictionary after a dump sync."""
    from termweave.plans.reports import census

    return census(run_sync(spark, data_dir, run_ts).dictionary)
