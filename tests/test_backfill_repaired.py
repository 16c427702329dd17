"""The repaired ID backfill against a plain-Python reading of its rules on the stored tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from termweave.plans.common import feed_rows, load

ITEMS = {"term": ("ext_term_id", "term_content"), "definition": ("ext_definition_id", "definition_content"),
         "abbreviation": ("ext_abbreviation_id", "abbreviation_content")}


def _read(table_dir, name):
    return pq.read_table(os.path.join(table_dir, f"{name}.parquet")).to_pylist()


def brute_force_claims(table_dir):
    """entry id -> (registry ID, owner's registry ID) for every entry the repaired backfill claims."""
    concepts, entries = _read(table_dir, "concepts"), _read(table_dir, "terminologicals")
    languages = {r["id"] for r in _read(table_dir, "languages")}
    orgs = _read(table_dir, "organizations")
    feed = [r for r in _read(table_dir, "id_feed")]
    stored_org_ids = {o["ext_id"] for o in orgs if o["ext_id"] is not None}
    resolvable = stored_org_ids | {r["ext_organization_id"] for r in feed
                                   if r["ext_organization_id"] is not None and r["organization_name"] is not None}
    org_rank = {}
    for o in orgs:
        if o["ext_id"] is not None:
            org_rank[o["ext_id"]] = min(org_rank.get(o["ext_id"], o["id"]), o["id"])
    concept_ext = {c["id"]: c["ext_id"] for c in concepts}
    known_ids = {c["ext_id"] for c in concepts if c["ext_id"] is not None}
    local_concepts = {c["id"] for c in concepts if c["ext_id"] is None}

    def side(r):
        if r["ext_concept_id"] is None:
            return "none"
        return "known" if r["ext_concept_id"] in known_ids else "new"

    def targets(cls):
        for e in entries:
            if (e["terminology_class"] == cls and e["ext_id"] is None and e["organization_id"] is None
                    and e["language_id"] in languages
                    and ((e["term_id"] is not None) if cls == "abbreviation" else (e["term_id"] is None))):
                yield e

    claims = {}

    def step(cls, rows, target_key, feed_key):
        id_col, text_col = ITEMS[cls]
        offers = defaultdict(set)
        for r in rows:
            if r[id_col] is not None and r[text_col] is not None and r["ext_organization_id"] in resolvable:
                offers[feed_key(r)].add((r[id_col], r["ext_organization_id"]))
        by_key = defaultdict(list)
        for e in targets(cls):
            k = target_key(e)
            if k is not None and e["content"] is not None:
                by_key[k].append(e["id"])
        for k, ids in by_key.items():
            cands = offers.get(k)
            if not cands or len(ids) > 1 or len({c[0] for c in cands}) > 1:
                continue
            best_id = min(c[0] for c in cands)
            owners = sorted({c[1] for c in cands if c[0] == best_id}, key=lambda x: (x not in org_rank, org_rank.get(x, 0), x))
            claims[ids[0]] = (best_id, owners[0])

    for cls in ("term", "definition"):
        step(cls, [r for r in feed if side(r) == "known"],
             lambda e: (concept_ext.get(e["concept_id"]), e["content"]) if concept_ext.get(e["concept_id"]) else None,
             lambda r, t=ITEMS[cls][1]: (r["ext_concept_id"], r[t]))
        step(cls, [r for r in feed if side(r) == "new"],
             lambda e: e["content"] if e["concept_id"] in local_concepts else None,
             lambda r, t=ITEMS[cls][1]: r[t])
    step("abbreviation", feed, lambda e: e["content"], lambda r: r["abbreviation_content"])
    return claims


def brute_force_plain_claims(table_dir):
    """entry id -> (registry ID, owner's registry ID) for every entry the plain backfill claims.

    The lowest (registry ID, organization id), nulls last, wins; rows without an ID still compete.
    New organizations are added per (ID, name) pair, so a feed ID resolves when stored or named.
    """
    concepts, entries = _read(table_dir, "concepts"), _read(table_dir, "terminologicals")
    languages = {r["id"] for r in _read(table_dir, "languages")}
    orgs = _read(table_dir, "organizations")
    feed = [r for r in _read(table_dir, "id_feed")]
    stored_rank = {}
    for o in orgs:
        if o["ext_id"] is not None:
            stored_rank[o["ext_id"]] = min(stored_rank.get(o["ext_id"], o["id"]), o["id"])
    named = {r["ext_organization_id"] for r in feed
             if r["ext_organization_id"] is not None and r["organization_name"] is not None}
    concept_ext = {c["id"]: c["ext_id"] for c in concepts}
    known_ids = {c["ext_id"] for c in concepts if c["ext_id"] is not None}
    local_concepts = {c["id"] for c in concepts if c["ext_id"] is None}

    def side(r):
        if r["ext_concept_id"] is None:
            return "none"
        return "known" if r["ext_concept_id"] in known_ids else "new"

    def org_key(ext):
        # Stored organizations rank by id; new ones come after every stored one.
        return (0, stored_rank[ext]) if ext in stored_rank else (1, ext)

    claims = {}

    def step(cls, rows, target_key, feed_key):
        id_col, _ = ITEMS[cls]
        best = {}
        for r in rows:
            ext = r["ext_organization_id"]
            if ext is None or (ext not in stored_rank and ext not in named):
                continue
            k = feed_key(r)
            if k is None or r[ITEMS[cls][1]] is None:
                continue  # a null text matches nothing
            cand = (r[id_col] is None, r[id_col] or "", org_key(ext), ext, r[id_col])
            if k not in best or cand < best[k]:
                best[k] = cand
        for e in entries:
            if not (e["terminology_class"] == cls and e["ext_id"] is None and e["organization_id"] is None
                    and e["language_id"] in languages
                    and ((e["term_id"] is not None) if cls == "abbreviation" else (e["term_id"] is None))):
                continue
            k = target_key(e)
            if k is not None and e["content"] is not None and k in best:
                claims[e["id"]] = (best[k][4], best[k][3])

    for cls in ("term", "definition"):
        text = ITEMS[cls][1]
        step(cls, [r for r in feed if side(r) == "known"],
             lambda e: (concept_ext.get(e["concept_id"]), e["content"]) if concept_ext.get(e["concept_id"]) else None,
             lambda r, t=text: (r["ext_concept_id"], r[t]))
        step(cls, [r for r in feed if side(r) == "new"],
             lambda e: e["content"] if e["concept_id"] in local_concepts else None,
             lambda r, t=text: r[t])
    step("abbreviation", feed, lambda e: e["content"], lambda r: r["abbreviation_content"])
    return claims


def test_plain_backfill_claims_match_brute_force(spark, table_dir):
    from termweave.plans.backfill import backfill_ids

    d = load(spark, table_dir)
    result = backfill_ids(d, feed_rows(spark, table_dir))
    orgs = result.dictionary.organizations.select(F.col("id").alias("organization_id"), F.col("ext_id").alias("org_ext"))
    steps = ["backfill_known_terms", "backfill_known_definitions", "backfill_new_terms", "backfill_new_definitions",
             "backfill_abbreviations"]
    changes = result.steps[steps[0]]
    for name in steps[1:]:
        changes = changes.unionByName(result.steps[name])
    got = {r.id: (r.ext_id, r.org_ext) for r in changes.join(orgs, "organization_id", "left").collect()}
    assert got == brute_force_plain_claims(table_dir)
