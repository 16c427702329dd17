"""Concept clusters and connected components, checked against a plain union-find."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from termweave.operators.components import connected_components
from termweave.plans.audits import homonym_concept_clusters


def union_find_clusters(rows) -> dict[int, tuple[int, int]]:
    """concept -> (smallest concept of its cluster, cluster size), clusters of two or more only."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first: dict[tuple, int] = {}
    for concept, content, language in rows:
        if concept is None or content is None or language is None:
            continue
        key = (content, language)
        if key in first:
            a, b = find(first[key]), find(concept)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[key] = concept
            find(concept)
    members: dict[int, list[int]] = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    out = {}
    for group in members.values():
        if len(group) > 1:
            for node in group:
                out[node] = (min(group), len(group))
    return out


def test_components_chain_languages_and_nulls(spark):
    rows = [
        (1, "valve", 1), (2, "valve", 1),          # 1-2 share a text in one language
        (2, "pump", 2), (5, "pump", 2),            # 2-5 through another text: 1, 2, 5 together
        (3, "valve", 2),                           # same text, other language: alone
        (4, None, 1), (6, None, 1),                # null text links nothing
        (7, "seal", None), (8, "seal", None),      # null language links nothing
        (9, "gasket", 3), (9, "gasket", 3),        # repeated row of one concept: alone
        (10, "ring", 3), (11, "ring", 3), (12, "ring", 3), (11, "bolt", 3), (13, "bolt", 3),
    ]
    df = spark.createDataFrame(rows, "concept_id long, content string, language_id long")
    got = {r.concept_id: r.component for r in connected_components(df, "concept_id", ["content", "language_id"]).collect()}
    assert got == {1: 1, 2: 1, 5: 1, 10: 10, 11: 10, 12: 10, 13: 10}


def test_components_long_path(spark):
    n = 300
    rows = [(i, f"w{i}", 1) for i in range(n)] + [(i + 1, f"w{i}", 1) for i in range(n - 1)]
    df = spark.createDataFrame(rows, "concept_id long, content string, language_id long")
    got = {r.concept_id: r.component for r in connected_components(df, "concept_id", ["content", "language_id"]).collect()}
    assert got == {i: 0 for i in range(n)}


def test_homonym_concept_clusters_match_union_find(spark, table_dir):
    entries = pq.read_table(
        os.path.join(table_dir, "terminologicals.parquet"), columns=["terminology_class", "concept_id", "content", "language_id"]
    ).to_pylist()
    concepts = set(pq.read_table(os.path.join(table_dir, "concepts.parquet"), columns=["id"]).column("id").to_pylist())
    rows = [
        (e["concept_id"], e["content"], e["language_id"])
        for e in entries
        if e["terminology_class"] == "term" and e["concept_id"] in concepts
    ]
    expected = union_find_clusters(rows)
    got = {r.concept_id: (r.cluster_id, r.cluster_size) for r in homonym_concept_clusters(spark, table_dir).collect()}
    assert got == expected
