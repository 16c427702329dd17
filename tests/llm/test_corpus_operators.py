"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows.

The texts, addresses and numbers below are invented for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from termweave.llm import byte_pairs, exact_copies, licenses, mixing, near_copies, personal_data, repeated_passages, sharding, toxicity, vector_copies
from termweave.session import materialize

ODD = [(1001, None), (1002, ""), (1003, " \n\t "), (1004, "one"), (1004, "one"), (None, "lost words here now again"), (1005, "long " * 6000)]


def invented(n: int, seed: int) -> list[str]:
    r = random.Random(seed)
    words = ["".join(r.choice(["ba", "ko", "ri", "tu", "mé"]) for _ in range(r.randint(1, 4))) for _ in range(400)]
    return [" ".join(r.choice(words) for _ in range(r.randint(5, 80))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = invented(60, 1)
    texts += [t.replace(" ", "  ", 1) for t in texts[:5]] + [t + " end" for t in texts[5:20]] + texts[:8]
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, i) for i, t in enumerate(texts)] + [(i, t, "s1", 0) for i, t in ODD]
    # two columns that the operators don't know, one named like a result
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(5).cache()


def test_near_copies_equal_brute_force(docs):
    given = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}
    sets = {}
    for i, t in given.items():
        w = t.lower().split()
        sets[i] = {tuple(w[k : k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = {r.doc_id: r for r in near_copies.near_copy_groups(docs, 3, 85).collect()}
    assert {i: got[i].component_id for i in sets} == {i: find(i) for i in sets}
    assert all(got[i].n_shingles == len(sets[i]) for i in sets)
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_an_original_keeps_all_its_edited_copies(spark):
    # each copy has four words of its own, so it is similar to the original (136 of 160 shingles) and hardly to other copies
    r = random.Random(8)
    original = [f"w{i}" for i in range(150)]
    texts = [" ".join(original)]
    for n in range(300):
        copy = list(original)
        for k, place in enumerate(r.sample(range(1, 37), 4)):
            copy[4 * place] = f"own{n}x{k}"
        texts.append(" ".join(copy))
    got = near_copies.near_copy_groups(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), 3, 85).collect()
    assert len(got) == 301 and {x.component_id for x in got} == {0}


def test_exact_copies_keep_the_largest_id_and_compare_bytes(spark, docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    # a digest of one letter: nearly everything collides and only the bytes tell texts apart
    for digest in (exact_copies.sha256, lambda t: t.substr(1, 1).cast("binary")):
        for r in exact_copies.exact_copies(docs, digest, files_per_batch=2).collect():
            same = next(v for k, v in groups.items() if hashlib.sha256(k.encode()).hexdigest() == r.text_sha256)
            keep = max((i for i in same if i is not None), default=None)
            assert (r.keep_id, r.group_size, r.kept) == (keep, len(same), r.doc_id == keep)
    left = exact_copies.without_copies(spark, docs, "")
    assert left.columns == docs.columns and left.count() == len(groups)


def test_shards_are_contiguous_and_balanced(docs):
    rows = sharding.balanced_shards(docs, 5).collect()
    assert len(rows) == docs.count()
    by = defaultdict(list)
    for r in rows:
        by[r.shard].append(r)
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in by.values())
    most = max(r.size for r in rows)
    assert all(abs(sum(r.size for r in by[s]) - sum(r.size for r in rows) / 5) <= most for s in range(5))
    assert sharding.balanced_shards(docs.limit(0), 5).count() == 0


def test_mix_reaches_its_targets(spark, docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count()
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.source_size, r.target] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    assert all(abs(v - t) <= 1 and t <= 3 * s + 1e-6 for (s, t), v in taken.items())
    assert abs(sum(t for _, t in taken) - sum(r.size for r in rows)) < 1e-3
    assert mixing.mixed_corpus(spark, docs, "").columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mixed_corpus_comes_in_training_order(spark):
    rows = [(i, t, "abc"[i % 3]) for i, t in enumerate(invented(90, 3))] + [(None, "no id", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    mixed = [r for r in mixing.mix(docs).collect() if r.doc_id is not None]
    for r in mixed:
        assert len(r.positions) == r.copies and r.positions[:1] in ([], [r.position])
        if r.doc_id % 3 == 1:  # a constant schedule: the next reading follows after one pass over the source
            assert np.allclose(np.diff(r.positions), r.source_size / r.target)
    assert max(r.copies for r in mixed) > 1
    got = [r.doc_id for r in mixing.mixed_corpus(spark, docs, "").collect()]
    assert [i for i in got if i is not None] == [i for _, i in sorted((t, r.doc_id) for r in mixed for t in r.positions)]
    assert got.count(None) == 1


def test_encoding_keeps_the_training_order(spark):
    rows = [(i, t, "abc"[i % 3]) for i, t in enumerate(invented(90, 3))]
    mixed = materialize(mixing.mixed_corpus(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), ""))
    want = [r.doc_id for r in mixing.mixed_corpus(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()]
    for docs in (mixed, spark.createDataFrame([(i, "text") for i in want], "doc_id long, text string")):
        got = byte_pairs.tokenized_corpus(spark, docs, "").orderBy("position").collect()
        assert [r.doc_id for r in got] == want and [r.position for r in got] == list(range(len(want)))


def test_byte_pairs_equal_the_tokenizers_library(docs):
    r = random.Random(3)
    texts = ["", "  x\n\n y ", "don't I'll", "<|endoftext|> a<|endoftext|>", "a" * 500, "\x00\x1c\x85​"]
    texts += ["".join(chr(r.choice([r.randrange(32, 127), r.randrange(0x80, 0xD000), r.randrange(0x1F000, 0x1FB00), 32])) for _ in range(80)) for _ in range(60)]
    definition = byte_pairs.read_vocabulary()
    library = Tokenizer.from_str(definition)
    for text, (ids, decoded) in zip(texts, byte_pairs.BytePairCoder(definition).encode(texts)):
        assert ids == ",".join(map(str, library.encode(text, add_special_tokens=False).ids))
        assert decoded.decode() == text
    got = byte_pairs.encode_documents(docs, definition, with_ids=True).collect()
    assert len(got) == docs.count() and all(len(r.ids) == r.n_tokens for r in got)


def test_toxicity_on_held_out_documents(spark):
    r, texts = random.Random(5), invented(900, 2)
    toxic = [int(r.random() < 0.3) for _ in texts]
    texts = [t + " grumblewort" * y + " " + t for t, y in zip(texts, toxic)]  # an invented insult
    docs = spark.createDataFrame([*enumerate(texts), *ODD], "doc_id long, text string")
    labels = spark.createDataFrame([*enumerate(toxic), (None, 1), (3, None)], "doc_id long, toxic int")
    got = toxicity.score_documents(docs, labels).collect()
    held = [(x.predicted, toxic[x.doc_id]) for x in got if x.held_out and x.doc_id is not None and x.doc_id < 900]
    assert len(got) == docs.count() and np.mean([a == b for a, b in held]) > 0.95
    assert all(0 <= x.score <= 1 for x in got)
    assert {x.score for x in toxicity.score_documents(docs, labels.limit(0)).collect()} == {0.0}


def test_neighbouring_empty_texts_keep_their_own_labels():
    texts = [t + " grumblewort" * (i % 2) for i, t in enumerate(invented(80, 7))]  # an invented insult
    model = toxicity.fit(["", "", "", *texts], [0, 1, 0, *(i % 2 for i in range(80))])
    assert ((model.score(pa.array(texts)) >= toxicity.CUT) == np.arange(80) % 2).mean() > 0.95


def test_long_labelled_texts_are_learned_from(spark):
    # an invented insult in the middle of long texts, and no short text at all
    texts = [" ".join(invented(100, 300 + i)) for i in range(160)]
    rows = [(i, f"{t} {'grumblewort ' * (i % 2)}{t}", i % 2) for i, t in enumerate(texts)]
    assert min(len(t) for _, t, _ in rows) > toxicity.TRAINING_BYTES
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score_documents(table.select("doc_id", "text"), table.select("doc_id", "toxic")).where("held_out").collect()
    assert np.mean([r.predicted == r.doc_id % 2 for r in got]) > 0.9


def test_a_text_scores_the_same_in_any_company():
    texts = [t + " grumblewort" * (i % 2) for i, t in enumerate(invented(80, 7))]  # an invented insult
    model = toxicity.fit(texts, [i % 2 for i in range(80)])
    alone = [float(model.score(pa.array([t]))[0]) for t in texts]
    assert np.allclose(model.score(pa.array(texts)), alone, atol=1e-6)


def test_the_cut_counts_long_labelled_documents(spark):
    # invented insults: one marks toxic texts, the other some short toxic ones and many long clean ones
    short, long = invented(600, 11), [" ".join(invented(120, 100 + i)) for i in range(150)]
    kinds = [(" grumblewort", 1)] * 200 + [(" mumpelfritz", 1)] * 60 + [(" mumpelfritz", 0)] * 40 + [("", 0)] * 300
    rows = [(i, t + word, y) for i, (t, (word, y)) in enumerate(zip(short, kinds))] + [(1000 + i, t + " mumpelfritz", 0) for i, t in enumerate(long)]
    assert min(len(t) for i, t, _ in rows if i >= 1000) > toxicity.TRAINING_BYTES
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score_documents(table.select("doc_id", "text"), table.select("doc_id", "toxic")).collect()
    assert np.mean([r.predicted for r in got if r.doc_id >= 1000]) < 0.1
    assert np.mean([r.predicted for r in got if r.doc_id < 200]) > 0.9


def test_personal_data_spans(spark):
    text = "é a@b.c_d@e.fr 999.1.1.1 10.0.0.7 +49 (30) 1234567 4111 1111 1111 1111 x"
    rows = [(1, text), *ODD, (2, "1 " * 5000), (3, "a" * 20000)]
    got = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    place = lambda kind, s: f"{kind}:{text.index(s)}:{text.index(s) + len(s)}"
    want = [place("email", "a@b.c"), place("email", "_d@e.fr"), place("ip", "10.0.0.7")]
    assert got[1].spans.split(",")[:3] == want and (got[1].n_email, got[1].n_ip, got[1].n_card) == (2, 1, 0)
    assert len(got) == 9 and got[1001].spans == "" == got[2].spans


def test_numbers_without_plus_sign_are_found_by_context(spark):
    # all numbers and addresses are made up for the test
    r, rows = random.Random(9), []
    n = lambda k: "".join(r.choice("123456789") for _ in range(k))
    for _ in range(150):
        rows += [f"please call +1 ({n(3)}) {n(3)}-{n(4)} today", f"tel +49 {n(2)} {n(7)} or so", f"seen on 20{r.randint(10, 24)}-{r.randint(10, 12)}-{r.randint(10, 28)} there"]
        rows += [f"costs $ {n(5)}.{n(2)} now", f"order {n(15)}0 shipped", f"release {n(2)}.{n(2)}.{n(3)} is out"]
    asked = ["call 555-867-5309 now", "tel 030 1234567 now", "call 078-05-1120 now", "on 2021-11-12 we met", "pay $ 48211.50 now"]
    docs = spark.createDataFrame([*enumerate(asked), *enumerate(rows, 10)], "doc_id long, text string")
    got = {x.doc_id: x.spans for x in personal_data.personal_data(docs).where("doc_id < 10").collect()}
    assert got == {0: "other:5:17", 1: "other:4:15", 2: "other:5:16", 3: "", 4: ""}


def test_near_vectors_equal_brute_force(spark):
    r = np.random.default_rng(4)
    base = r.standard_normal((60, 32))
    x = np.concatenate([base, base[:20] + 0.1 * r.standard_normal((20, 32)), base[:5], base[:5] * 2])
    rows = [(i, v.tolist(), i % 60 % 2) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [None, 1.0], 1), (904, x[0].tolist(), None), (905, [], 0)]
    got = {v.vec_id: v for v in vector_copies.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([l for _, _, l in rows])
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    assert [got[i].n_links for i in range(len(x))] == (links.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 906))


def test_repeats_equal_brute_force(spark):
    t = invented(12, 6)
    rows = [(i, v) for i, v in enumerate([*t, t[0] + t[1], "x" + t[2] * 3, "ab" * 300, "ab" * 90, None, "", "short"])]
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), with_text=True).collect()}
    seen = set()
    for i, text in rows:
        b = (text or "").encode()
        gone = np.zeros(len(b), dtype=bool)
        for s in range(len(b) - 99):
            if b[s : s + 100] in seen:
                gone[s : s + 100] = True
            seen.add(b[s : s + 100])
        assert bytes(got[i].kept) == bytes(v for v, g in zip(b, gone) if not g)
        assert got[i].n_removed == gone.sum()


def test_licenses_and_inheritance(spark):
    rows = [
        (1, "a/LICENSE", "Licensed under the Apache License, Version 2.0."), (2, "a/b/c.py", "code"), (3, "LICENSE.txt", "Released under the MIT License."),
        (4, "z.py", None), (5, None, "text"), (6, "a/b/d.py", "# This work is licensed under the GNU General Public License, version 3.\ncode"),
    ]
    got = {r.doc_id: (r.license, r.source) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, path string, text string")).collect()}
    assert got == {
        1: ("Apache-2.0", "header"), 2: ("Apache-2.0", "inherited"), 3: ("MIT", "header"), 4: ("MIT", "inherited"), 5: (None, None), 6: ("GPL-3.0", "header"),
    }


def test_whole_licences_notices_and_identifiers(spark):
    notice = (
        "/* frob.c\n *\n * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version.\n */\nint main() {}\n"
    )
    want = {"notice.c": "GPL-2.0", "m.py": "MIT", "a.rs": "MIT OR Apache-2.0", "l.h": "LGPL-2.1", "prose.txt": None}
    texts = {
        "notice.c": notice, "m.py": "# SPDX-License-Identifier: MIT\ncode", "a.rs": "// SPDX-License-Identifier: MIT OR Apache-2.0\ncode",
        "l.h": "/* SPDX-License-Identifier: LGPL-2.1-or-later */", "prose.txt": "The king gave the permission of the house to the men of the town. " * 200,
    }
    for file in Path(licenses.__file__).with_name("license_texts").glob("*.txt"):
        texts[f"{file.stem}/COPYING"], want[f"{file.stem}/COPYING"], want[f"{file.stem}/x.c"] = "Copyright 2020 A. Nyone\n\n" + file.read_text(), file.stem, file.stem
        texts[f"{file.stem}/x.c"] = "int x;"
    files = spark.createDataFrame([(i, *x) for i, x in enumerate(texts.items())], "doc_id int, path string, text string")
    assert {r.path: r.license for r in licenses.scan_licenses(files).collect()} == want


def test_a_document_that_is_a_licence_covers_those_filed_with_it(spark, tmp_path):
    # documents made up for the test
    licence = (Path(licenses.__file__).with_name("license_texts") / "MIT.txt").read_text(encoding="utf-8")
    rows = [
        (1, licence, "en", "a"), (2, "some words", "en", "a"), (3, "some words", "de", "a"), (4, None, "en", "a"), (5, "Licensed under CC BY 4.0.\nand more", "en", "a"),
        (6, "A long story of many other words about rivers, hills and towns.\nReleased under the MIT License.", "en", "b"), (7, "some words", "en", "b"),
    ]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.license, r.source) for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    inherited, none = ("MIT", "inherited"), (None, None)
    assert got == {1: ("MIT", "header"), 2: inherited, 3: none, 4: inherited, 5: ("CC-BY-4.0", "header"), 6: ("MIT", "header"), 7: none}


def test_texts_stay_in_place_when_few_documents_are_confirmed(spark, capsys):
    docs = spark.createDataFrame([(i, f"a b c d {i}") for i in range(20)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sets = near_copies.whole_sets(docs, docs.select("doc_id").where("doc_id < 3"), 3)
        assert sorted(r.doc_id for r in sets.collect()) == [0, 1, 2]
        capsys.readouterr()
        sets.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
