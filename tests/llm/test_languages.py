"""Language filters on invented languages, each with its own syllables, and on held-out documents."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa

from termweave.llm import languages

SYLLABLES = {"aa": ["ba", "ko", "ri", "ñe"], "bb": ["sch", "ung", "er", "ü"], "cc": ["ба", "ко", "ри"], "dd": ["ba", "tu", "ol"]}


def invented(r: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randint(2, 4))) for _ in range(words))


def labelled(spark, seed: int = 1, n: int = 200):
    r = random.Random(seed)
    return spark.createDataFrame([(lang, invented(r, lang, 30)) for lang in SYLLABLES for _ in range(n)] + [(None, "lost"), ("aa", None)], "lang string, text string")


def test_triples_are_every_letter_with_its_neighbours(monkeypatch):
    monkeypatch.setattr(languages, "PIECE", 3)
    texts = ["Ab, c", "", "ÉD"]
    got = [(row, key) for rows, keys in languages.triples(pa.array(texts, pa.string())) for row, key in zip(rows.tolist(), keys.tolist())]
    code = lambda *c: sum(ord(x) << 21 * (2 - i) if x else 0 for i, x in enumerate(c))
    assert got == [(0, code("", "a", "b")), (0, code("a", "b", "")), (0, code("", "c", "")), (2, code("", "é", "d")), (2, code("é", "d", ""))]


def test_filter_finds_all_languages_of_a_triple(spark):
    fitted = languages.fit_languages(labelled(spark))
    assert sorted(fitted.languages) == sorted(SYLLABLES)
    sizes, held = fitted.count(pa.array(["baba", "zzzz"]))
    of = dict(zip(fitted.languages, held.T))
    assert sizes.tolist() == [4, 4]
    # "baba" could be of either language that has the syllable; nothing but chance holds the other text
    assert of["aa"][0] > 3.9 and of["dd"][0] > 3.9 and of["bb"][0] < 0.1
    assert max(abs(held[1])) < 0.1


def test_more_languages_than_a_word_has_bits(spark):
    names = [f"l{i:02}" for i in range(70)]
    rows = [(name, f"{chr(0x4E00 + 10 * i)}{chr(0x4E01 + 10 * i)}") for i, name in enumerate(names)]
    fitted = languages.fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    assert [x.lang_pred for x in languages.name_languages(docs, fitted).orderBy("doc_id").collect()] == names


def test_odd_rows(spark):
    fitted = languages.fit_languages(labelled(spark))
    r = random.Random(9)
    long = invented(r, "bb", 300_000)
    rows = [(1, None), (2, ""), (3, "12 34 !"), (4, long), (4, long), (None, invented(r, "cc", 5)), (5, "漢字")]
    docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, score int")
    got = languages.name_languages(docs, fitted).collect()
    assert len(got) == len(rows)
    found = {x.doc_id: x.lang_pred for x in got}
    assert [found[k] for k in (1, 2, 3, 4, None)] == ["und", "und", "und", "bb", "cc"]
    assert found[5] in SYLLABLES and all(0 <= x.score <= 1 for x in got)
    assert languages.name_languages(docs.limit(0), fitted).count() == 0
    nothing = languages.fit_languages(docs.selectExpr("cast(null as string) lang", "text"))
    assert {x.lang_pred for x in languages.name_languages(docs, nothing).collect()} == {"und"}


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = languages.document_languages(spark, folder).toPandas()
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").toPandas()
    both = got[got.held_out].merge(truth, on="doc_id")
    assert len(both) > 250 and np.mean(both.lang == both.lang_pred) > 0.98
