"""Column expressions: flag readings, presence tests, folding and search vectors."""

from __future__ import annotations

from pyspark.sql import functions as F

from termweave.functions.flags import flag_reading, lenient_flag, strict_flag
from termweave.functions.text import fold_space_case, non_empty, search_words, with_tsvector


def test_search_vector_example(spark):
    df = spark.createDataFrame([(1, "Válvula de PRESIÓN de 3/4")], "id long, content string")
    row = with_tsvector(df, F.col("content")).first()
    got = [(t.lexeme, list(t.positions)) for t in row.tsv_content]
    assert got == [("3", [5]), ("4", [6]), ("de", [2, 4]), ("presion", [3]), ("valvula", [1])]


def test_search_vector_empty_null_and_special_letters(spark):
    df = spark.createDataFrame(
        [(1, None), (2, ""), (3, "  -- "), (4, "Straße ØL æble Œuvre")], "id long, content string"
    )
    rows = {r.id: [(t.lexeme, list(t.positions)) for t in r.tsv_content] for r in with_tsvector(df, F.col("content")).collect()}
    assert rows[1] == [] and rows[2] == [] and rows[3] == []
    assert rows[4] == [("aeble", [3]), ("oeuvre", [4]), ("ol", [2]), ("strasse", [1])]


def test_search_vector_ignores_case_and_accents(spark):
    df = spark.createDataFrame([(1, "Árbol ÉPICO niño"), (2, "arbol epico NINO")], "id long, content string")
    rows = [r.tsv_content for r in with_tsvector(df, F.col("content")).orderBy("id").collect()]
    assert rows[0] == rows[1]


def test_search_vector_long_text_positions(spark):
    words = " ".join(f"w{i % 7}" for i in range(5000))
    df = spark.createDataFrame([(1, words)], "id long, content string")
    tsv = with_tsvector(df, F.col("content")).first().tsv_content
    assert [t.lexeme for t in tsv] == [f"w{i}" for i in range(7)]
    assert list(tsv[0].positions) == list(range(1, 5001, 7))


def test_search_words_order(spark):
    got = spark.range(1).select(search_words(F.lit("Ça va, ÇA VA? 12ab")).alias("w")).first().w
    assert got == ["ca", "va", "ca", "va", "12ab"]


def test_flag_readings(spark):
    values = ["1", "0", "true", "f", "x", " 1", "", None, "OFF", "ye"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", strict_flag(F.col("v")).alias("s"), lenient_flag(F.col("v")).alias("l"),
                     flag_reading(F.col("v")).alias("r")).collect()
    got = {r.v: (r.s, r.l, r.r) for r in rows}
    assert got["1"] == (True, True, "true")
    assert got["0"] == (False, False, "false")
    assert got["true"] == (True, False, "true")
    assert got["f"] == (False, False, "false")
    assert got["x"] == (None, False, "invalid")
    assert got[" 1"] == (True, False, "true")
    assert got[""] == (None, False, "invalid")
    assert got[None] == (None, False, "null")
    assert got["OFF"] == (False, False, "false")
    assert got["ye"] == (True, False, "true")


def test_presence_and_space_case_folding(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("  Foo   BAR ",)], "v string")
    rows = df.select(non_empty(F.col("v")).alias("p"), fold_space_case(F.col("v")).alias("f")).collect()
    assert [r.p for r in rows] == [False, False, True, True]
    assert rows[3].f == "foo bar"
