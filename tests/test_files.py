"""Reading the registry files as delivered (CSV) and round-tripping them through Parquet."""

from __future__ import annotations

from termweave.sources.files import convert_to_parquet, read_dump_csv, read_feed_csv
from termweave.sources.schemas import DUMP_COLUMNS, FEED_COLUMNS


def _line(values):
    out = []
    for v in values:
        if v is None:
            out.append("")
        else:
            out.append('"' + v.replace('"', '""') + '"')
    return ",".join(out)


def test_dump_csv_by_position_with_nulls_quotes_and_newlines(spark, tmp_path):
    # Made-up registry rows for the test.
    first = [None] * len(DUMP_COLUMNS)
    first[:7] = ["7301-1#TM-1#1", "7301-1#CN-1#1", "7301-1#LG-1#1", "es", "ES", "español", 'VÁLVULA 1/2" de "bola"']
    first[DUMP_COLUMNS.index("abbreviation_content")] = "NULL"
    first[DUMP_COLUMNS.index("definition_content")] = "línea uno\nlínea dos, con coma"
    first[DUMP_COLUMNS.index("concept_is_deprecated")] = ""
    second = [None] * len(DUMP_COLUMNS)
    second[0] = "7301-1#TM-2#1"
    path = tmp_path / "dump.csv"
    path.write_text(_line(first) + "\n" + _line(second) + "\n", encoding="utf-8")

    rows = {r.term_id: r for r in read_dump_csv(spark, str(path)).collect()}
    a = rows["7301-1#TM-1#1"]
    assert a.language_name == "español"
    assert a.term_content == 'VÁLVULA 1/2" de "bola"'
    assert a.definition_content == "línea uno\nlínea dos, con coma"
    assert a.abbreviation_content == "NULL"
    assert a.concept_is_deprecated == ""
    assert a.term_url is None
    assert all(v is None for k, v in rows["7301-1#TM-2#1"].asDict().items() if k != "term_id")


def test_feed_csv_skips_the_header_and_round_trips_through_parquet(spark, tmp_path):
    header = ",".join(f"col{i}" for i in range(len(FEED_COLUMNS)))
    # Made-up feed rows for the test.
    row = ["7301-1#CN-9#1", "7301-1#TM-9#1", "cárter", None, None, None, "NULL", "7301-1#LG-1#1", "es",
           "7301-1#OG-1#1", "Compañía", None]
    path = tmp_path / "feed.csv"
    path.write_text(header + "\n" + _line(row) + "\n" + _line(row) + "\n", encoding="utf-8")
    feed = read_feed_csv(spark, str(path))
    assert feed.columns == FEED_COLUMNS
    got = [tuple(r) for r in feed.collect()]
    assert got == [tuple(row), tuple(row)]
    convert_to_parquet(feed, str(tmp_path / "feed.parquet"))
    back = [tuple(r) for r in spark.read.parquet(str(tmp_path / "feed.parquet")).collect()]
    assert back == got
