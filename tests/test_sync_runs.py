"""Changes between two states of a table, on rows written out here."""

from __future__ import annotations

from termweave.plans.sync_runs import table_changes

SCHEMA = "id long, ext_id string, is_deprecated boolean"


def test_changes_of_earlier_later_and_missing_ids(spark):
    before = spark.createDataFrame([(1, "A", False), (3, "B", None), (5, "C", True)], SCHEMA)
    # 2 is new though its id is below the highest earlier one; 6 is above it
    after = spark.createDataFrame([(1, "A", True), (2, "D", False), (3, "B", None), (5, "C", True), (6, "E", None)], SCHEMA)
    found = {tuple(r) for r in table_changes("concepts", before, after).drop("table_name", "terminology_class").collect()}
    assert found == {("update", "A", False, True), ("insert", "D", None, False), ("insert", "E", None, None)}
    everything_new = table_changes("concepts", before.limit(0), after)
    assert everything_new.where("action = 'insert'").count() == 5


def test_rows_above_all_earlier_ids_join_nothing(spark):
    before = spark.createDataFrame([(1, "A", False)], SCHEMA)
    after = spark.createDataFrame([(1, "A", False), (2, "B", False)], SCHEMA)
    plan = table_changes("concepts", before, after)._jdf.queryExecution().optimizedPlan().toString()
    assert "<= 1)" in plan and "> 1)" in plan
