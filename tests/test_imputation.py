"""Missing counts filled from the same slot: values, and how the slot means reach the rows."""

from __future__ import annotations

from pedalflow.operators.insights import impute_missing_counts

# Made-up lake rows: two counted rounds and a missing one in one slot, and a missing count without a site.
ROWS = [("cycleway", "f", "S1", "w", "A", "North", "Cars", 0, 4), ("cycleway", "f", "S1", "w", "B", "North", "Cars", 0, 7),
        ("cycleway", "f", "S1", "w", "C", "North", "Cars", 0, None), ("cycleway", "f", None, "w", "C", "North", "Cars", 0, None)]
SCHEMA = ("programme string, source_file string, site_id string, wave string, round string, direction string, mode string, "
          "time_s int, count bigint, date date")


def test_slot_means_are_never_broadcast(spark):
    filled = impute_missing_counts(spark.createDataFrame([(*r, None) for r in ROWS], SCHEMA))
    assert {(r.site_id, r.imputed_count) for r in filled.collect()} == {("S1", 5.5), (None, None)}
    assert "Broadcast" not in filled._jdf.queryExecution().executedPlan().toString()
