"""Validity end timestamps for timeline entries."""

from swipewatch.operators.skew import Groups
from swipewatch.operators.timelines import END_OF_TIME_MICROS, add_validity_end
from tests.compare import collect_by_event_id


def test_validity_ends_at_next_entry_without_materializing(spark, either_plan):
    entries_df = spark.range(200).selectExpr(
        "string(id) AS event_id", "id % 2 AS key", "id", "id div 6 AS at_micros"
    )
    intervals_df = add_validity_end(
        entries_df, Groups.of(entries_df, "key"), ["at_micros", "id"]
    )
    assert collect_by_event_id(intervals_df, "until_micros") == {
        str(n): (n + 2) // 6 if n < 198 else END_OF_TIME_MICROS for n in range(200)
    }
    assert not intervals_df.inputFiles()
