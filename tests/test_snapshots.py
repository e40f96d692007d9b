import pytest
from pyspark.sql import functions as F

from sitebeacon.operators.snapshots import pack_snapshots, unpack_snapshots
from tests.support import create_df, sort_rows, collect_sorted


@pytest.mark.parametrize(("snapshots", "kept"), [(3, 1), (64, 1), (130, 3)])
def test_pack_unpack_round_trip_returns_distinct_rows_per_snapshot(
    spark, snapshots, kept
):
    step_by_text = {"always": 1, None: 2, "seldom": 63}
    rows = [
        (text, snapshot_id)
        for text, step in step_by_text.items()
        for snapshot_id in range(0, snapshots, step)
    ]
    snapshot_ids = [F.lit(snapshot_id) for snapshot_id in [*range(snapshots), 0]]
    packed_df = pack_snapshots(
        create_df(spark, rows * 2, "text string, stamp int"), "stamp", snapshot_ids
    )
    assert packed_df.filter("text = 'always'").count() == kept
    assert collect_sorted(
        unpack_snapshots(packed_df, "stamp", snapshot_ids)
    ) == sort_rows(rows)
