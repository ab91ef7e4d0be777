"""Versioned snapshots: readers see only fully written versions."""

from __future__ import annotations

import tempfile

from chanlake.sources.tables import current_snapshot, publish_snapshot


def test_unpublished_version_stays_invisible(spark):
    root = tempfile.mkdtemp(prefix="chanlake-snap-")
    assert current_snapshot(spark, root) is None
    df = spark.range(3)
    first = publish_snapshot(spark, root, {"t": lambda d: df.write.parquet(f"{d}/t")})
    assert current_snapshot(spark, root) == first
    # A writer that stopped after its first table: no marker, so not current.
    spark.range(5).write.parquet(f"{root}/v999999999999999-partial/t")
    assert current_snapshot(spark, root) == first
    second = publish_snapshot(spark, root, {"t": lambda d: spark.range(7).write.parquet(f"{d}/t"),
                                            "u": lambda d: spark.range(1).write.parquet(f"{d}/u")})
    assert second > first
    assert spark.read.parquet(f"{current_snapshot(spark, root)}/t").count() in (7,)
