"""The incrementally updated star: keys that stay, totals that match a full build."""

from __future__ import annotations

import tempfile
from datetime import date

from pyspark.sql import functions as F

from chanlake.plans import incremental, inputs, star
from chanlake.sources.tables import read_written
from tests.conftest import assert_same_rows, compare_with_sql, duck, rows_of_spark, tables_dir

VALUES = ["message_id", "channel_name", "message_date", "message_text", "text_length", "has_image", "image_path",
          "views", "forwards", "scraped_at"]


def keys(spark, version, name, key, natural):
    return {r[natural]: r[key] for r in read_written(spark, f"{version}/{name}").collect()}


def test_runs_add_up_to_a_full_build(spark):
    for data_set in ("odd", "sf0.01"):
        folder = tables_dir(data_set)
        root = tempfile.mkdtemp(prefix="chanlake-star-")
        lake, catalog = inputs.lake(spark, folder), inputs.catalog(spark, folder)
        early = lake.where(F.col("source_file") < "2024-01-01")
        first = incremental.load_and_update(spark, early, catalog, root)
        second = incremental.load_and_update(spark, lake, catalog, root)
        assert incremental.load_and_update(spark, lake, catalog, root) == second != first

        fact = incremental.read_fact(spark, f"{root}/star", second)
        con = duck(folder)
        compare_with_sql(fact, con, star.MESSAGE_FACT_SQL, VALUES)
        for name, key, natural, sql in (("dim_channels", "channel_key", "channel_name", star.CHANNEL_DIMENSION_SQL),
                                        ("dim_dates", "date_key", "full_date", star.DATE_DIMENSION_SQL)):
            dimension = read_written(spark, f"{second}/{name}")
            compare_with_sql(dimension, con, sql, [c for c in dimension.columns if c != key])
            before, after = (keys(spark, v, name, key, natural) for v in (first, second))
            assert before.items() <= after.items() and sorted(after.values()) == list(range(1, len(after) + 1))
            added = sorted(set(after) - set(before), key=lambda v: (v is None, v.encode() if isinstance(v, str) else v))
            assert [after[v] for v in added] == list(range(len(before) + 1, len(after) + 1))
            joined = {(r[0], r[1]) for r in fact.select(F.col("channel_name") if name == "dim_channels" else F.date_trunc(
                "day", "message_date").cast("timestamp_ntz"), key).distinct().collect()}
            assert joined == {(v, None if v is None else k) for v, k in after.items()}


def test_a_stopped_run_is_taken_up(spark, monkeypatch):
    folder = tables_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="chanlake-star-")
    lake, catalog = inputs.lake(spark, folder), inputs.catalog(spark, folder)

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "publish_snapshot", stopped)
        try:
            incremental.load_and_update(spark, lake, catalog, root)
        except RuntimeError:
            pass
    version = incremental.load_and_update(spark, lake, catalog, root)
    fact = incremental.read_fact(spark, f"{root}/star", version)
    assert_same_rows(rows_of_spark(fact), rows_of_spark(star.fct_messages(spark, folder)))


def test_cutoff_changes_keys_only(spark):
    folder = tables_dir("sf0.001")
    for cutoff in (date(1900, 1, 1), date(2023, 6, 1)):
        fact = incremental.star_schema_incremental(spark, folder, cutoff)
        compare_with_sql(fact, duck(folder), star.MESSAGE_FACT_SQL, VALUES)
