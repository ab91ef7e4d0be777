"""Loading the lake: ids, idempotent loads, resumable file loads and failures."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chanlake.operators import loading
from chanlake.plans import inputs
from chanlake.schemas import RAW_MESSAGES
from tests.conftest import assert_same_rows, rows_of_spark, tables_dir

VALUE_COLS = [c for c in RAW_MESSAGES.fieldNames() if c != "id"]


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="chanlake-"), name)


def test_load_appends_every_row_with_increasing_ids(spark):
    lake = inputs.lake(spark, tables_dir("odd"))
    path = _fresh("raw")
    loading.load_lake(spark, lake, path)
    first = loading.read_raw(spark, path)
    first_max = first.agg(F.max("id")).first()[0]
    loading.load_lake(spark, lake, path)
    both = loading.read_raw(spark, path)
    n = lake.count()
    assert both.count() == 2 * n
    assert both.select("id").distinct().count() == 2 * n
    assert both.agg(F.min("id")).first()[0] >= 1
    second = both.join(first.select("id"), "id", "left_anti")
    assert second.agg(F.min("id")).first()[0] > first_max
    expected = rows_of_spark(loading.lake_to_raw(lake), VALUE_COLS)
    assert_same_rows(rows_of_spark(first, VALUE_COLS), expected)


def test_skip_existing_keeps_earliest_record_and_reload_is_noop(spark):
    lake = inputs.lake(spark, tables_dir("odd"))
    path = _fresh("raw")
    loading.load_lake_skip_existing(spark, lake, path)
    once = rows_of_spark(loading.read_raw(spark, path), VALUE_COLS)
    loading.load_lake_skip_existing(spark, lake, path)
    loading.load_lake_skip_existing(spark, lake, path)
    table = loading.read_raw(spark, path)
    assert_same_rows(rows_of_spark(table, VALUE_COLS), once)
    keys = lake.select("channel_name", "message_id").distinct().count()
    assert table.count() == keys
    # Brute force: the earliest scraped record of every key, NULL keys grouped.
    raw = loading.lake_to_raw(lake).collect()
    best = {}
    for r in raw:
        key = (r["channel_name"], r["message_id"])
        rank = (r["scraped_at"] is None, r["scraped_at"] or 0,
                tuple((r[c] is not None, r[c]) for c in
                      ["message_date", "message_text", "has_image", "image_path", "raw_data"]))
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    expected = [tuple(r[c] for c in VALUE_COLS) for _, r in best.values()]
    actual = [tuple(r[c] for c in VALUE_COLS) for r in table.collect()]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_incremental_load_resumes_after_stop_without_loss_or_duplicates(spark):
    lake = inputs.lake(spark, tables_dir("sf0.001"))
    root = _fresh("raw-inc")
    assert loading.load_new_files(spark, lake, root, max_files=25) == 25
    # A run stopped after writing its rows but before the ledger row.
    orphan = loading.with_row_ids(loading.lake_to_raw(lake.limit(40), keep_source_file=True), 0)
    orphan.write.mode("overwrite").parquet(f"{root}/data/batch_id=1")
    lake.select("source_file").distinct().write.parquet(f"{root}/{loading.FILES}/batch_id=1")
    while loading.load_new_files(spark, lake, root, max_files=200) > 0:
        pass
    assert loading.load_new_files(spark, lake, root) == 0
    out = loading.read_appended(spark, root)
    assert out.select("id").distinct().count() == out.count()
    expected = rows_of_spark(loading.lake_to_raw(lake, keep_source_file=True), ["source_file"] + VALUE_COLS)
    assert_same_rows(rows_of_spark(out, ["source_file"] + VALUE_COLS), expected)
