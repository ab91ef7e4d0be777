"""Distinct counts from daily summaries against exact counts."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from chanlake.operators import periods
from chanlake.plans.history import daily_distinct_counts
from chanlake.plans import inputs
from chanlake.session import work_dir
from tests.conftest import tables_dir

STARTS = {"day": lambda d: d, "week": lambda d: d - dt.timedelta(d.weekday()), "month": lambda d: d.replace(day=1),
          "year": lambda d: d.replace(month=1, day=1)}


def exact(rows):
    out = {}
    for day, channel, message, text in rows:
        for period, start in STARTS.items():
            if day is not None:
                out.setdefault((period, start(day)), []).append((channel, message, text))
    return {k: (len(v), len({r[:2] for r in v}), len({r[0] for r in v} - {None}), len({r[2] for r in v} - {None})) for k, v in out.items()}


def check(found, rows):
    expected = exact(rows)
    found = {(r[0], r[1]): tuple(r[2:]) for r in found}
    assert found.keys() == expected.keys()
    for key, (records, *counts) in expected.items():
        assert found[key][0] == records
        assert all(abs(got - count) <= 0.05 * count for got, count in zip(found[key][1:], counts)), key


def test_loads_in_any_order_give_the_same_counts(spark):
    rng = random.Random(4)
    days = [dt.date(2023, 12, 30), dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 2, 29), None]
    rows = [(rng.choice(days), rng.choice(["a", "A", "a ", "", None]), rng.randrange(20_000), rng.choice(["", None, f"t{rng.randrange(9000)}"]))
            for _ in range(40_000)] + [(dt.date(2031, 5, 5), None, 1, None)] * 3
    staged = spark.createDataFrame(rows, "message_day date, channel_name string, message_id long, message_text string")
    january = staged.where("message_day = '2024-01-01'")
    others = staged.where("message_day is null or message_day != '2024-01-01'")
    results = []
    for loads in ([staged], [january, others], [others.repartition(7), january.where("message_id < 500"), january.where("message_id >= 500")]):
        path = work_dir(spark, "test-summaries")
        for load in loads:
            periods.add_to_summaries(spark, load, path)
        summaries = periods.read_written(spark, path, periods.SUMMARY)
        assert summaries.count() == 5
        results.append(sorted(tuple(r) for r in periods.period_counts(summaries).collect()))
    check(results[0], rows)
    assert results[0] == results[1] == results[2]


def test_counts_of_the_lake(spark):
    for data_set in ("sf0.001", "odd"):
        rows = inputs.staged(spark, tables_dir(data_set)).select(F.to_date("message_day"), "channel_name", "message_id", "message_text").collect()
        check(daily_distinct_counts(spark, tables_dir(data_set)).collect(), [tuple(r) for r in rows])
