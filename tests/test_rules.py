"""Rule-heavy jobs on hand-made rows (all names and requests made up for the test)."""

from __future__ import annotations

import datetime as dt

from chanlake.operators import reconcile
from chanlake.schemas import CHANNEL_CATALOG, LAKE_RECORD


def test_unknown_channels_and_near_matches(spark):
    t = dt.datetime(2024, 1, 1)
    catalog = spark.createDataFrame([
        ("NileRx", "Medical", True, t), ("AbayShop", "Other", False, t), ("abayshop ", "Other", True, t),
        ("Tana", None, True, t)], CHANNEL_CATALOG)
    rows = [("d/x.json", name, 1, None, None, None, None, "2024-01-01T00:00:00.000001+00:00", None)
            for name in ["NileRx", "nilerx", "nilerx", " NileRx ", "ABAYSHOP", "unknown", None, "Tana"]]
    lake = spark.createDataFrame(rows, LAKE_RECORD)
    got = {r["channel_name"]: (r["records"], r["near_match"])
           for r in reconcile.unknown_channels(lake, catalog).collect()}
    assert got == {"nilerx": (2, "NileRx"), " NileRx ": (1, "NileRx"), "ABAYSHOP": (1, None),
                   "unknown": (1, None)}
