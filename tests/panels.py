"""Small panels built by the tests (made up for the tests, not real filings)."""

from __future__ import annotations

import datetime as dt

from bankpanel.sources.parquet import PANEL_SCHEMA

T1 = dt.date(2020, 3, 31)
T2 = dt.date(2020, 6, 30)

# rssdid, bhcid, date, assets, equity, cash: the golden panel.  Each row plants
# one rule: constant liquidity (bank 1), negative equity netting in the parent
# (bank 2), the placeholder parent (bank 3), an invalid first row and a share of
# exactly 0.25 (bank 4), leverage above the histogram cap (bank 5), a single
# observation (bank 6), zero assets and missing equity (bank 7).
GOLDEN_ROWS = [
    ("1", "10", T1, 100.0, 10.0, 10.0),
    ("1", "10", T2, 200.0, 10.0, 20.0),
    ("2", "10", T1, 100.0, 20.0, 5.0),
    ("2", "10", T2, 100.0, -5.0, 10.0),
    ("3", "0", T1, 200.0, 10.0, 40.0),
    ("3", "0", T2, 300.0, 20.0, 30.0),
    ("4", None, T1, 50.0, 0.0, 5.0),
    ("4", None, T2, 600.0, 30.0, 30.0),
    ("5", "20", T1, 1000.0, 10.0, None),
    ("5", "20", T2, 1000.0, 50.0, None),
    ("6", "30", T1, 2000.0, 100.0, 500.0),
    ("7", "40", T1, 0.0, 5.0, 1.0),
    ("7", "40", T2, 100.0, None, -1.0),
]


def panel(spark, rows):
    """A staged panel from ``(rssdid, bhcid, date, assets, equity, cash)`` tuples."""
    full = [
        (r[0], None, None, r[1], r[2], None, None, None, None, r[3], r[4], r[5], None, None, None) for r in rows
    ]
    return spark.createDataFrame(full, PANEL_SCHEMA)


def golden(spark):
    return panel(spark, GOLDEN_ROWS)
