"""Changes over time, on small made-up panels with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bankpanel.plans import dynamics
from tests.panels import panel

Q = [dt.date(2019, 3, 31), dt.date(2019, 6, 30), dt.date(2019, 9, 30), dt.date(2019, 12, 31), dt.date(2020, 3, 31), dt.date(2020, 6, 30)]


def rows(df):
    return in_order(map(tuple, df.collect()))


def in_order(found):
    return sorted(found, key=lambda row: [*map(str, row)])


def test_parent_spells_end_at_other_parents_but_not_at_gaps(spark):
    filed = [("1", "10", 0), ("1", "10", 1), ("1", "10", 1), ("1", "20", 2), ("1", "10", 3), ("1", None, 4), ("1", "10", 5),
             ("2", "10", 0), ("2", "20", 0), ("2", "20", 3), (None, "10", 0), ("3", "0", 2)]
    found = dynamics.parent_history(panel(spark, [(b, h, Q[q], 1.0, 1.0, 1.0) for b, h, q in filed]))
    assert found.columns == ["rssdid", "bhcid", "first_date", "last_date", "dates"]
    assert rows(found) == in_order([
        ("1", "10", Q[0], Q[1], 2), ("1", "20", Q[2], Q[2], 1), ("1", "10", Q[3], Q[5], 2),
        ("2", "10", Q[0], Q[0], 1), ("2", "20", Q[0], Q[3], 2), ("3", "0", Q[2], Q[2], 1),
    ])


def test_change_of_leverage_is_the_sum_of_its_drivers(spark):
    filed = [("1", Q[0], 100.0, 10.0), ("2", Q[0], 300.0, 10.0), ("1", Q[2], 120.0, 10.0), ("3", Q[2], 80.0, 40.0), ("4", Q[3], 50.0, 10.0), ("4", Q[3], -1.0, 9.0)]
    found = rows(dynamics.leverage_change_drivers(panel(spark, [(b, None, d, a, e, 0.0) for b, d, a, e in filed])))
    assert found[0] == (Q[0], None, 20.0, None, None, None, None)
    assert found[1] == (Q[2], Q[0], 4.0, -16.0, 2.0, -8.0, -10.0)
    assert found[2] == (Q[3], Q[2], 5.0, 1.0, None, None, None)


def test_gaps_tell_rejected_filings_from_missing_ones(spark):
    filed = [("1", Q[0], 9.0), ("1", Q[2], -1.0), ("1", Q[2], -1.0), ("1", Q[5], 9.0), ("1", Q[5], 9.0), ("2", Q[0], 9.0), ("2", Q[1], 9.0), ("2", Q[4], -1.0)]
    found = dynamics.leverage_gaps(panel(spark, [(b, None, d, 90.0, e, 0.0) for b, d, e in filed]))
    assert rows(found) == [("1", Q[1], 0), ("1", Q[2], 2), ("1", Q[3], 0), ("1", Q[4], 0)]


def test_turnover_ranks_each_year_by_itself(spark):
    # Four banks in either year; the smallest and the largest swap places, and one is seen once.
    sizes = {"1": (10.0, 900.0), "2": (20.0, 20.0), "3": (30.0, 30.0), "4": (900.0, 10.0), "5": (5.0, None)}
    filed = [(b, None, Q[y * 4], size, 1.0, 0.0) for b, both in sizes.items() for y, size in enumerate(both) if size]
    found = {r["scheme"]: tuple(r)[1:] for r in dynamics.leverage_turnover(panel(spark, filed)).collect()}
    # By count, banks 5, 1, 2, 3, 4 are in quartiles 1, 1, 2, 3, 4 first, and 4, 2, 3, 1 in 1 to 4 then.
    assert found == {"ew": (5, 2, 0.4), "vw": (5, 2, 0.4)}
    assert dynamics.leverage_turnover(panel(spark, [])).count() == 0


def test_banks_and_companies_with_equal_ids_are_different_owners(spark):
    filed = [("7", None, 30.0), ("1", "7", 10.0), ("2", "7", 20.0), ("8", "0", 60.0), ("9", "0", float("nan")), (None, None, 5.0), (None, "7", None)]
    df = panel(spark, [(b, h, Q[0], 1.0, 1.0, 1.0) for b, h, _ in filed]).drop("deposits")
    amounts = spark.createDataFrame([(b, h, d) for b, h, d in filed], "b string, h string, deposits double")
    joined = df.join(amounts, F.col("rssdid").eqNullSafe(F.col("b")) & F.col("bhcid").eqNullSafe(F.col("h")))
    (found,) = dynamics.deposit_concentration(joined).collect()
    assert tuple(found)[:3] == (Q[0], 3, 120.0)
    assert found["hhi"] == pytest.approx(0.25**2 * 2 + 0.5**2)
