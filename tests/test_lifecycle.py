"""Survival, takeovers and names, on small made-up panels with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from bankpanel.plans import lifecycle
from tests.panels import panel

Q = [dt.date(2019, 3, 31), dt.date(2019, 6, 30), dt.date(2019, 9, 30), dt.date(2019, 12, 31)]
DIRECTORY = ["kind", "unique_id", "name", "first_date", "last_date", "lead_bank", "banks"]


def test_banks_that_still_file_leave_the_risk_set_without_ending(spark):
    # One quartile each: with a single size rank per bank, four banks fill four quartiles.
    spans = {"1": (0, 1), "2": (0, 3), "3": (2, 2), "4": (0, 2)}
    filed = [(b, None, Q[q], 10.0 * int(b), 1.0, 0.0) for b, ends in spans.items() for q in (*ends, ends[0])]
    found = {r["quartile"]: tuple(r)[1:] for r in lifecycle.bank_survival(panel(spark, filed)).collect()}
    assert found == {"Q1_small_ew": (1, 1, 1, 0.0), "Q2_ew": (3, 1, 0, 1.0), "Q3_ew": (0, 1, 1, 0.0), "Q4_large_ew": (2, 1, 1, 0.0)}
    assert lifecycle.bank_survival(panel(spark, [])).count() == 0


def test_takeovers_count_once_and_first_parents_never(spark):
    # Bank 1 joins company 10 in the third quarter (filed twice); bank 2 has had its parent from the start.
    filed = [("1", "0", Q[0], 10.0), ("1", "0", Q[1], 20.0), ("1", "10", Q[2], 40.0), ("1", "10", Q[2], 40.0), ("2", "20", Q[0], 30.0), ("2", "20", Q[2], 10.0)]
    found = lifecycle.acquisition_event_study(panel(spark, [(b, h, d, a, 1.0, 0.0) for b, h, d, a in filed]))
    assert {r["quarter"]: tuple(r)[1:] for r in found.collect()} == {-2: (1, -10.0), -1: (1, 0.0), 0: (1, 10.0)}


def test_a_company_is_named_after_its_largest_bank(spark):
    nan = float("nan")
    filed = [("1", "10", Q[0], 900.0, "Old  Name "), ("1", "10", Q[1], nan, "First\t Bank"), ("1", "10", Q[2], None, "  "), ("2", "10", Q[2], None, None),
             ("3", "0", Q[0], 5.0, "b"), ("3", "0", Q[0], 5.0, "a"), (None, "20", Q[1], 5.0, "c"), ("10", None, Q[0], 1.0, None)]
    names = spark.createDataFrame([(float(i), f[4]) for i, f in enumerate(filed)], "equity double, name string")
    rows = panel(spark, [(b, h, d, a, float(i), 0.0) for i, (b, h, d, a, _) in enumerate(filed)]).drop("name").join(names, "equity")
    found = lifecycle.entity_directory(rows)
    assert found.columns == DIRECTORY
    assert {tuple(r) for r in found.collect()} == {
        ("bank", "1", "First Bank", Q[0], Q[2], "1", 1), ("bank", "2", None, Q[2], Q[2], "2", 1), ("bank", "3", "a", Q[0], Q[0], "3", 1),
        ("bank", "10", None, Q[0], Q[0], "10", 1), ("holding", "10", "First Bank", Q[0], Q[2], "1", 2), ("holding", "20", None, Q[1], Q[1], None, 0)}
