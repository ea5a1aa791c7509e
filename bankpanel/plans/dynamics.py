"""How the panel changes over time: parents, gaps, turnover, concentration and what drives leverage.

Each function takes the staged panel.  Work per bank is a window over its report dates, of
which the calendar bounds the number; everything else is a grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpanel.functions import is_finite, nan_to_null, ratio
from bankpanel.operators.clean import leverage_guard
from bankpanel.operators.cohorts import cumulative_share, equal_count_label, first_observation, value_share_label
from bankpanel.plans.datasets import PLACEHOLDER_PARENT, clean_leverage


def parent_history(panel: DataFrame) -> DataFrame:
    """When each bank belonged to which holding company: ``rssdid, bhcid, first_date, last_date, dates``.

    A spell is a longest run of a bank's known dates (those with a filing that names a
    parent) on each of which some filing names the same one.  Dates without a known parent
    do not end it, dates with only other parents do.  Several parents on one date have a
    spell each; "0", no holding company, is treated like any other.
    """
    known = panel.select("rssdid", "bhcid", "date").dropna().distinct()
    of_bank, of_parent = (Window.partitionBy(*keys).orderBy("date") for keys in (("rssdid",), ("rssdid", "bhcid")))
    # Within a spell, the date's place in the bank's history and in the parent's rise together.
    numbered = known.withColumn("place", F.dense_rank().over(of_bank)).withColumn("spell", F.col("place") - F.row_number().over(of_parent))
    return (
        numbered.groupBy("rssdid", "bhcid", "spell")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("date").alias("dates")).drop("spell")
    )


def leverage_change_drivers(panel: DataFrame) -> DataFrame:
    """Each change of system-wide leverage, split into what staying, entering and leaving banks did.

    Leverage is summed assets over summed equity of clean filings.  Banks stay if they have
    one on the date and on the latest date before it.  ``staying`` is the change of their
    own leverage, ``entering`` and ``leaving`` are how far all banks differ from them on the
    later and on the earlier date; the three add up to ``change``.  They are null when no
    bank stays, and, like ``change`` and ``previous_ds``, on the first date.
    """
    clean = panel.where(leverage_guard() & is_finite(ratio("assets", "equity"))).select("rssdid", "date", "assets", "equity").dropna()
    banks = clean.groupBy("rssdid", "date").agg(F.sum("assets").alias("assets"), F.sum("equity").alias("equity"))
    # One row per report date, so this window over all of them is small.
    calendar = Window.orderBy("date")
    dates = banks.select("date").distinct().select("date", F.lag("date").over(calendar).alias("before"), F.lead("date").over(calendar).alias("after"))
    history = Window.partitionBy("rssdid").orderBy("date")
    sides = banks.withColumns({"came": F.lag("date").over(history), "goes": F.lead("date").over(history)}).join(dates, "date")
    stayed, stays = F.col("came") == F.col("before"), F.col("goes") == F.col("after")

    def leverage(which=None):
        total = (lambda c: F.sum(c)) if which is None else (lambda c: F.sum(F.when(which, F.col(c))))
        return F.try_divide(total("assets"), total("equity"))

    levels = sides.groupBy("date").agg(leverage().alias("leverage"), leverage(stayed).alias("stayed"), leverage(stays).alias("stays"))
    last, last_stays = F.lag("leverage").over(calendar), F.lag("stays").over(calendar)
    return levels.select(
        F.col("date").alias("ds"), F.lag("date").over(calendar).alias("previous_ds"), "leverage", (F.col("leverage") - last).alias("change"),
        (F.col("stayed") - last_stays).alias("staying"),
        # Without staying banks on this date there are none on the one before either.
        (F.col("leverage") - F.col("stayed")).alias("entering"), (last_stays - last).alias("leaving"),
    )


def quarter_number(date: str) -> F.Column:
    """Quarters since year 0."""
    return F.year(date) * 4 + F.quarter(date) - 1


def leverage_gaps(panel: DataFrame) -> DataFrame:
    """Quarters missing inside a bank's leverage series: ``unique_id, ds, filings``.

    ``ds`` is the quarter's last day and ``filings`` how many filings the bank made in it;
    above zero, all of them were rejected.
    """
    clean = leverage_guard() & is_finite(ratio("assets", "equity"))
    quarters = panel.where(F.col("rssdid").isNotNull() & F.col("date").isNotNull()).groupBy("rssdid", quarter_number("date").alias("quarter")).agg(
        F.count(F.lit(1)).alias("filings"), F.coalesce(F.bool_or(clean), F.lit(False)).alias("in_series"))
    series = quarters.where("in_series").select("rssdid", "quarter", F.lead("quarter").over(Window.partitionBy("rssdid").orderBy("quarter")).alias("next"))
    missing = series.where("next > quarter + 1").select("rssdid", F.explode(F.sequence(F.col("quarter") + 1, F.col("next") - 1)).alias("quarter"))
    year, month = F.floor(F.col("quarter") / 4).cast("int"), (F.col("quarter") % 4 * 3 + 3).cast("int")
    return missing.join(quarters, ["rssdid", "quarter"], "left").select(
        F.col("rssdid").alias("unique_id"), F.last_day(F.make_date(year, month, F.lit(1))).alias("ds"), F.coalesce("filings", F.lit(0)).cast("long").alias("filings"))


def leverage_turnover(panel: DataFrame) -> DataFrame:
    """Share of banks whose size quartile differs between their first and latest year, cohorts re-formed yearly.

    One ranking orders the banks of all years at once, each year by itself.  Returns
    ``scheme`` ("ew" equal-count, "vw" asset-share), ``banks``, ``changed`` and ``share``.
    """
    clean = clean_leverage(panel).where(F.col("date").isNotNull()).withColumn("bank_year", F.struct(F.year("date").alias("year"), "rssdid"))
    sizes = first_observation(clean, "bank_year", "date", "assets", "size").select("bank_year.year", "bank_year.rssdid", "size")
    ranked = cumulative_share(sizes, "size", "rssdid", within=("year",))
    labelled = ranked.select("rssdid", "year", equal_count_label("rank", "_n").alias("ew"), value_share_label().alias("vw"))
    banks = labelled.groupBy("rssdid").agg(*((F.min_by(c, "year") != F.max_by(c, "year")).alias(c) for c in ("ew", "vw")))
    counts = banks.agg(F.count(F.lit(1)).alias("banks"), F.count_if("ew").alias("ew"), F.count_if("vw").alias("vw")).where("banks > 0")
    schemes = F.explode(F.array(*(F.struct(F.lit(c).alias("scheme"), F.col(c).alias("changed")) for c in ("ew", "vw"))))
    return counts.select("banks", schemes.alias("s")).select("s.scheme", "banks", "s.changed", (F.col("s.changed") / F.col("banks")).alias("share"))


def deposit_concentration(panel: DataFrame) -> DataFrame:
    """How concentrated deposits are on each date: ``ds, owners, deposits, hhi``.

    A holding company owns the deposits of all its banks; a bank without one is its own
    owner, and never the same as a company with an equal id.  ``hhi`` sums the owners'
    squared shares.  Only owners with deposits above zero count.
    """
    held = F.col("bhcid").isNotNull() & (F.col("bhcid") != PLACEHOLDER_PARENT)
    filings = panel.select(F.col("date").alias("ds"), held.alias("held"), F.when(held, F.col("bhcid")).otherwise(F.col("rssdid")).alias("owner"), nan_to_null("deposits").alias("deposits"))
    owners = filings.where(F.col("ds").isNotNull() & F.col("owner").isNotNull()).groupBy("ds", "held", "owner").agg(F.sum("deposits").alias("deposits"))
    totals = owners.where("deposits > 0").groupBy("ds").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("deposits").alias("deposits"), F.sum(F.col("deposits") * F.col("deposits")).alias("squares"))
    return totals.select("ds", "owners", "deposits", (F.col("squares") / F.col("deposits") / F.col("deposits")).alias("hhi"))
