"""What happens to banks and holding companies over their lives: names, takeovers and ends.

Each function takes the staged panel.  Filings are reduced to one row per bank and date or
quarter before anything is joined or ordered, so repeated filings of one bank stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankpanel.operators.clean import drop_placeholder
from bankpanel.plans import datasets as ds
from bankpanel.plans.dynamics import parent_history, quarter_number


def bank_survival(panel: DataFrame) -> DataFrame:
    """How long banks of each equal-count size quartile keep filing: the Kaplan-Meier estimate.

    A bank's age is the number of quarters from its first to its last clean filing.  Banks
    with one in the latest quarter of all are still filing; the others have ended.  Returns
    ``quartile, age, at_risk, ended, survival``, one row per age that a bank has.
    """
    clean = ds.clean_leverage(panel).where(F.col("rssdid").isNotNull() & F.col("date").isNotNull())
    spans = clean.groupBy("rssdid").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    ages = spans.select("rssdid", quarter_number("last").alias("last"), (quarter_number("last") - quarter_number("first")).cast("int").alias("age"))
    counts = ages.join(ds.count_cohorts(panel), "rssdid").groupBy("quartile", "age", "last").agg(F.count(F.lit(1)).alias("banks"))
    # From here on the calendar bounds the number of rows.
    latest = F.max("last").over(Window.partitionBy())
    ended = counts.withColumn("over", F.when(F.col("last") < latest, F.col("banks")).otherwise(0))
    by_age = ended.groupBy("quartile", "age").agg(F.sum("banks").alias("banks"), F.sum("over").alias("ended"))
    younger = Window.partitionBy("quartile").orderBy("age")
    at_risk = by_age.withColumn("at_risk", F.sum("banks").over(Window.partitionBy("quartile").orderBy(F.desc("age"))))
    return at_risk.select("quartile", "age", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(younger).alias("survival"))


def acquisition_event_study(panel: DataFrame) -> DataFrame:
    """Leverage of banks around the dates on which they join another holding company.

    An event is the start of a spell with a holding company, unless the bank's history
    starts there.  ``excess`` is how far leverage lies above the mean of all filings of
    the same date; ``quarter`` counts from the event.  Returns ``quarter, events, excess``.
    """
    spells = parent_history(panel).withColumn("born", F.min("first_date").over(Window.partitionBy("rssdid")))
    joined = drop_placeholder(spells, "bhcid", ds.PLACEHOLDER_PARENT).where("first_date > born")
    events = joined.select(F.col("rssdid").alias("unique_id"), F.col("first_date").alias("event")).distinct()

    daily = ds.bank_leverage_series(panel).groupBy("unique_id", "ds").agg(F.sum("y").alias("y"), F.count(F.lit(1)).alias("rows"))
    usual = daily.groupBy("ds").agg((F.sum("y") / F.sum("rows")).alias("usual"))
    excess = (F.col("y") - F.col("rows") * F.col("usual")).alias("excess")
    quarters = daily.join(usual, "ds").select("unique_id", quarter_number("ds").alias("at"), "rows", excess).groupBy("unique_id", "at").agg(
        F.sum("excess").alias("excess"), F.sum("rows").alias("rows"))
    pairs = events.join(quarters, "unique_id").withColumn("quarter", (F.col("at") - quarter_number("event")).cast("int"))
    return pairs.groupBy("quarter").agg(F.count(F.lit(1)).alias("events"), (F.sum("excess") / F.sum("rows")).alias("excess"))


def entity_directory(panel: DataFrame) -> DataFrame:
    """A name and lifespan for every bank and holding company.

    A bank has the name of its latest dated filing with one.  A company has that of its
    lead bank: the one with the largest filing under it on its last date.  Names lose outer
    white space and keep one blank for each inner run of it; empty ones count as missing.
    Returns ``kind, unique_id, name, first_date, last_date, lead_bank, banks``.
    """
    dated = panel.where(F.col("date").isNotNull())
    name = F.nullif(F.trim(F.regexp_replace("name", r"\p{IsWhite_Space}+", " ")), F.lit(""))
    # Of several names on one date the first in text order counts.
    named = dated.where(F.col("rssdid").isNotNull()).groupBy("rssdid", "date").agg(F.min(name).alias("name"))
    banks = named.groupBy("rssdid").agg(
        F.max_by("name", F.when(F.col("name").isNotNull(), F.col("date"))).alias("name"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))

    # NaN orders above all numbers, so a bank without known assets comes last.
    size = F.coalesce(-F.col("assets"), F.lit(float("nan")))
    filers = drop_placeholder(dated, "bhcid", ds.PLACEHOLDER_PARENT).groupBy("bhcid", "date", "rssdid").agg(F.min(size).alias("size"))
    largest = F.min(F.when(F.col("rssdid").isNotNull(), F.struct("size", "rssdid")))["rssdid"]
    days = filers.groupBy("bhcid", "date").agg(largest.alias("lead_bank"), F.count("rssdid").alias("banks"))
    companies = days.groupBy("bhcid").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.max_by("lead_bank", "date").alias("lead_bank"), F.max_by("banks", "date").alias("banks"))
    lead_names = banks.select(F.col("rssdid").alias("lead_bank"), "name")

    span = ("name", "first_date", "last_date", "lead_bank", "banks")
    return (
        banks.withColumns({"lead_bank": F.col("rssdid"), "banks": F.lit(1).cast("long")}).select(F.lit("bank").alias("kind"), F.col("rssdid").alias("unique_id"), *span)
        .unionByName(companies.join(lead_names, "lead_bank", "left").select(F.lit("holding").alias("kind"), F.col("bhcid").alias("unique_id"), *span))
    )
