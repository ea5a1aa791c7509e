"""Profiles of the panel and of the published series.

These are the tables behind the summary notebook: coverage, distribution
statistics, per-date cross sections, dispersion bands and histograms, plus
validation checks of the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpanel.functions import clip_upper, normalize_code, parse_report_date
from bankpanel.operators.ordering import ordered_positions, top_k_per_group
from bankpanel.operators.stats import (
    approx_quantiles,
    coverage,
    cross_section,
    describe_values,
    dispersion_band,
    histogram,
)

# Leverage has a long right tail; histograms cap it here (rows are kept).
LEVERAGE_CAP = 50.0
LEVERAGE_DATASETS = ("bank_leverage", "holding_leverage")
HISTOGRAM_BINS = 100


def panel_coverage(panel: DataFrame) -> DataFrame:
    """Rows, columns, distinct banks, first and last report date of the panel."""
    return coverage(panel, "rssdid", "date")


def raw_filing_coverage(filings: DataFrame) -> DataFrame:
    """Coverage of raw filings; report dates are parsed from their numeric codes.

    Every code is parsed, so a code that is not a calendar date fails the job;
    NaN, NULL and the 99999 sentinel are ignored.
    """
    dated = filings.withColumn("_date", parse_report_date(normalize_code("date")))
    return dated.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(filings.columns)).cast("int").alias("columns"),
        F.count_distinct("rssdid").alias("banks"),
        F.min("_date").alias("first_date"),
        F.max("_date").alias("last_date"),
    )


def series_coverage(series: DataFrame) -> DataFrame:
    """Per dataset: rows, distinct series, first and last date."""
    return series.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("unique_id").alias("series"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    )


def distinct_series_ids(series: DataFrame) -> DataFrame:
    """Per (dataset, unique_id): observations and date span."""
    return series.groupBy("dataset", "unique_id").agg(
        F.count(F.lit(1)).alias("observations"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")
    )


def series_describe(series: DataFrame) -> DataFrame:
    """Per dataset: count, mean, std, min, exact quartiles, max."""
    return describe_values(series, ["dataset"], "y")


def cross_section_stats(series: DataFrame) -> DataFrame:
    """Per dataset and date: exact median, mean, sample std and count of values."""
    return cross_section(series, ["dataset", "ds"], "y")


def series_dispersion_band(series: DataFrame) -> DataFrame:
    """Per dataset and date: median, median - std and median + std."""
    band = dispersion_band(cross_section(series, ["dataset", "ds"], "y", with_count=False))
    return band.select("dataset", "ds", "median", "lower", "upper")


def capped_values(series: DataFrame) -> DataFrame:
    """Series values with leverage capped at 50 for histograms."""
    is_leverage = F.col("dataset").isin(list(LEVERAGE_DATASETS))
    return series.withColumn("y", F.when(is_leverage, clip_upper("y", LEVERAGE_CAP)).otherwise(F.col("y")))


def series_histogram(series: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of each dataset, leverage capped at 50."""
    return histogram(capped_values(series), ["dataset"], "y", bins)


def series_preview(series: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows of each dataset in published order, numbered 1..n."""
    top = top_k_per_group(series, ["dataset"], ["unique_id", "ds", "y"], n, position="position")
    return top.select("dataset", F.col("position").cast("int").alias("position"), "unique_id", "ds", "y")


def ordered_series(series: DataFrame) -> DataFrame:
    """Every row with its 1-based position in its dataset's published order."""
    ranked = ordered_positions(series, order_by=["unique_id", "ds", "y"], partition_by=["dataset"])
    return ranked.select("dataset", F.col("position").cast("long").alias("position"), "unique_id", "ds", "y")


def panel_cross_section(rows: DataFrame) -> DataFrame:
    """Per date: median, mean, std, count, and the band median -/+ std of ``y``."""
    stats = cross_section(rows, ["ds"], "y")
    return dispersion_band(stats).select("ds", "median", "mean", "std", "count", "lower", "upper")


def leverage_histogram(rows: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Histogram of leverage capped at 50 over one set of series rows."""
    return histogram(rows.withColumn("y", clip_upper("y", LEVERAGE_CAP)), [], "y", bins)


def panel_key_duplicates(panel: DataFrame) -> DataFrame:
    """(rssdid, date) pairs filed more than once, with the number of distinct measure triples.

    Grouping compares NULL with NULL and NaN with NaN as equal.
    """
    keyed = panel.where(F.col("rssdid").isNotNull() & F.col("date").isNotNull())
    stats = keyed.groupBy("rssdid", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("assets", "equity", "cash")).alias("variants"),
    )
    return stats.where(F.col("rows") > 1)


def approx_banks_per_date(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: exact filings and an estimate of distinct banks (HyperLogLog++)."""
    stats = panel.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.approx_count_distinct("rssdid", rsd).alias("_banks"), F.count(F.lit(1)).alias("filings")
    )
    return stats.select("date", F.least("_banks", "filings").cast("long").alias("banks"), "filings")


def approx_cross_section_quantiles(series: DataFrame) -> DataFrame:
    """Per dataset and date: approximate quartiles and the exact count."""
    q = approx_quantiles(series, ["dataset", "ds"], "y")
    return q.select("dataset", "ds", "p25", "p50", "p75", F.col("count").cast("long"))


def approx_series_describe(series: DataFrame) -> DataFrame:
    """Per dataset: exact count, mean, std, min, max and approximate quartiles."""
    est = F.percentile_approx("y", [0.25, 0.5, 0.75], 10_000)
    agg = series.where(F.col("y").isNotNull()).groupBy("dataset").agg(
        F.count("y").alias("count"),
        F.avg("y").alias("mean"),
        F.stddev_samp("y").alias("std"),
        F.min("y").alias("min"),
        est.alias("_q"),
        F.max("y").alias("max"),
    )
    return agg.select(
        "dataset", "count", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max",
    )


def summary_report(series: DataFrame) -> DataFrame:
    """The summary notebook as one long table.

    ``section, dataset, ds, bin, statistic, value``: coverage (rows, series,
    first and last date in ``ds``), describe (count, mean, std, min, quartiles,
    max), cross_section (median, mean, std, count, lower, upper per date) and
    histogram (lower, upper, count per bin).
    """

    def cells(df: DataFrame, section: str, stats: list[str], ds_col=None, bin_col=None) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in stats])
        return df.select(
            F.lit(section).alias("section"),
            "dataset",
            (F.col(ds_col) if ds_col else F.lit(None).cast("date")).alias("ds"),
            (F.col(bin_col) if bin_col else F.lit(None).cast("int")).alias("bin"),
            F.explode(arr).alias("_c"),
        ).select("section", "dataset", "ds", "bin", "_c.statistic", "_c.value")

    cov = series_coverage(series)
    dates = cov.select(
        F.lit("coverage").alias("section"), "dataset",
        F.explode(F.array(
            F.struct(F.col("first_ds").alias("ds"), F.lit("first_ds").alias("statistic")),
            F.struct(F.col("last_ds").alias("ds"), F.lit("last_ds").alias("statistic")),
        )).alias("_d"),
    ).select("section", "dataset", "_d.ds", F.lit(None).cast("int").alias("bin"), "_d.statistic",
             F.lit(None).cast("double").alias("value"))
    parts = [
        cells(cov, "coverage", ["rows", "series"]),
        dates,
        cells(series_describe(series), "describe", ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        cells(dispersion_band(cross_section_stats(series)), "cross_section",
              ["median", "mean", "std", "count", "lower", "upper"], ds_col="ds"),
        cells(series_histogram(series), "histogram", ["lower", "upper", "count"], bin_col="bin"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
