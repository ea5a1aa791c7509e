"""The published datasets, built from the staged panel.

Each function takes the panel as read by ``sources.read_staged_panel`` and
returns a lazy DataFrame.  The order of steps is part of the meaning:
holding-company sums read the unfiltered panel, constant series are judged on
the whole cleaned history, and cohorts are fixed per bank from its first valid
filing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankpanel.functions import display_label, is_finite
from bankpanel.operators.clean import (
    drop_non_finite,
    drop_placeholder,
    leverage_guard,
    liquidity_guard,
    sort_series,
    to_series,
    with_ratio,
)
from bankpanel.operators.cohorts import (
    EQUAL_COUNT_LABELS,
    VALUE_SHARE_LABELS,
    attach_cohort,
    cumulative_share,
    equal_count_cohorts,
    equal_count_label,
    first_observation,
    global_rank,
    value_share_cohorts,
    value_share_label,
    cohort_sizes as count_per_cohort,
)
from bankpanel.operators.consolidate import consolidate, constant_series, drop_constant_series

PLACEHOLDER_PARENT = "0"

# Dataset names as published.
RATIO_DATASETS = ("bank_leverage", "holding_leverage", "bank_liquidity", "holding_liquidity")
QUARTILE_DATASETS = ("leverage_ew_quartile", "leverage_vw_quartile")

# Display labels of the quartile charts, by position in each dataset's order list.
CHART_ORDER = {
    "leverage_ew_quartile": EQUAL_COUNT_LABELS,
    "leverage_vw_quartile": VALUE_SHARE_LABELS,
}
CHART_LABELS = ("Q1 (Smallest Banks)", "Q2", "Q3", "Q4 (Largest Banks)")


# ---------------------------------------------------------------- ratio datasets


def bank_leverage_rows(panel: DataFrame) -> DataFrame:
    """Valid leverage rows: ``rssdid, date, leverage, assets`` with non-NULL keys."""
    valid = with_ratio(panel.where(leverage_guard()), "assets", "equity", "leverage")
    return drop_non_finite(valid, "leverage", required=("rssdid", "date")).select(
        "rssdid", "date", "leverage", "assets"
    )


def bank_leverage_series(panel: DataFrame) -> DataFrame:
    """The rows of ``bank_leverage`` in no order, for work that aggregates them."""
    return to_series(bank_leverage_rows(panel), "rssdid", "date", "leverage")


def bank_leverage(panel: DataFrame) -> DataFrame:
    """Assets over equity per bank and report date; repeats and constant series stay."""
    return sort_series(bank_leverage_series(panel))


def holding_totals(panel: DataFrame, measures: Sequence[str] = ("assets", "equity", "cash")) -> DataFrame:
    """Holding-company sums per date from unfiltered filings, placeholder included."""
    return consolidate(panel, "bhcid", "date", measures)


def holding_leverage(panel: DataFrame) -> DataFrame:
    """Summed assets over summed equity per holding company and date, without "0"."""
    return holding_leverage_of(holding_totals(panel, ("assets", "equity")))


def holding_leverage_of(sums: DataFrame) -> DataFrame:
    """``holding_leverage`` from the sums of each company and date."""
    valid = with_ratio(sums.where(leverage_guard()), "assets", "equity", "y")
    kept = drop_non_finite(drop_placeholder(valid, "bhcid", PLACEHOLDER_PARENT), "y")
    return sort_series(to_series(kept, "bhcid", "date", "y"))


def bank_liquidity_candidates(panel: DataFrame) -> DataFrame:
    """Liquidity rows before constant series are removed: ``rssdid, date, y``."""
    valid = with_ratio(panel.where(liquidity_guard()), "cash", "assets", "y")
    return drop_non_finite(valid, "y", required=("rssdid", "date")).select("rssdid", "date", "y")


def constant_bank_liquidity(panel: DataFrame) -> DataFrame:
    """Banks whose cleaned liquidity series has at least two rows, all equal."""
    return constant_series(bank_liquidity_candidates(panel), "rssdid", "y")


def bank_liquidity_series(panel: DataFrame) -> DataFrame:
    """The rows of ``bank_liquidity`` in no order, for work that aggregates them."""
    return bank_liquidity_of(bank_liquidity_candidates(panel))


def bank_liquidity_of(rows: DataFrame) -> DataFrame:
    """``bank_liquidity_series`` from its clean rows, constant series included."""
    kept = drop_constant_series(rows, constant_series(rows, "rssdid", "y"), "rssdid")
    return to_series(kept, "rssdid", "date", "y")


def bank_liquidity(panel: DataFrame) -> DataFrame:
    """Cash over assets per bank and date, without constant series."""
    return sort_series(bank_liquidity_series(panel))


def holding_liquidity_candidates(sums: DataFrame) -> DataFrame:
    """Liquidity rows from holding totals, before constant series are removed: ``bhcid, date, y``."""
    valid = with_ratio(sums.where(liquidity_guard()), "cash", "assets", "y")
    kept = drop_non_finite(drop_placeholder(valid, "bhcid", PLACEHOLDER_PARENT), "y")
    return kept.select("bhcid", "date", "y")


def constant_holding_liquidity(panel: DataFrame) -> DataFrame:
    """Holding companies whose liquidity series has at least two rows, all equal."""
    return constant_series(holding_liquidity_candidates(holding_totals(panel, ("cash", "assets"))), "bhcid", "y")


def holding_liquidity(panel: DataFrame) -> DataFrame:
    """Summed cash over summed assets per holding company, without constant series."""
    return holding_liquidity_of(holding_totals(panel, ("cash", "assets")))


def holding_liquidity_of(sums: DataFrame) -> DataFrame:
    """``holding_liquidity`` from the sums of each company and date."""
    rows = holding_liquidity_candidates(sums)
    kept = drop_constant_series(rows, constant_series(rows, "bhcid", "y"), "bhcid")
    return sort_series(to_series(kept, "bhcid", "date", "y"))


# --------------------------------------------------------------- cohort datasets


def clean_leverage(panel: DataFrame) -> DataFrame:
    """Clean leverage rows of banks (the date may be NULL): ``rssdid, date, leverage, assets``."""
    valid = with_ratio(panel.where(leverage_guard()), "assets", "equity", "leverage")
    return valid.where(is_finite("leverage") & F.col("rssdid").isNotNull()).select(
        "rssdid", "date", "leverage", "assets"
    )


def initial_bank_assets(panel: DataFrame) -> DataFrame:
    """Each bank's assets at its first valid filing: ``rssdid, first_date, initial_assets``."""
    return first_observation(clean_leverage(panel), "rssdid", "date", "assets", "initial_assets", "first_date")


def initial_asset_rank(panel: DataFrame) -> DataFrame:
    """Banks ranked 1..n by initial assets, ties by rssdid as text."""
    return _ranked_banks(panel).select("rssdid", "initial_assets", "rank")


def _ranked_banks(panel: DataFrame) -> DataFrame:
    banks = initial_bank_assets(panel).select("rssdid", "initial_assets")
    return global_rank(banks, "initial_assets", "rssdid", "rank")


def count_cohorts(panel: DataFrame) -> DataFrame:
    """Equal-count size quartile of every bank: ``rssdid, quartile``."""
    return equal_count_cohorts(_ranked_banks(panel), "rssdid", "rank", EQUAL_COUNT_LABELS)


def asset_shares(panel: DataFrame) -> DataFrame:
    """Cumulative share of initial assets per bank, smallest first."""
    banks = initial_bank_assets(panel).select("rssdid", "initial_assets")
    return cumulative_share(banks, "initial_assets", "rssdid")


def value_cohorts(panel: DataFrame) -> DataFrame:
    """Asset-share size quartile of every bank: ``rssdid, quartile``."""
    return value_share_cohorts(asset_shares(panel), "rssdid", VALUE_SHARE_LABELS)


def bank_cohorts(panel: DataFrame) -> DataFrame:
    """Both quartile labels per bank from one ranking pass: ``rssdid, ew_quartile, vw_quartile``.

    The running-sum pass yields the rank as well, so the equal-count label
    needs no second sort.
    """
    shares = asset_shares(panel)
    return shares.select(
        "rssdid",
        equal_count_label("rank", "_n", EQUAL_COUNT_LABELS).alias("ew_quartile"),
        value_share_label(VALUE_SHARE_LABELS).alias("vw_quartile"),
    )


def scheme_sizes(cohorts: DataFrame, label: str, scheme: str) -> DataFrame:
    """Banks per quartile of one scheme; equal-count (``ew``) lists empty quartiles too."""
    labels = EQUAL_COUNT_LABELS if scheme == "ew" else VALUE_SHARE_LABELS
    sizes = count_per_cohort(cohorts.select(F.col(label).alias("quartile")), "quartile", labels)
    listed = sizes if scheme == "ew" else sizes.where(F.col("banks") > 0)
    return listed.select(F.lit(scheme).alias("scheme"), "*")


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Banks per quartile for both schemes, from the labels of ``bank_cohorts``."""
    return scheme_sizes(cohorts, "ew_quartile", "ew").unionByName(scheme_sizes(cohorts, "vw_quartile", "vw"))


def panel_with_cohorts(panel: DataFrame) -> DataFrame:
    """Every clean leverage row of a bank with both of its quartile labels."""
    return attach_cohort(clean_leverage(panel), bank_cohorts(panel), "rssdid").select(
        "rssdid", "date", "leverage", "assets", "ew_quartile", "vw_quartile"
    )


def leverage_by_count_quartile(panel: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Mean leverage per date and equal-count quartile; four rows per date.

    One conditional aggregate per label gives NULL for an empty quartile, so
    the dense date-by-label grid needs no join.
    """
    rows = labelled if labelled is not None else _labelled(panel, count_cohorts(panel))
    rows = rows.where(F.col("date").isNotNull())
    label = "ew_quartile" if "ew_quartile" in rows.columns else "quartile"
    means = rows.groupBy("date").agg(
        *[F.avg(F.when(F.col(label) == F.lit(q), F.col("leverage"))).alias(q) for q in EQUAL_COUNT_LABELS]
    )
    stacked = means.select(
        "date",
        F.explode(
            F.array(*[F.struct(F.lit(q).alias("unique_id"), F.col(q).alias("y")) for q in EQUAL_COUNT_LABELS])
        ).alias("cell"),
    )
    series = stacked.select(F.col("cell.unique_id").alias("unique_id"), F.col("date").alias("ds"), F.col("cell.y").alias("y"))
    return sort_series(series)


def leverage_by_value_quartile(panel: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Asset-weighted leverage per date and asset-share quartile; empty cells give no row."""
    rows = labelled if labelled is not None else _labelled(panel, value_cohorts(panel))
    rows = rows.where(F.col("date").isNotNull())
    label = "vw_quartile" if "vw_quartile" in rows.columns else "quartile"
    cells = rows.groupBy(label, "date").agg(
        F.sum(F.col("leverage") * F.col("assets")).alias("_wsum"), F.sum("assets").alias("_w")
    )
    series = cells.select(
        F.col(label).alias("unique_id"), F.col("date").alias("ds"), F.try_divide("_wsum", "_w").alias("y")
    )
    return sort_series(series)


def _labelled(panel: DataFrame, cohorts: DataFrame) -> DataFrame:
    return attach_cohort(clean_leverage(panel), cohorts, "rssdid")


def holding_leverage_rows(panel: DataFrame) -> DataFrame:
    """The rows of ``holding_leverage`` with their summed assets: ``bhcid, date, leverage, assets``."""
    sums = holding_totals(panel, ("assets", "equity"))
    valid = with_ratio(sums.where(leverage_guard()), "assets", "equity", "leverage")
    kept = drop_non_finite(drop_placeholder(valid, "bhcid", PLACEHOLDER_PARENT), "leverage")
    return kept.select("bhcid", "date", "leverage", "assets")


def holding_cohorts(rows: DataFrame) -> DataFrame:
    """Both quartile labels per holding company, by its assets on its first date: ``bhcid, ew_quartile, vw_quartile``."""
    first = first_observation(rows, "bhcid", "date", "assets").select("bhcid", "initial_assets")
    shares = cumulative_share(first, "initial_assets", "bhcid")
    return shares.select("bhcid", equal_count_label("rank", "_n").alias("ew_quartile"), value_share_label().alias("vw_quartile"))


# ------------------------------------------------------------------ chart tables


def quartile_chart_data(series: DataFrame, order: Mapping[str, Sequence[str]] = CHART_ORDER) -> DataFrame:
    """Quartile series rows with display label and 0-based sort position.

    Rows of datasets not in ``order`` are ignored; an identifier missing from
    its dataset's order list fails the job.
    """
    known = series.where(F.col("dataset").isin(list(order)))
    position = None
    for dataset, labels in order.items():
        pos = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("unique_id"))
        position = (
            F.when(F.col("dataset") == F.lit(dataset), pos)
            if position is None
            else position.when(F.col("dataset") == F.lit(dataset), pos)
        )
    checked = F.when(
        position > 0, position - 1
    ).otherwise(
        F.raise_error(F.concat(F.lit("unknown quartile id: "), F.coalesce(F.col("unique_id"), F.lit("NULL"))))
    )
    labelled = known.withColumn("sort_order", checked.cast("int"))
    label = F.element_at(F.array(*[F.lit(x) for x in CHART_LABELS]), F.col("sort_order") + 1)
    return labelled.select(
        "dataset", "unique_id", F.col("ds").cast("date").alias("ds"), "y", label.alias("quartile"), "sort_order"
    ).orderBy("dataset", "sort_order", "ds")


def chart_label(code: str | F.Column) -> F.Column:
    """Display label of one of the eight quartile codes; NULL for an unknown code."""
    mapping = {}
    for labels in CHART_ORDER.values():
        mapping.update(dict(zip(labels, CHART_LABELS)))
    return display_label(code, mapping)
