"""Jobs over a folder of stored tables.

Each job takes a session and the folder that holds ``<table>.parquet`` files,
reads what it needs and returns a lazy DataFrame.  These are the entry points
a scheduler or notebook calls; the dataset logic lives in ``plans.datasets``
and the operators beneath it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpanel.plans import datasets as ds
from bankpanel.plans import comparison, dynamics, ingest, lifecycle, profile, refresh
from bankpanel.session import output_root
from bankpanel.sources import read_bank_filings, read_series, read_staged_panel, table_path


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_staged_panel(spark, table_path(tables_dir, "staged_panel"))


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_series(spark, table_path(tables_dir, "bank_series"))


# ------------------------------------------------------------- published series


def bank_leverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the bank leverage series of the staged panel."""
    return refresh.publish_ratio_dataset(_panel(spark, tables_dir), output_root(spark), "bank_leverage")


def holding_leverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the holding-company leverage series of the staged panel."""
    return refresh.publish_ratio_dataset(_panel(spark, tables_dir), output_root(spark), "holding_leverage")


def bank_liquidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the bank cash-liquidity series without constant ones."""
    return refresh.publish_ratio_dataset(_panel(spark, tables_dir), output_root(spark), "bank_liquidity")


def holding_liquidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the holding-company cash-liquidity series without constant ones."""
    return refresh.publish_ratio_dataset(_panel(spark, tables_dir), output_root(spark), "holding_liquidity")


def leverage_by_count_quartile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the mean leverage per date within equal-count size quartiles."""
    return refresh.publish_quartile_dataset(_panel(spark, tables_dir), output_root(spark), "leverage_ew_quartile")


def leverage_by_value_quartile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the asset-weighted leverage per date within asset-share quartiles."""
    return refresh.publish_quartile_dataset(_panel(spark, tables_dir), output_root(spark), "leverage_vw_quartile")


def holding_cohort_leverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the leverage of holding companies within equal-count and asset-share size quartiles."""
    return refresh.publish_holding_quartiles(_panel(spark, tables_dir), output_root(spark))


# ---------------------------------------------------------- intermediate tables


def holding_company_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holding-company sums, filing counts and distinct banks per date."""
    from bankpanel.operators.consolidate import consolidate

    return consolidate(_panel(spark, tables_dir), "bhcid", "date", ("assets", "equity", "cash"), entity="rssdid")


def constant_bank_liquidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banks removed from the bank liquidity dataset as constant."""
    return ds.constant_bank_liquidity(_panel(spark, tables_dir))


def constant_holding_liquidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holding companies removed from the holding liquidity dataset as constant."""
    return ds.constant_holding_liquidity(_panel(spark, tables_dir))


def initial_bank_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bank's assets at its first valid filing."""
    return ds.initial_bank_assets(_panel(spark, tables_dir))


def initial_asset_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global rank of banks by initial assets."""
    return ds.initial_asset_rank(_panel(spark, tables_dir))


def equal_count_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-count size quartile of every bank."""
    return ds.count_cohorts(_panel(spark, tables_dir))


def cumulative_asset_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running share of summed initial assets, smallest bank first."""
    return ds.asset_shares(_panel(spark, tables_dir)).select("rssdid", "initial_assets", "cum_assets", "cum_share")


def value_share_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset-share size quartile of every bank."""
    return ds.value_cohorts(_panel(spark, tables_dir))


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banks per quartile for both schemes; equal-count lists empty quartiles too."""
    return ds.cohort_sizes(ds.bank_cohorts(_panel(spark, tables_dir)))


def panel_with_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean leverage rows with both quartile labels of their bank."""
    return ds.panel_with_cohorts(_panel(spark, tables_dir))


def quartile_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart tables of the published quartile series."""
    return ds.quartile_chart_data(read_series(spark, table_path(tables_dir, "cohort_series")))


def panel_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leverage and liquidity of every staged filing, NULL where a guard rejects it."""
    from bankpanel.plans.audit import panel_ratios as ratios

    return ratios(_panel(spark, tables_dir))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each cleaning stage of the published datasets."""
    from bankpanel.plans.audit import cleaning_audit as audit

    return audit(_panel(spark, tables_dir))


# ------------------------------------------------------------ changes over time


def bank_parent_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each bank belonged to which holding company."""
    return dynamics.parent_history(_panel(spark, tables_dir))


def leverage_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of system-wide leverage by staying, entering and leaving banks."""
    return dynamics.leverage_change_drivers(_panel(spark, tables_dir))


def leverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarters missing inside a bank's leverage series."""
    return dynamics.leverage_gaps(_panel(spark, tables_dir))


def leverage_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of banks that change size quartile when cohorts are re-formed yearly."""
    return dynamics.leverage_turnover(_panel(spark, tables_dir))


def deposit_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concentration of deposits per report date, by ultimate owner."""
    return dynamics.deposit_concentration(_panel(spark, tables_dir))


def bank_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long banks of each size quartile keep filing."""
    return lifecycle.bank_survival(_panel(spark, tables_dir))


def acquisition_event_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leverage of banks before and after they join another holding company."""
    return lifecycle.acquisition_event_study(_panel(spark, tables_dir))


def entity_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A name and lifespan for every bank and holding company."""
    return lifecycle.entity_directory(_panel(spark, tables_dir))


def bank_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five banks most like each bank on each report date."""
    return comparison.bank_peers(_panel(spark, tables_dir))


def leverage_size_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How leverage moves with size, within banks and net of each date."""
    return comparison.leverage_size_regression(_panel(spark, tables_dir))


# --------------------------------------------------------------------- profiles


def panel_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, banks and date range of the staged panel."""
    return profile.panel_coverage(_panel(spark, tables_dir))


def raw_filing_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, banks and date range of the raw filings."""
    return profile.raw_filing_coverage(_filings(spark, tables_dir))


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, series and date range per published dataset."""
    return profile.series_coverage(_series(spark, tables_dir))


def distinct_series_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series identifiers per dataset with observations and span."""
    return profile.distinct_series_ids(_series(spark, tables_dir))


def series_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution summary per published dataset, exact quartiles."""
    return profile.series_describe(_series(spark, tables_dir))


def cross_section_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and date: median, mean, std and count."""
    return profile.cross_section_stats(_series(spark, tables_dir))


def dispersion_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and date: median and the band of one std around it."""
    return profile.series_dispersion_band(_series(spark, tables_dir))


def series_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100-bin histogram per published dataset, leverage capped at 50."""
    return profile.series_histogram(_series(spark, tables_dir))


def series_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five rows of each dataset in published order."""
    return profile.series_preview(_series(spark, tables_dir))


def ordered_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series row with its position in its dataset's published order."""
    return profile.ordered_series(_series(spark, tables_dir))


def leverage_cross_section_from_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-date cross section of bank leverage computed from the staged panel."""
    return profile.panel_cross_section(ds.bank_leverage_series(_panel(spark, tables_dir)))


def liquidity_cross_section_from_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-date cross section of bank liquidity computed from the staged panel."""
    return profile.panel_cross_section(ds.bank_liquidity_series(_panel(spark, tables_dir)))


def leverage_histogram_from_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of bank leverage capped at 50, from the staged panel."""
    return profile.leverage_histogram(ds.bank_leverage_series(_panel(spark, tables_dir)))


def panel_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(rssdid, date) pairs filed more than once and their distinct measure triples."""
    return profile.panel_key_duplicates(_panel(spark, tables_dir))


def approx_banks_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: exact filings and estimated distinct banks."""
    return profile.approx_banks_per_date(_panel(spark, tables_dir))


def approx_cross_section_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and date: approximate quartiles and exact count."""
    return profile.approx_cross_section_quantiles(_series(spark, tables_dir))


def approx_series_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: exact moments and approximate quartiles."""
    return profile.approx_series_describe(_series(spark, tables_dir))


# ------------------------------------------------------------------- ingestion


def normalize_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine code columns of raw filings as digit strings."""
    return ingest.normalize_codes(_filings(spark, tables_dir))


def parse_report_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings per report-date code, with the code read as a date."""
    return ingest.parse_report_dates(_filings(spark, tables_dir))


def raw_bank_leverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank leverage straight from raw filings (staged in memory, not written).

    Every distinct date code is parsed first, so that a malformed one fails the job even
    on filings that the leverage guards reject.
    """
    filings = _filings(spark, tables_dir)
    ingest.parse_report_dates(filings).agg(F.count("report_date")).collect()
    return ds.bank_leverage(ingest.stage_filings(filings))


def ingest_bank_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the staged panel from raw filings and returns it as written."""
    return refresh.stage_panel(_filings(spark, tables_dir), output_root(spark))


def publish_ratio_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and writes the four ratio datasets; returns their union."""
    return refresh.publish_ratio_datasets(_panel(spark, tables_dir), output_root(spark))


def publish_quartile_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and writes the two quartile datasets; returns their union."""
    return refresh.publish_quartile_datasets(_panel(spark, tables_dir), output_root(spark))


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw filings to the staged panel and the six published datasets, all written."""
    return refresh.full_refresh(_filings(spark, tables_dir), output_root(spark))


def quartile_charts_from_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes both quartile datasets and returns their labelled chart tables."""
    series = refresh.publish_quartile_datasets(_panel(spark, tables_dir), output_root(spark))
    return ds.quartile_chart_data(series)


def _filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_bank_filings(spark, table_path(tables_dir, "bank_filings"))


def summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage, statistics, cross sections and histograms of the published series."""
    return profile.summary_report(_series(spark, tables_dir))


# ------------------------------------------------------------------ forecasting


def naive_forecast_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: mean absolute one-step change (the naive forecast error)."""
    from bankpanel.operators.forecast import naive_forecast_scale as scale

    return scale(_series(spark, tables_dir))


def naive_holdout_mase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: MASE of a last-value forecast on the final four rows."""
    from bankpanel.operators.forecast import naive_holdout_mase as mase

    return mase(_series(spark, tables_dir))


def exponential_smoothing_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: grid-searched simple exponential smoothing and its next value."""
    from bankpanel.operators.forecast import exponential_smoothing

    return exponential_smoothing(_series(spark, tables_dir))


def global_leverage_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pooled autoregressive model over all series; next four quarters of each."""
    from bankpanel.operators.global_model import global_forecast

    return global_forecast(_series(spark, tables_dir), ds.RATIO_DATASETS)


def forecast_accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out errors of the naive, smoothing and global forecasters per dataset."""
    from bankpanel.plans.accuracy import forecast_accuracy

    return forecast_accuracy(_series(spark, tables_dir))
