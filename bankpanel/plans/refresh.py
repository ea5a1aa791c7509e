"""The refresh stages: stage the panel, publish the ratio and quartile datasets.

Every stage writes through ``sources.store`` (a new folder per run and a
commit record once it is complete), so a rerun replaces the published outputs
with identical content and a stop at any point leaves no partial output
visible.  Shared inputs are read from the written files instead of being
recomputed.  Outputs that do not depend on each other are written by
concurrent Spark jobs, so small outputs do not leave the cluster idle while
they run one after another.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpanel.operators.clean import sort_series
from bankpanel.plans import datasets as ds
from bankpanel.plans.audit import quartile_audit, ratio_audit
from bankpanel.plans.ingest import stage_filings
from bankpanel.session import new_run_id
from bankpanel.sources import read_committed, read_staged_panel, write_committed
from bankpanel.sources.stata import scan_stata, unpack_archives
from bankpanel.sources.store import remove_own

log = logging.getLogger(__name__)

STAGED_PANEL = "staged_panel"
COHORT_SIZES = "cohort_sizes"

_RATIOS = {
    "bank_leverage": ds.bank_leverage,
    "holding_leverage": ds.holding_leverage,
    "bank_liquidity": ds.bank_liquidity,
    "holding_liquidity": ds.holding_liquidity,
}
_CONSTANT = {"bank_liquidity": ds.constant_bank_liquidity, "holding_liquidity": ds.constant_holding_liquidity}
_QUARTILES = {
    "leverage_ew_quartile": (ds.count_cohorts, ds.leverage_by_count_quartile, "ew"),
    "leverage_vw_quartile": (ds.value_cohorts, ds.leverage_by_value_quartile, "vw"),
}


def _union(parts: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in parts.items():
        tagged = df.select(F.lit(name).alias("dataset"), "unique_id", "ds", "y")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def _report(audit: DataFrame) -> None:
    for row in audit.orderBy("dataset", "step").collect():  # at most 21 rows
        log.info("%s step %d %s: %d rows", row["dataset"], row["step"], row["stage"], row["rows"])


def _concurrently(*steps: Callable[[], object]) -> list:
    """Runs independent steps (each one or more Spark jobs) at once; results in order.

    The first failure is raised once every step has finished, so no write is
    left running behind a failed stage.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
    return [f.result() for f in futures]


def _write_all(outputs: dict[str, DataFrame], out_dir: str, run_id: str) -> None:
    _concurrently(*[lambda df=df, name=name: write_committed(df, out_dir, name, run_id) for name, df in outputs.items()])


def stage_panel(filings: DataFrame, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Writes the staged panel from raw filings and returns it as written."""
    write_committed(stage_filings(filings), out_dir, STAGED_PANEL, run_id)
    return read_staged_panel(filings.sparkSession, _latest(filings.sparkSession, out_dir, STAGED_PANEL))


def stage_archives(spark: SparkSession, folder: str, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Writes the staged panel from the zipped Stata files in ``folder`` and returns it as written.

    The archives are unpacked first, as only plain files can be read by many tasks; that
    copy goes once the panel is written.
    """
    unpacked = f"{out_dir.rstrip('/')}/unpacked-{new_run_id()}"
    try:
        unpack_archives(spark, folder, unpacked)
        return stage_panel(scan_stata(spark, unpacked), out_dir, run_id)
    finally:
        remove_own(spark, unpacked)


def _latest(spark: SparkSession, out_dir: str, name: str) -> str:
    from bankpanel.sources.store import latest_commit

    return latest_commit(spark, out_dir, name)


def publish_ratio_datasets(panel: DataFrame, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Writes the four ratio datasets (each sorted by unique_id, ds) and the audit."""
    spark = panel.sparkSession
    run_id = run_id or new_run_id()
    built = {name: build(panel) for name, build in _RATIOS.items()}
    _write_all({**built, "ratio_audit": ratio_audit(panel).coalesce(1)}, out_dir, run_id)
    _report(read_committed(spark, out_dir, "ratio_audit"))
    return _union({name: read_committed(spark, out_dir, name) for name in built})


def publish_ratio_dataset(panel: DataFrame, out_dir: str, name: str, run_id: str | None = None) -> DataFrame:
    """Writes one ratio dataset sorted by unique_id, ds and returns the written rows in that order.

    The number of constant series removed from a liquidity dataset is logged.
    """
    steps = [lambda: write_committed(_RATIOS[name](panel), out_dir, name, run_id)]
    if name in _CONSTANT:
        steps.append(lambda: _CONSTANT[name](panel).count())
    _, *removed = _concurrently(*steps)
    for count in removed:
        log.info("%s: %d constant series removed", name, count)
    return sort_series(read_committed(panel.sparkSession, out_dir, name))


def publish_quartile_dataset(panel: DataFrame, out_dir: str, name: str, run_id: str | None = None) -> DataFrame:
    """Writes one quartile dataset sorted by unique_id, ds and returns the written rows in that order.

    The banks of each quartile are logged.  The cohorts are written first, so the
    dataset and the counts share one ranking.
    """
    spark, run_id = panel.sparkSession, run_id or new_run_id()
    cohorts_of, build, scheme = _QUARTILES[name]
    cohorts_name = f"{name}_cohorts"
    write_committed(cohorts_of(panel), out_dir, cohorts_name, run_id)
    cohorts = read_committed(spark, out_dir, cohorts_name)
    labelled = ds.attach_cohort(ds.clean_leverage(panel), cohorts, "rssdid")
    _concurrently(
        lambda: write_committed(build(panel, labelled), out_dir, name, run_id),
        lambda: _report_sizes(ds.scheme_sizes(cohorts, "quartile", scheme)),
    )
    return sort_series(read_committed(spark, out_dir, name))


def _report_sizes(sizes: DataFrame, members: str = "banks") -> None:
    for row in sizes.orderBy("scheme", "position").collect():  # at most 8 rows
        log.info("%s %s: %d %s", row["scheme"], row["quartile"], row["banks"], members)


def publish_holding_quartiles(panel: DataFrame, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Writes the equal-count and asset-share quartile leverage of holding companies; returns both.

    The consolidated rows and the cohorts are written first, so that both datasets share them.
    """
    spark, run_id = panel.sparkSession, run_id or new_run_id()
    write_committed(ds.holding_leverage_rows(panel), out_dir, "holding_leverage_rows", run_id)
    rows = read_committed(spark, out_dir, "holding_leverage_rows")
    write_committed(ds.holding_cohorts(rows), out_dir, "holding_cohorts", run_id)
    cohorts = read_committed(spark, out_dir, "holding_cohorts")
    labelled = ds.attach_cohort(rows, cohorts, "bhcid")
    built = {
        "holding_leverage_ew_quartile": ds.leverage_by_count_quartile(panel, labelled),
        "holding_leverage_vw_quartile": ds.leverage_by_value_quartile(panel, labelled),
    }
    _write_all(built, out_dir, run_id)
    _report_sizes(ds.cohort_sizes(cohorts), "holding companies")
    return _union({name: read_committed(spark, out_dir, name) for name in built}).drop("dataset")


def publish_quartile_datasets(panel: DataFrame, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Writes the equal-count and asset-share quartile datasets and the cohort sizes.

    Cohorts are computed once and the labelled panel is shared by both datasets.
    """
    spark = panel.sparkSession
    run_id = run_id or new_run_id()
    cohorts = ds.bank_cohorts(panel)
    write_committed(cohorts, out_dir, "bank_cohorts", run_id)
    cohorts = read_committed(spark, out_dir, "bank_cohorts")
    labelled = ds.attach_cohort(ds.clean_leverage(panel), cohorts, "rssdid")
    built = {
        "leverage_ew_quartile": ds.leverage_by_count_quartile(panel, labelled),
        "leverage_vw_quartile": ds.leverage_by_value_quartile(panel, labelled),
    }
    sizes = ds.cohort_sizes(cohorts)
    _write_all({**built, COHORT_SIZES: sizes.coalesce(1)}, out_dir, run_id)
    written = {name: read_committed(spark, out_dir, name) for name in built}
    audit = quartile_audit(panel, written["leverage_ew_quartile"], written["leverage_vw_quartile"])
    write_committed(audit.coalesce(1), out_dir, "quartile_audit", run_id)
    _report(read_committed(spark, out_dir, "quartile_audit"))
    _report_sizes(read_committed(spark, out_dir, COHORT_SIZES))
    return _union(written)


def full_refresh(filings: DataFrame, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Raw filings to staged panel to the six published datasets, all written."""
    run_id = run_id or new_run_id()
    panel = stage_panel(filings, out_dir, run_id)
    ratios, quartiles = _concurrently(
        lambda: publish_ratio_datasets(panel, out_dir, run_id),
        lambda: publish_quartile_datasets(panel, out_dir, run_id),
    )
    return ratios.unionByName(quartiles)
