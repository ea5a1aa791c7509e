"""Readers and writers for filings, staged panels and published series."""

from bankpanel.sources.parquet import (
    FILING_SCHEMA,
    read_bank_filings,
    read_cohort_series,
    read_series,
    read_staged_panel,
    table_path,
)
from bankpanel.sources.store import read_committed, write_committed

__all__ = [
    "FILING_SCHEMA",
    "read_bank_filings",
    "read_cohort_series",
    "read_committed",
    "read_series",
    "read_staged_panel",
    "table_path",
    "write_committed",
]
