"""Reusable DataFrame operators over entity-by-date panels."""
