"""Whole jobs: bulk builds, monthly loads, backfills and reports."""
