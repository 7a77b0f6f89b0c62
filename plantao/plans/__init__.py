"""Whole jobs and report queries, each a function of (spark, data folder)."""
