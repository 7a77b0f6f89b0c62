"""Structured Streaming jobs that apply landed extracts and timesheets as they arrive."""
