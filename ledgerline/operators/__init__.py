"""Reusable DataFrame operators: validation, audits, windows and upserts."""
