"""Scans of the raw tables and sinks for job output."""
