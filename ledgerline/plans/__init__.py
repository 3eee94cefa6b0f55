"""End-to-end jobs per domain; each public job takes (spark, data_dir, ...)."""
