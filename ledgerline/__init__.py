"""ledgerline: reporting tables from raw operational data, built on Spark DataFrames.

The package turns raw retail, claims, market-price, race and online-sales tables into
validated typed tables, an incrementally upserted product-by-day mart, dashboards and
reports. Every operator is a plain function from DataFrames to a DataFrame, built from
Spark's own expressions so Catalyst plans, prunes and pushes down the work.

Subpackages:
    sources    -- scans of the raw tables and the sinks that write results
    functions  -- Column-level helpers (cleaning, rounding, flags)
    operators  -- reusable DataFrame operators (validation, audits, windows, upserts)
    plans      -- the end-to-end jobs per domain, each callable as f(spark, data_dir)
    streaming  -- Structured Streaming versions of the load and aggregation jobs
"""

__version__ = "0.1.0"
