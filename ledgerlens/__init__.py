"""Spark-native account and payment analytics for a retail bank.

The package turns raw holder and payment extracts into typed clean tables, checks
their integrity, and serves the bank's fixed SQL reports, dashboard figures,
segments, insights and saved-view reports as lazy Spark DataFrames.

Layout:
  functions/  Column-level rules (text standardisation, dates, money, segments).
  sources/    Readers for the raw extracts (Parquet or CSV) and a versioned table store.
  operators/  DataFrame -> DataFrame building blocks (cleaning, checks, reports...).
  plans/      Whole jobs of (spark, source_dir) that read the extracts and return a
              DataFrame; these are what a scheduler or notebook calls.
  streaming/  Structured Streaming versions of cleaning and failure alerts.

``python -m ledgerlens --list`` lists the jobs; ``python -m ledgerlens JOB FOLDER`` runs one.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
