"""Whole jobs: functions of (spark, source_dir) that read a landing folder and return a
DataFrame (and, for storing jobs, write through the table store)."""
