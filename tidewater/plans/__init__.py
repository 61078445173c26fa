"""The named jobs and reports, each a function of (spark, data_dir)."""
