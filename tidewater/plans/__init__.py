"""The named jobs.  Each takes (spark, root) where root holds the landed ``<table>.parquet`` files."""
