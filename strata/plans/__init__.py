"""The warehouse jobs: silver and gold refreshes, profiling, quality checks,
masking and reports, analytics, column enrichment and incremental runs."""
