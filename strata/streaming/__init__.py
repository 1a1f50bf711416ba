"""Structured Streaming jobs: landed files into bronze, raw exports into
silver, and incremental gold refreshes, all checkpointed so that a stopped
stream resumes without loss or repeat."""
