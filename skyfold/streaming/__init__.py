"""Structured Streaming jobs: the walking average and its neighbours as long-running queries."""
