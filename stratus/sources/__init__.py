"""Readers for the pipeline's tables and the weather service fetcher."""
