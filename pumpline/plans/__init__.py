"""Composite jobs: ingestion, enrichment, compaction, reference data, views, nightly run."""
