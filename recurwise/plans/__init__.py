"""Multi-step jobs: warehouse refresh, billing runs, feed ingestion,
validation with quarantine, and incremental mart maintenance."""
