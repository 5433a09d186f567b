"""Marts kept current from append-only streams, and the streaming ingest of
the processor's outcome feed."""
