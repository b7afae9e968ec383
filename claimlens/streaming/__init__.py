"""Structured Streaming jobs with idempotent ``foreachBatch`` sinks: findings
kept current, extract ingestion, claim documents and run-log statistics."""
