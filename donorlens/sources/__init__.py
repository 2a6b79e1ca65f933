"""Readers, declared schemas, ingestion with quarantine, and table storage."""
