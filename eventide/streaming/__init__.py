"""Structured Streaming forms: watermarked aggregations, stream joins, keyed
state processors, upsert tables and a late-data side output."""
