"""Sinks: text files by time bucket, and topic, key-value, search-index and
batched writers behind client factories."""
