"""Readers for stored tables, text lines, the click feed and message topics."""
