"""Readers of delivered extracts, stored tables and dumps, and the sinks."""
