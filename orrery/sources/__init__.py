"""Readers for the typed tables and raw line files, text sinks and round snapshots."""
