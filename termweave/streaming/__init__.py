"""Streaming forms of the load checks and the ID backfill, with restartable progress."""
