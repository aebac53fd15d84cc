"""Streaming jobs that keep tables current. Late rows are never dropped, and results don't depend on arrival order."""
