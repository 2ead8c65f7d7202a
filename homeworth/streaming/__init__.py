"""Structured Streaming jobs whose results don't depend on arrival order, batch boundaries or restarts."""
