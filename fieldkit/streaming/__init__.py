"""Structured Streaming jobs over the service log, daily reports and message feeds."""
