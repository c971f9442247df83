"""Structured Streaming jobs over a landing folder: each landed file is processed once."""
