"""Structured Streaming jobs over a drop folder of recording archives."""
