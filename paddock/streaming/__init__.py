"""Structured Streaming jobs: feeds kept current in keyed tables, and live views over them."""
