"""Structured Streaming jobs: fraud scoring as transactions land, and a live daily sentiment table."""
