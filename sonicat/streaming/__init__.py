"""Structured Streaming jobs: recordings and artist documents read as streams with
restartable checkpoints, and the versioned latest-recording upsert."""
