"""Structured Streaming jobs: continuous ingest, counting and scoring that
survive stops and restarts through their checkpoints."""
