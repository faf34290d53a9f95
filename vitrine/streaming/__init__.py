"""Structured Streaming jobs: each consumes arriving files exactly once, keeps
its progress in a checkpoint, and can stop and restart without loss or repeats."""
