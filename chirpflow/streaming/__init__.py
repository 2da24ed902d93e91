"""Structured Streaming jobs: checkpointed, restartable, bounded in run time."""
