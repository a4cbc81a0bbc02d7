"""Structured Streaming jobs: publishing events and processing the live feed."""
