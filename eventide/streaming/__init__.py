"""Continuous forms of the jobs: tables replayed as streams, keyed upsert sinks, per-key state."""
