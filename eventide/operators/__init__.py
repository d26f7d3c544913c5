"""Reusable DataFrame operators built from Spark's native relational primitives."""
