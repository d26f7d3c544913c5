"""Decoders that turn raw message tables into typed rows, with a reason for each rejected message."""
