"""Readers of the landed inputs, with declared schemas."""
