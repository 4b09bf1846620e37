"""Batch reports over frames, events and posts."""
