"""Streaming and batch analytics over a social network's public event feed."""

from feedtally.config import CountingRules, TimeRange
from feedtally.session import build_session

__all__ = ["CountingRules", "TimeRange", "build_session"]
