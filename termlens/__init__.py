"""Compute each artist's most frequent and distinctive terms in a lyric catalogue with Spark."""

from termlens.plans.analysis import Analysis
from termlens.plans.build import Build
from termlens.settings import Settings
from termlens.sources.store import Store

__all__ = ["Analysis", "Build", "Settings", "Store"]
