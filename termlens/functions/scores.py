"""Term ranking metrics: count and share score."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, when

from termlens.settings import DEFAULTS, Settings

# Metric names used in stored and served rankings. "tfidf" refers to the share score below.
COUNT = "count"
TFIDF = "tfidf"

SCORE_DISPLAY_DIVISOR = 1000


def share_score(count: Column, total: Column, settings: Settings = DEFAULTS) -> Column:
    """Compute a group's share of a term's total occurrences, scaled by ``settings.factor``.

    Rare terms and terms exclusive to one group score 0, because they are mostly typos and names
    that would dominate every ranking. A null total also scores 0.
    """
    is_eligible = (total >= settings.min_total) & (count != total)
    return when(is_eligible, count / total * settings.factor).otherwise(0.0)


def display_value(metric: Column, value: Column) -> Column:
    """Return the integer to display: counts unchanged, scores in thousands rounded down."""
    return floor(when(metric == TFIDF, value / SCORE_DISPLAY_DIVISOR).otherwise(value))
