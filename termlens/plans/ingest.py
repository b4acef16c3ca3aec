"""Ingestion and validation of delivered files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from termlens.operators.audits import build_file_report, validate_lines
from termlens.plans import tables
from termlens.sources.jsonl import (
    BAD,
    BLANK,
    CREDIT_FEED,
    GOOD,
    LYRIC_FEED,
    Feed,
    classify_lines,
)
from termlens.sources.scratch import materialize
from termlens.sources.store import Store

# Target tables for each feed's valid and malformed lines.
DESTINATIONS = {
    LYRIC_FEED: {GOOD: tables.LYRICS, BAD: tables.BAD_LYRIC_LINES},
    CREDIT_FEED: {GOOD: tables.CREDITS, BAD: tables.BAD_CREDIT_LINES},
}


class BadLineError(ValueError):
    """Raised when a strict load encounters a malformed line."""


def ingest(
    store: Store, lines: DataFrame, feed: Feed, *, strict: bool = False
) -> DataFrame:
    """Overwrite the feed's typed and quarantine tables in one pass and return the typed table.

    A lyrics delivery is a full snapshot, so it also discards all earlier revisions. With
    ``strict``, any malformed line raises ``BadLineError`` and leaves the store unchanged.
    """
    destinations = DESTINATIONS[feed]
    classified_lines = (
        classify_lines(lines, feed)
        .filter(col("verdict") != BLANK)
        .withColumn("raw_line", when(col("verdict") == BAD, col("raw_line")))
    )
    with store.atomic():
        store.replace_split(classified_lines, "verdict", destinations)
        if feed is LYRIC_FEED:
            store.forget(tables.REVISIONS)
        if strict:
            require_clean(store, feed)
    return store.read(destinations[GOOD])


def require_clean(store: Store, feed: Feed) -> None:
    """Raise ``BadLineError`` if the feed's quarantine table is not empty."""
    if bad_row := store.read(DESTINATIONS[feed][BAD]).first():
        raise BadLineError(
            f"bad {feed.name} line in {bad_row.file_name}: {bad_row.raw_line!r:.200}"
        )


def audit_delivery(store: Store, lines_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Write a per-file validation report and the invalid lines, and return the report.

    Each input DataFrame must have ``line_id``, ``file_name`` and ``raw_line`` columns.
    """
    feed_results = (
        validate_lines(lines, feed) for feed, lines in lines_by_feed.items()
    )
    validated_lines = materialize(reduce(DataFrame.unionByName, feed_results))
    with store.atomic():
        store.replace(
            tables.DELIVERY_FAULTS, validated_lines.filter(col("verdict") == BAD)
        )
        return store.replace(tables.DELIVERY_REPORT, build_file_report(validated_lines))
