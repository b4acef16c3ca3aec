"""Merge a base table with its change table.

A change table is an ordinary table with the base table's columns and a ``revision`` that increases
with every write. Changes are few, so they are deduplicated to the latest revision first. If their
keys fit in a broadcast, the base table is then scanned once and not shuffled. Otherwise it is
scanned twice, and only the rows that may have changed are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from termlens.operators.joins import prepare_stored_lookup_table
from termlens.operators.sieves import KeyFilter, needs_key_filter
from termlens.sources.scratch import materialize


def get_latest_rows(changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the row with the highest revision per key. Keys must be unique within a revision."""
    value_cols = (name for name in changes.columns if name not in key_cols)
    return changes.groupBy(*key_cols).agg(
        *(max_by(name, "revision").alias(name) for name in value_cols)
    )


def get_latest_groups(changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return all rows from each group's highest revision."""
    latest_revisions = changes.groupBy(*key_cols).agg(
        F.max("revision").alias("revision")
    )
    return changes.join(latest_revisions, [*key_cols, "revision"], "left_semi")


def upsert_rows(
    base: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert the stored ``updates`` into ``base``, replacing all rows with a matching key."""
    updated_keys = updates.select(*key_cols).distinct()
    if needs_key_filter(updated_keys):
        updates = materialize(updates.select(*base.columns))
        key_filter = KeyFilter(updates, key_cols)
        updated_keys = prepare_stored_lookup_table(updates.select(*key_cols))
        false_positives = materialize(
            key_filter.passed(base).join(updated_keys, list(key_cols), "left_anti")
        )
        unchanged = key_filter.refused(base).unionByName(false_positives)
    else:
        unchanged = base.join(
            prepare_stored_lookup_table(updated_keys), list(key_cols), "left_anti"
        )
    return unchanged.select(*base.columns).union(updates.select(*base.columns))
