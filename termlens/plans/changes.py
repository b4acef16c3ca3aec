"""Shared helpers for jobs that update stored tables: key lookups and revision numbering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from termlens.operators.joins import Keys, filter_by_keys
from termlens.operators.sieves import narrowed
from termlens.sources.store import Store, Table


def read_by_key(store: Store, table: Table, keys: Keys | None) -> DataFrame:
    """Read rows whose first sort column matches ``keys``, or all rows if ``keys`` is ``None``."""
    df = store.read(table)
    return df if keys is None else filter_by_keys(df, keys, table.sort_by[0], narrowed)


def get_latest_revision(store: Store, change_table: Table) -> int:
    """Return the latest revision number of a change table, or 0 if it has none."""
    return store.note(f"revision:{change_table.name}") or 0


def append_revision(store: Store, change_table: Table, df: DataFrame) -> DataFrame:
    """Append rows to a change table as its next revision and return the stored rows."""
    revision = get_latest_revision(store, change_table) + 1
    old_version = store.version(change_table)
    with store.atomic():
        appended = store.append(change_table, df.withColumn("revision", lit(revision)))
        if store.version(change_table) != old_version:
            store.set_note(f"revision:{change_table.name}", revision)
    return appended
