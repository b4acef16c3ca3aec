"""Helpers for building inputs and comparing results."""

import io
import json
import math
import shutil
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termlens.sources.datasets import SCHEMAS
from termlens.sources.store import Store


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples, padding short rows with nulls.

    ``schema`` is either a DDL string or the name of an input table.
    """
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.fieldNames(), row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_credit(lyricid, *artist_names):
    """Build a credits row for the given artists."""
    return lyricid, [{"artistname": name} for name in artist_names]


def make_links_df(spark, artist_groups):
    """Create lyric-artist links, using each artist group's index as its lyric ID."""
    rows = [
        (str(i), artist)
        for i, artists in enumerate(artist_groups)
        for artist in set(artists)
    ]
    return make_df(spark, "lyricid string, artist string", rows)


def collect_rows(df, *columns):
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows):
    """Sort rows by ``repr`` so that nulls and nested values are comparable."""
    return sorted(rows, key=repr)


def plain_tokens(text):
    """Tokenize text character by character, as a reference implementation."""
    tokens = []
    for word in (text or "").replace("\n", " ").split(" "):
        lowered = "".join(character.lower()[0] for character in word)
        letter_indices = [
            i for i, character in enumerate(lowered) if character.isalpha()
        ]
        if letter_indices:
            tokens.append(lowered[letter_indices[0] : letter_indices[-1] + 1])
    return tokens


def reference_counts(texts, ngram_sizes=(1, 2)):
    """Count the n-grams in the texts, keyed by ``(n, term)``."""
    return Counter(
        (n, " ".join(tokens[start : start + n]))
        for tokens in map(plain_tokens, texts)
        for n in ngram_sizes
        for start in range(len(tokens) - n + 1)
    )


def collect_counts(df):
    """Collect the counts in the last column into a dict keyed by the other columns."""
    rows = df.collect()
    counts = {tuple(row[:-1]): row[-1] for row in rows}
    assert len(counts) == len(rows), "a key occurs twice"
    return counts


def open_tables(data_dir):
    """Open a DuckDB connection with a view for each input table."""
    db = duckdb.connect()
    for name in SCHEMAS:
        db.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return db


def assert_matches_sql(df, db, query):
    """Assert that a DataFrame and a DuckDB query have the same columns, types and rows.

    Doubles are compared with a tolerance because summation order may differ.
    """
    actual = db.from_arrow(df.toArrow())
    expected = db.sql(query)
    assert (actual.columns, actual.types) == (expected.columns, expected.types)

    def get_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual_rows, expected_rows = (
        sorted(relation.fetchall(), key=get_sort_key) for relation in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows) > 0
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def get_executed_plan(df):
    """Run a query and return its final adaptive query execution (AQE) plan as text."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def measure_rows_read(spark, log_dir, action):
    """Return the total rows scanned by an action, using an event log in a new ``log_dir``."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in _collect_task_metrics(spark, log_dir, action)
    )


def measure_shuffle_rows(spark, log_dir, action):
    """Return the shuffle rows written by an action, using an event log in a new ``log_dir``."""
    tasks = _collect_task_metrics(spark, log_dir, action)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def measure_shuffle_bytes(spark, log_dir, action):
    """Return the shuffle bytes written by an action, using an event log in a new ``log_dir``."""
    tasks = _collect_task_metrics(spark, log_dir, action)
    return sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)


def _collect_task_metrics(spark, log_dir, action):
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original.items():
            spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_after_write(store, table):
    """Patch a store to raise ``Stopped`` after it writes the given table's files."""
    original_write = store._write

    def write_then_stop(written_table, df):
        output_dir = original_write(written_table, df)
        if written_table is table:
            raise Stopped
        return output_dir

    store._write = write_then_stop
    try:
        yield
    finally:
        del store._write


def copy_store(store, target_dir):
    """Return a copy of a store that a test can safely modify."""
    shutil.copytree(urlparse(store.folder.path).path, target_dir)
    return Store(store.spark, str(target_dir))
