"""Order-preserving dictionary encoding, which replaces names with integer ids for shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termlens.operators.groups import number_rows
from termlens.operators.joins import (
    fits_broadcast,
    is_broadcast_enabled,
    prepare_stored_lookup_table,
)
from termlens.sources.scratch import materialize


def _map_column_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(
        prepare_stored_lookup_table(mapping.toDF(column, "stand_in")), column
    )
    return joined.withColumn(column, col("stand_in")).select(*df.columns)


def encode_column(stored: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Encode a column's non-null values as integers.

    Returns the encoded rows and the ``name`` to ``number`` mapping. Re-reading the encoded rows
    does not trigger a shuffle.
    """
    values = materialize(stored.select(col(column).alias("name")).distinct())
    number = col("place").cast("int").alias("number")
    mapping = materialize(number_rows(values, [], ["name"]).select("name", number))
    df = _map_column_values(stored, column, mapping)
    return (
        df
        if is_broadcast_enabled(mapping) and fits_broadcast(mapping)
        else materialize(df)
    ), mapping


def decode_columns(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Decode integer-encoded columns back to their original values."""
    for column in columns:
        df = _map_column_values(df, column, mapping.select("number", "name"))
    return df
