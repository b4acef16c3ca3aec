"""Find the closest known name by edit distance, with exact results and no cross join.

Both sides are expanded into blocking keys such that names within two edits always share a key.
Only names with a common key are compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    floor,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)

from termlens.operators.groups import top_rows, with_group_totals
from termlens.sources.sizes import estimate_costly_step_partitions

MAX_EDIT_DISTANCE = 2
# Known names up to this length use deletion keys, whose count is quadratic in the name length.
SHORT_NAME_LENGTH = 29
# Longer names are split into this many equal-length chunks.
NUM_CHUNKS = 6


def _delete_char_at(text_col: str, position_col: str) -> Column:
    """Delete the character at a 1-based position. Positions past the end have no effect."""
    position = col(position_col)
    return concat(left(col(text_col), position - 1), substr(text_col, position + 1))


def _deletion_keys(names: DataFrame, name_col: str) -> DataFrame:
    """Hash each name's variants with up to two characters deleted. Similar names share one."""
    return (
        names.withColumn("first", explode(sequence(lit(1), length(name_col) + 1)))
        .withColumn("rest", _delete_char_at(name_col, "first"))
        .withColumn("second", explode(sequence("first", length("rest") + 1)))
        .select(name_col, xxhash64(_delete_char_at("rest", "second")).alias("key"))
    )


def _chunk_keys(names: DataFrame, name_col: str, max_edits: int) -> DataFrame:
    """Hash the indexed chunks that each name may share with a name within ``max_edits`` edits."""
    size_bounds = (
        floor((length(name_col) + delta) / NUM_CHUNKS).cast("int")
        for delta in (-max_edits, max_edits)
    )
    start = col("number") * col("size") + col("shift") + 1
    return (
        names.withColumn("size", explode(sequence(*size_bounds)))
        .withColumn("number", explode(sequence(lit(0), lit(NUM_CHUNKS - 1))))
        .withColumn("shift", explode(sequence(lit(-max_edits), lit(max_edits))))
        .filter(start >= 1)
        .select(
            name_col, xxhash64("number", substr(name_col, start, "size")).alias("key")
        )
    )


def _short_name_candidates(queries: DataFrame, known_names: DataFrame) -> DataFrame:
    queries = queries.filter(
        length("requested") <= SHORT_NAME_LENGTH + MAX_EDIT_DISTANCE
    )
    known_names = known_names.filter(length("suggestion") <= SHORT_NAME_LENGTH)
    # Force a sort-merge join: the planner underestimates the exploded keys and may broadcast them.
    keys = _deletion_keys(known_names, "suggestion").hint("merge")
    return _deletion_keys(queries, "requested").join(keys, "key")


def _long_name_candidates(queries: DataFrame, known_names: DataFrame) -> DataFrame:
    """Join on each known name's three rarest chunks, since two edits alter at most two of them."""
    queries = queries.filter(
        length("requested") > SHORT_NAME_LENGTH - MAX_EDIT_DISTANCE
    )
    chunks = _chunk_keys(
        known_names.filter(length("suggestion") > SHORT_NAME_LENGTH), "suggestion", 0
    )
    chunk_counts = with_group_totals(chunks, ["key"], names=count("*"))
    rarest_chunks = top_rows(
        chunk_counts, ["suggestion"], ["names", "key"], MAX_EDIT_DISTANCE + 1
    )
    keys = rarest_chunks.select("suggestion", "key").hint("merge")
    return _chunk_keys(queries, "requested", MAX_EDIT_DISTANCE).join(keys, "key")


def suggest_artist_names(requested: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the closest ``artist`` within two edits of each ``requested`` name, and its distance.

    Ties are broken by name in ascending order.
    """
    queries = requested.select("requested").repartition(
        estimate_costly_step_partitions(requested)
    )
    known_names = (
        artists.select("artist")
        .toDF("suggestion")
        .repartition(estimate_costly_step_partitions(artists))
    )
    distance = levenshtein("requested", "suggestion", MAX_EDIT_DISTANCE)
    matches = (
        _short_name_candidates(queries, known_names)
        .unionByName(_long_name_candidates(queries, known_names))
        .select("requested", "suggestion", distance.alias("distance"))
        .filter(col("distance") >= 0)
    )
    return top_rows(matches, ["requested"], ["distance", "suggestion"], 1).drop("rnk")
