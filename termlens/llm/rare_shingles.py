"""Exact candidate generation by prefix filtering, for shingle sets that mostly share boilerplate.

With shingles sorted by ascending document frequency, the first shingle that two similar sets share
must fall within a short prefix of both (Xiao et al., 2008). Boilerplate common to many sets sorts
last, so it produces no candidate pairs unless it makes up nearly all of their content.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, row_number

from termlens.llm.odd_sketches import SimilarityConfig
from termlens.operators.groups import with_group_totals
from termlens.sources.scratch import materialize, release


def explode_prefix_shingles(
    shingle_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return a row for each shingle that could be the rarest one a set shares with a similar set.

    ``shingle_sets`` has a unique ``number``, an ``id``, the shingles as ``payload`` and their
    ``size``. The result replaces the payload with a single shingle in ``group``. Any two sets that
    meet the similarity threshold share a group.
    """

    def can_meet_threshold(other_position: Column | int) -> Column:
        max_overlap = col("size") - col("skips")
        min_union = col("size") + other_position
        return (
            max_overlap * likeness.ratio.denominator
            >= min_union * likeness.ratio.numerator
        )

    size = col("size").cast("bigint")
    exploded = shingle_sets.select(
        "number", "id", size, explode("payload").alias("group")
    )
    frequency_window = Window.partitionBy("number").orderBy(desc("holders"), "group")
    prefix_shingles = materialize(
        with_group_totals(exploded, ["group"], holders=count("*"))
        .filter(col("holders") > 1)
        .withColumn("skips", col("size") - row_number().over(frequency_window))
        .filter(can_meet_threshold(0))
    )
    with_min_position = with_group_totals(
        prefix_shingles, ["group"], fewest_skips=F.min("skips")
    )
    candidates = materialize(
        with_min_position.filter(can_meet_threshold(col("fewest_skips"))).select(
            *exploded.columns
        )
    )
    release(prefix_shingles)
    return candidates
