"""Close-knit scenes in the network of shared credits (Louvain method: Blondel et al., 2008).

A lyric ties each of its artists to the others with a weight of 1 in all, so small casts tie more
closely. The ties are never listed. They follow from how many ``heads`` of each cast a node or a
scene holds, for casts of any size alike.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from termlens.operators.groups import with_group_totals
from termlens.operators.joins import splittable
from termlens.operators.network import cast_members
from termlens.sources.scratch import materialize, materialize_and_measure, release

# Sweeping, and merging level by level, end once they raise modularity by less than this.
MIN_GAIN = 0.01
# Gains are compared at this many decimals, so that the order of summation cannot break a tie.
GAIN_DECIMALS = 9


def _shuffled(rows: DataFrame) -> DataFrame:
    """Rule out a broadcast, which would take the network through the driver in every sweep."""
    return rows.hint("merge")


class _Split:
    """Nodes ``placed`` in scenes, each scene's ``heads`` in each cast, and the modularity."""

    def __init__(self, members: DataFrame, placed: DataFrame, total: int) -> None:
        sized = with_group_totals(_shuffled(placed), ["scene"], volume=F.sum("degree"))
        self.placed = materialize(sized)
        seated = members.join(_shuffled(self.placed), "node")
        shares = seated.groupBy("cast", "lyrics", "tie", "scene", "volume")
        heads = col("heads")
        inside = col("tie") * heads * (heads - 1)
        expected = col("volume") / total * col("lyrics") * heads
        self.shares, measured = materialize_and_measure(
            shares.agg(F.sum("heads").alias("heads")), surplus=F.sum(inside - expected)
        )
        self.modularity = round(measured["surplus"] / total, GAIN_DECIMALS)

    def release(self) -> None:
        """Remove the split's scratch tables."""
        release(self.placed, self.shares)


def _sweep(members: DataFrame, split: _Split, total: int, turn: int) -> DataFrame:
    """Move every node, all at once, to the offered scene that raises modularity most.

    Each cast offers its strongest scene and one drawn anew in every turn. Nodes move only to larger
    scenes in even turns and only to smaller ones in odd turns, so none just swap places.
    """
    sign = lit(-1 if turn % 2 else 1).cast("bigint")
    height = array(sign * col("volume"), sign * F.hash("scene")).alias("height")
    offer = struct("heads", height, "scene", "volume")
    offers = split.shares.groupBy("cast").agg(
        F.max(offer).alias("strongest"),
        min_by(offer, xxhash64(lit(turn), "cast", "scene")).alias("drawn"),
    )
    is_own = col("offer.scene") == col("scene")
    partners = col("offer.heads") - when(is_own, col("heads")).otherwise(0)
    others = col("offer.volume") - when(is_own, col("degree")).otherwise(0)
    gain = F.sum(col("tie") * col("heads") * partners) - col("degree") / total * F.max(
        others
    )
    own = split.shares.select("cast", "scene", offer.alias("own"))
    return (
        members.join(_shuffled(split.placed), "node")
        .join(_shuffled(own), ["cast", "scene"])
        .join(_shuffled(splittable(offers)), "cast")
        .withColumn(
            "offer", explode(array_distinct(array("own", "strongest", "drawn")))
        )
        .filter(col("offer.height") >= col("own.height"))
        .groupBy(
            "node", "degree", is_own.alias("stays"), col("offer.scene").alias("target")
        )
        .agg(F.round(gain, GAIN_DECIMALS).alias("gain"))
        .groupBy("node", "degree")
        .agg(F.max(struct("gain", "stays", "target"))["target"].alias("scene"))
    )


def _improved(members: DataFrame, placed: DataFrame, total: int) -> _Split:
    """Sweep, keeping what helps, until a sweep each way has gained next to nothing."""
    best, gains = _Split(members, placed, total), []
    for turn in count():
        moved = materialize(_sweep(members, best, total, turn))
        tried = _Split(members, moved, total)
        release(moved)
        gains.append(max(tried.modularity - best.modularity, 0))
        best, worse = (tried, best) if gains[-1] else (best, tried)
        worse.release()
        if turn and sum(gains[-2:]) < MIN_GAIN:
            return best


def _alone(members: DataFrame) -> DataFrame:
    """Every ``node`` with its ``degree``, in a ``scene`` of its own."""
    degree = F.sum(col("lyrics") * col("heads")).alias("degree")
    return members.groupBy("node").agg(degree).withColumn("scene", col("node"))


def find_scenes(links: DataFrame) -> DataFrame:
    """Every artist's ``scene``, named by its smallest artist, and its number of ``members``.

    Scenes become the nodes of a smaller network, level by level, for as long as that pays. Then
    single artists may move once more. An artist who shares no lyric is a scene alone.
    """
    tie = (col("lyrics") / (col("size") - 1)).alias("tie")
    casts = cast_members(links).select(
        "cast",
        "lyrics",
        tie,
        col("artist").alias("node"),
        lit(1).cast("bigint").alias("heads"),
    )
    members = casts
    artists = _alone(casts)
    total = casts.agg(F.sum("lyrics")).first()[0]
    modularity, gain = -1.0, MIN_GAIN
    while total and gain >= MIN_GAIN:
        level = _improved(members, _alone(members), total)
        moves = level.placed.select("node", "scene").toDF("scene", "into")
        merged = artists.join(_shuffled(moves), "scene")
        artists = merged.select("node", "degree", col("into").alias("scene"))
        members = level.shares.drop("volume").withColumnRenamed("scene", "node")
        modularity, gain = level.modularity, level.modularity - modularity
    if total:
        artists = _improved(casts, artists, total).placed
    labels = artists.select("node", "scene").toDF("artist", "label")
    named = with_group_totals(
        labels, ["label"], scene=F.min("artist"), members=F.count("*")
    )
    everyone = links.select("artist").distinct().join(named, "artist", "left")
    return everyone.select(
        "artist",
        coalesce("scene", "artist").alias("scene"),
        coalesce("members", lit(1)).alias("members"),
    )
