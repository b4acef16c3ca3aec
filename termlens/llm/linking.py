"""Connected components from a pairwise predicate within groups, without materializing all pairs.

Each task processes one tile of a group at a time, compares only members that are not yet connected,
and emits one edge per member it connects. Groups larger than a tile are split into overlapping
tiles. If the members are similar, this pass already merges nearly all of them into one core
component. Only the outliers outside the core are then compared with the other tiles, so no edge is
lost and a skewed group takes linear time. For groups with too many outliers, the caller can supply
a function that regroups the members into smaller groups.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from termlens.operators.graphs import connected_components
from termlens.operators.joins import allow_skew_split
from termlens.sources.scratch import materialize, materialize_and_measure, release
from termlens.sources.sizes import get_shuffle_partitions

# Returns a mask of the candidates linked to a given member. Members are indices into a payload list.
Test = Callable[[int, np.ndarray], np.ndarray]
TestMaker = Callable[[list[np.ndarray]], Test]
# Assigns a column of ids to new groups, such that any two linked members share a group.
RegroupFn = Callable[[DataFrame], DataFrame]

# Target tile size, in members and in total payload values. The first limit reached applies.
TILE_MEMBERS, TILE_NUMBERS = 1024, 2**20
# One in this many members is also assigned to a second tile.
OVERLAP_PERIOD = 8
# Each member is replicated once per outlier tile. Above this many tiles, regrouping is cheaper.
MEETING_STRAY_TILES = 8
LINKS_PER_BATCH = 2**16


def tile_count(size: Column | str) -> Column:
    """Return an aggregate for the number of tiles needed, given each member's payload ``size``."""
    return ceil(F.sum(greatest(size, lit(TILE_NUMBERS // TILE_MEMBERS))) / TILE_NUMBERS)


def _merge_labels(
    labels: np.ndarray, is_outlier: np.ndarray, predicate: Test
) -> np.ndarray:
    """Return each member's smallest reachable label, comparing only pairs with an outlier."""
    labels, is_pending = labels.copy(), np.ones(len(labels), bool)
    for index in np.flatnonzero(is_outlier):
        is_pending[index] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[index]))
        linked = (
            candidates[predicate(index, candidates)] if len(candidates) else candidates
        )
        if len(linked):
            linked_labels = np.append(labels[linked], labels[index])
            labels[np.isin(labels, linked_labels)] = linked_labels.min()
    return labels


def _link_cells(
    batches: Iterator[pa.RecordBatch], make: TestMaker
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[tuple]:
        for batch in batches:
            *keys, payloads = batch.columns
            values, offsets = payloads.values.to_numpy(), payloads.offsets.to_pylist()
            views = (values[start:stop] for start, stop in pairwise(offsets))
            yield from zip(*(column.to_pylist() for column in keys), views, strict=True)

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, cell in groupby(iter_members(), itemgetter(0)):
            _, labels, is_outlier, payloads = zip(*cell, strict=True)
            merged = _merge_labels(
                np.array(labels), np.array(is_outlier), make(list(payloads))
            ).tolist()
            yield from {
                edge for edge in zip(merged, labels, strict=True) if edge[0] != edge[1]
            }

    edges = iter_edges()
    while chunk := list(islice(edges, LINKS_PER_BATCH)):
        yield pa.record_batch(list(np.array(chunk, np.int64).T), names=["a", "b"])


def _find_links(cells: DataFrame, payloads: DataFrame, make: TestMaker) -> DataFrame:
    return (
        cells.join(payloads, "id")
        .select("cell", "label", "is_stray", "payload")
        .repartition(get_shuffle_partitions(cells), "cell")
        .sortWithinPartitions("cell", "label")
        .mapInArrow(partial(_link_cells, make=make), "a bigint, b bigint")
    )


def _tile_id(salt: int, tiles: Column | str) -> Column:
    return pmod(xxhash64(lit(salt), "group", "id"), tiles)


def _overlapping_tiles(members: DataFrame) -> DataFrame:
    primary_tile = _tile_id(0, "tiles")
    is_replicated = _tile_id(1, lit(OVERLAP_PERIOD)) == 0
    tiles = array_distinct(
        array(
            primary_tile,
            when(is_replicated, _tile_id(2, "tiles")).otherwise(primary_tile),
        )
    )
    return members.withColumn("tile", explode(tiles)).select(
        xxhash64("group", "tile").alias("cell"),
        "id",
        col("id").alias("label"),
        lit(True).alias("is_stray"),
    )


def _groups_with_outliers(crowded: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of groups that contain outliers, with their component as ``label``."""
    labelled = crowded.join(components.toDF("id", "label"), "id", "left")
    labelled = materialize(labelled.withColumn("label", coalesce("label", "id")))
    core_label = F.max(struct("count", "label"))["label"].alias("core")
    cores = labelled.groupBy("group", "label").count().groupBy("group").agg(core_label)
    is_outlier = col("label") != col("core")
    marked = labelled.join(allow_skew_split(cores), "group").withColumn(
        "is_stray", is_outlier
    )
    outlier_tiles = (
        marked.filter("is_stray")
        .groupBy("group")
        .agg(tile_count("size").alias("stray_tiles"))
    )
    return marked.join(allow_skew_split(outlier_tiles), "group")


def _stray_meetings(marked: DataFrame) -> DataFrame:
    """Build one comparison cell for each (outlier tile, member tile) pair within a group."""

    def explode_tile_ids(tiles: str) -> Column:
        return explode(sequence(lit(0).cast("bigint"), col(tiles) - 1))

    members = marked.withColumn("host", _tile_id(3, "tiles")).withColumn(
        "guest", explode_tile_ids("stray_tiles")
    )
    outliers = marked.filter("is_stray").withColumn("guest", _tile_id(4, "stray_tiles"))
    replicated = members.unionByName(
        outliers.withColumn("host", explode_tile_ids("tiles"))
    )
    cell = xxhash64("group", "host", "guest").alias("cell")
    return replicated.select(cell, "id", "label", "is_stray").distinct()


def _relabel_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel components according to ``merges``, adding any newly connected nodes."""
    joined = components.join(merges.toDF("component", "merged"), "component", "left")
    relabelled = joined.select(
        "node", coalesce("merged", "component").alias("component")
    )
    return relabelled.union(merges.join(components, "node", "left_anti"))


def _links_after_regrouping(
    marked: DataFrame, payloads: DataFrame, make: TestMaker, regroup: RegroupFn
) -> DataFrame:
    """Regroup members into smaller groups and return the edges found between their labels."""
    labels = materialize(marked.select("id", "label").distinct())
    components = find_linked_components(regroup(labels.select("id")), payloads, make)
    labelled = components.join(labels.toDF("node", "a"), "node")
    return labelled.join(labels.toDF("component", "b"), "component").select("a", "b")


def find_linked_components(
    members: DataFrame,
    payloads: DataFrame,
    make: TestMaker,
    regroup: RegroupFn | None = None,
) -> DataFrame:
    """Return each linked ``node`` and its ``component``, identified by the smallest node in it.

    Args:
        members: The ``group``, ``id`` and payload ``size`` of every member, and the ``tile_count``
            of its group as ``tiles``. Groups may overlap.
        payloads: The ``payload`` of every ``id``, as an integer array.
        make: Builds the pairwise predicate from the payloads of one cell.
        regroup: Reassigns the members of groups with too many outliers to smaller groups.
    """
    is_oversized = col("tiles") > 1
    members, metrics = materialize_and_measure(members, crowded=count_if(is_oversized))
    edges = _find_links(_overlapping_tiles(members), payloads, make)
    components = materialize(connected_components(edges))
    if metrics["crowded"]:
        needs_regroup = (col("stray_tiles") > MEETING_STRAY_TILES) & lit(
            regroup is not None
        )
        marked, pending_counts = materialize_and_measure(
            _groups_with_outliers(members.filter(is_oversized), components),
            members=count("*"),
            mixed=count_if(needs_regroup),
        )
        if pending_counts["members"]:
            # Force a sort-merge join: the planner underestimates the fan-out and might broadcast.
            edges = _find_links(
                _stray_meetings(marked.filter(~needs_regroup)).hint("merge"),
                payloads,
                make,
            )
            if pending_counts["mixed"]:
                to_regroup = marked.filter(needs_regroup)
                edges = edges.union(
                    _links_after_regrouping(to_regroup, payloads, make, regroup)
                )
            components = materialize(
                _relabel_components(components, connected_components(edges))
            )
        release(marked)
    release(members)
    return components
