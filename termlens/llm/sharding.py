"""Balanced sharding that co-locates linked documents, using balanced label propagation.

Linked documents are first distributed evenly. In each iteration, every linked document targets the
shard that holds most of its neighbours. Moves are accepted in order of gain, up to quotas based on
what two shards can exchange and on the remaining capacity (after Ugander and Backstrom, 2013).
Unlinked documents are then assigned to balance the shards. Only one aggregate per shard is ever
collected to the driver.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from termlens.llm.frames import with_prefix_sum
from termlens.operators.groups import with_group_totals
from termlens.operators.joins import skew_join
from termlens.sources.scratch import materialize, materialize_and_measure, release


def link_by_column(df: DataFrame, column: str, *, key: str = "doc_id") -> DataFrame:
    """Link each row to the smallest key among the rows with the same non-null ``column`` value."""
    node_values = df.select(key, column).toDF("node", "value")
    return with_group_totals(node_values, ["value"], hub=F.min("node")).select(
        "hub", "node"
    )


def _shard_loads(assignments: DataFrame, num_shards: int) -> list[int]:
    load_by_shard = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    return [load_by_shard.get(shard, 0) for shard in range(num_shards)]


def _fill_least_loaded(df: DataFrame, loads: list[int], total_size: int) -> DataFrame:
    """Assign a ``shard`` to rows totalling ``total_size`` bytes, water-filling the lowest loads."""
    cumulative_loads = enumerate(accumulate(sorted(loads)), start=1)
    target_load = min(
        (total_size + load_sum) / count for count, load_sum in cumulative_loads
    )
    bounds = lit(list(accumulate(max(target_load - load, 0.0) for load in loads)))
    midpoint = col("before") + col("size") / 2
    shard = least(
        F.size(F.filter(bounds, lambda bound: bound <= midpoint)), lit(len(loads) - 1)
    )
    return with_prefix_sum(df, col("size")).withColumn("shard", shard).drop("before")


def _with_target_shard(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add each node's ``degree`` and ``target``, the shard that holds most of its neighbours.

    Ties prefer the node's current shard.
    """
    neighbour_counts = (
        edges.join(assignments.select("node", "shard").toDF("other", "target"), "other")
        .groupBy("node", "target")
        .agg(F.count("*").alias("pull"))
    )
    is_current = col("target") == col("shard")
    tiebreaker = xxhash64("draw", "target")
    best_shard = F.max(struct("pull", is_current, tiebreaker, "target"))["target"]
    by_node = neighbour_counts.join(assignments, "node").groupBy(*assignments.columns)
    return by_node.agg(F.sum("pull").alias("degree"), best_shard.alias("target"))


def _select_move_candidates(edges: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return the nodes whose gain stays positive if neighbours with smaller keys move first.

    This prevents neighbours from simply swapping shards. ``priority`` is lower for moves that
    co-locate more links. ``crowd`` is the maximum degree among the node's neighbours.
    """
    neighbours = proposals.select("node", struct("shard", "target", "degree")).toDF(
        "other", "plan"
    )
    neighbour_moves_first = col("other") < col("node")
    expected_shard = when(neighbour_moves_first, col("plan.target")).otherwise(
        col("plan.shard")
    )
    gain = count_if(expected_shard == col("target")) - count_if(
        expected_shard == col("shard")
    )
    return (
        edges.join(proposals.filter(col("target") != col("shard")), "node")
        .join(neighbours, "other")
        .groupBy(*proposals.columns)
        .agg(gain.alias("gain"), F.max("plan.degree").alias("crowd"))
        .filter(col("gain") > 0)
        .withColumn("priority", -floor(log2("gain") * 2))
    )


def _apply_move_quotas(candidates: DataFrame, free_capacity: list[float]) -> DataFrame:
    """Return the candidates that fit within the quota of their (source, target) shard pair.

    The quota is the volume offset by opposite moves, plus a share of the target's free capacity.
    """
    pair_cols = ["shard", "target"]
    flows = candidates.groupBy(*pair_cols).agg(F.sum("size").alias("wanted"))
    exchanged = least("wanted", zeroifnull("returned"))
    surplus = col("wanted") - exchanged
    share = zeroifnull(
        try_divide(surplus, F.sum(surplus).over(Window.partitionBy("target")))
    )
    quota = exchanged + share * get(lit(free_capacity), col("target"))
    paired_flows = flows.join(
        flows.toDF("target", "shard", "returned"), pair_cols, "left"
    )
    ranked = with_prefix_sum(candidates, col("size"), by=pair_cols, order=["priority"])
    with_quota = ranked.join(
        paired_flows.select(*pair_cols, quota.alias("quota")), pair_cols
    )
    return with_quota.filter(col("before") + col("size") <= col("quota"))


def _propagate_labels(
    edges: DataFrame,
    assignments: DataFrame,
    num_shards: int,
    capacity: float,
    sweeps: int,
) -> DataFrame:
    """Run label propagation until no node can move with a gain, or for ``sweeps`` iterations.

    Groups that could fill half a shard are deferred. Otherwise they would use up the capacity
    needed to co-locate the smaller groups.
    """
    is_large_group = col("crowd") * col("size") > capacity / 2
    small_groups_can_move = True
    for _ in range(sweeps):
        proposals = materialize(_with_target_shard(edges, assignments.drop("moved_to")))
        candidates, candidate_counts = materialize_and_measure(
            _select_move_candidates(edges, proposals),
            bulky=count_if(is_large_group),
            others=count_if(~is_large_group),
        )
        if not any(candidate_counts.values()):
            release(proposals, candidates)
            break
        defer_large = small_groups_can_move and all(candidate_counts.values())
        free_capacity = [
            max(capacity - load, 0.0) for load in _shard_loads(assignments, num_shards)
        ]
        accepted = _apply_move_quotas(
            candidates.filter(~is_large_group) if defer_large else candidates,
            free_capacity,
        )
        moves = accepted.select("node", col("target").alias("moved_to"))
        with_moves = proposals.drop("degree", "target").join(moves, "node", "left")
        release(assignments)
        assignments, metrics = materialize_and_measure(
            with_moves.withColumn("shard", coalesce("moved_to", "shard")),
            moves=F.count("moved_to"),
        )
        release(proposals, candidates)
        if not metrics["moves"]:
            if not defer_large:
                break
            small_groups_can_move = False
    return assignments.drop("moved_to")


def _evict_overflow(
    assignments: DataFrame, num_shards: int, capacity: float
) -> DataFrame:
    """Evict the nodes that overflow a shard, as exchanges of whole documents are not exact."""
    if max(_shard_loads(assignments, num_shards)) <= capacity:
        return assignments
    with_offsets = with_prefix_sum(assignments, col("size"), by=["shard"])
    return with_offsets.filter(col("before") < capacity).drop("before")


def _assign_remaining(df: DataFrame, num_shards: int, mean_size: float) -> DataFrame:
    """Assign the rows with a null ``shard``: large ones first, then small ones to balance loads."""
    is_unassigned = col("shard").isNull()
    is_large = col("size") > mean_size
    size_filters = {
        "large": is_unassigned & is_large,
        "small": is_unassigned & ~is_large,
    }
    aggs = {
        name: zeroifnull(F.sum(when(condition, col("size"))))
        for name, condition in size_filters.items()
    }
    df, total_sizes = materialize_and_measure(df, **aggs)
    assignments = df.filter(~is_unassigned)
    for name, condition in size_filters.items():
        new_assignments = _fill_least_loaded(
            df.filter(condition),
            _shard_loads(assignments, num_shards),
            total_sizes[name],
        )
        assignments = assignments.unionByName(materialize(new_assignments))
    return assignments


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    *,
    slack: float = 0.01,
    sweeps: int = 20,
    seed: int = 1,
    key: str = "doc_id",
    size: str = "size",
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous 0-based index per shard in seeded order.

    No shard exceeds ``1 + slack`` times the mean shard size by more than one document, so larger
    linked groups are split. Ties are broken by a seeded hash, so the result is deterministic.

    Null or negative sizes count as 0. Rows with a duplicate key move together if the key is linked,
    and each gets its own slot. Rows with a null key are unlinked. Links are deduplicated, and those
    with a null or unknown endpoint are ignored. Empty input returns no rows.

    Args:
        docs: Documents with a ``key`` and an integer ``size``. All columns are shuffled, so omit
            the text and let ``write_shards`` join it back.
        links: Two columns of keys that should share a shard.
        num_shards: Number of output shards.
        slack: Extra capacity available to linked documents, as a fraction of the mean shard size.
        sweeps: Maximum number of label propagation iterations used to reduce the edge cut.
    """
    if num_shards < 1 or slack < 0:
        raise ValueError("shards must be positive, and slack must not be negative")
    weight = greatest(col(size).cast("bigint"), lit(0))
    seeded_hash = xxhash64(lit(seed), "node", "size")
    df = docs.select(struct("*"), key, weight).toDF("row", "node", "size")
    total_size, mean_size = df.agg(
        zeroifnull(F.sum("size")), zeroifnull(avg("size"))
    ).first()

    valid_links = links.toDF("a", "b").filter(col("a") != col("b"))
    directions = (
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    )
    edges = materialize(valid_links.select(inline(array(*directions))).distinct())
    linked = skew_join(df, edges.select("node").distinct(), ["node"], "left_semi")
    nodes, metrics = materialize_and_measure(
        linked.groupBy("node")
        .agg(F.sum("size").alias("size"))
        .withColumn("draw", seeded_hash),
        amount=zeroifnull(F.sum("size")),
    )
    capacity = (1 + slack) * total_size / num_shards
    assignments = materialize(
        _fill_least_loaded(nodes, [0] * num_shards, metrics["amount"])
    )
    assignments = _propagate_labels(edges, assignments, num_shards, capacity, sweeps)
    assignments = _evict_overflow(assignments, num_shards, capacity).select(
        "node", "shard"
    )
    release(edges, nodes)

    df = _assign_remaining(
        df.withColumn("draw", seeded_hash).join(assignments, "node", "left"),
        num_shards,
        mean_size,
    )
    result = (
        col("row").withField("shard", col("shard")).withField("slot", col("before"))
    )
    return (
        with_prefix_sum(df, lit(1), by=["shard"])
        .select(result.alias("row"))
        .select("row.*")
    )


def write_shards(
    docs: DataFrame, assignments: DataFrame, path: str, *, key: str = "doc_id"
) -> None:
    """Write documents to a new Parquet dataset, partitioned by ``shard`` and sorted by ``slot``.

    Documents are joined to their assignments on ``key`` alone, so every key must be non-null and
    appear exactly once in each table. Otherwise nothing is written and a ``ValueError`` reports one
    of the invalid keys.
    """
    keys = docs.select(key, lit(True)).union(assignments.select(key, lit(False)))
    key_counts = (
        keys.toDF("id", "is_doc").groupBy("id").agg(count_if("is_doc"), F.count("*"))
    )
    violations = key_counts.toDF("id", "docs", "rows").filter(
        "id IS NULL OR docs != 1 OR rows != 2"
    )
    if violation := violations.first():
        num_assignments = violation.rows - violation.docs
        raise ValueError(
            f"the key {violation.id!r} has {violation.docs} documents and {num_assignments} places"
        )
    sharded_docs = docs.drop("shard", "slot").join(
        assignments.select(key, "shard", "slot"), key
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
