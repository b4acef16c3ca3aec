"""Cluster near-duplicate documents using MinHash LSH and odd sketches.

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. Sets that share an LSH band are candidates. Odd sketches group them into candidate clusters, such
   that a match across clusters is very unlikely.
3. Only members of candidate clusters are re-read and verified against their full shingle sets.

No step materializes candidate pairs: see ``linking``. A bucket or cluster that is oversized because
of shared boilerplate rather than duplicates is regrouped by its members' rarest shingles (prefix
filtering), which loses no matches.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from termlens.llm import odd_sketches
from termlens.llm.frames import make_text_udf, with_kernel_columns
from termlens.llm.linking import find_linked_components, tile_count
from termlens.llm.odd_sketches import SimilarityConfig
from termlens.llm.rare_shingles import explode_prefix_shingles
from termlens.operators.graphs import connected_components
from termlens.operators.groups import top_rows, with_group_totals
from termlens.operators.joins import allow_skew_split, prepare_stored_lookup_table
from termlens.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
    release,
)

DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def _build_lsh_buckets(entries: DataFrame) -> DataFrame:
    """Return the ``tiles`` of each ``group`` with multiple sets, deduplicated by membership."""
    membership_hash = bit_xor(xxhash64("number")).alias("membership")
    return materialize(
        entries.groupBy("group")
        .agg(
            count("*").alias("members"),
            membership_hash,
            tile_count("size").alias("tiles"),
        )
        .filter(col("members") > 1)
        .groupBy("members", "membership", "tiles")
        .agg(F.min("group").alias("group"))
        .select("group", "tiles")
    )


def _find_candidate_clusters(
    texts: DataFrame, representatives: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find the connected components of sets that share a band and pass the sketch test."""

    def bucket_by_rare_shingles(ids: DataFrame) -> DataFrame:
        sets = materialize(_with_shingle_sets(texts, ids, likeness))
        entries = explode_prefix_shingles(sets, likeness).withColumn("size", lit(0))
        release(sets)
        return entries.drop("number").join(
            prepare_stored_lookup_table(_build_lsh_buckets(entries)), "group"
        )

    set_id = xxhash64("digest").alias("number")
    size = lit(0).alias("size")
    band_entries = representatives.select(
        "id", set_id, explode("bands").alias("group"), size
    )
    buckets = _build_lsh_buckets(band_entries)
    members = band_entries.drop("number").join(
        prepare_stored_lookup_table(buckets), "group"
    )
    sketches = representatives.select("id", col("sketch").alias("payload"))
    make_predicate = partial(odd_sketches.sketch_test, likeness=likeness)
    clusters = find_linked_components(
        members, sketches, make_predicate, bucket_by_rare_shingles
    )
    release(buckets)
    return clusters


def _with_shingle_sets(
    texts: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Add each candidate's shingle set as ``payload``, with its ``size`` and a unique ``number``."""
    shingle_udf = make_text_udf(
        partial(odd_sketches.shingle_sets, likeness=likeness), "array<bigint>"
    )
    members = texts.join(prepare_stored_lookup_table(candidates), "id").distinct()
    sets = members.select(*candidates.columns, shingle_udf("text").alias("payload"))
    return sets.withColumns(
        {"size": F.size("payload"), "number": monotonically_increasing_id()}
    )


def _find_unlinkable_sets(sets: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the ``number`` of each set with too many unshared shingles to reach the threshold.

    Two sets can only share shingles that occur at least twice in their cluster, and no match is
    smaller than the cluster's ``smallest`` set. This exact upper bound on similarity avoids
    comparing the variants of a template pairwise.
    """
    max_overlap = col("size") - col("count")
    ratio = likeness.ratio
    min_union = col("size") + greatest("smallest", max_overlap) - max_overlap
    set_columns = ["number", "size", "smallest"]
    return (
        sets.select("group", *set_columns, explode("payload").alias("shingle"))
        .groupBy("group", "shingle")
        .agg(
            count("*").alias("holders"),
            *(F.min(name).alias(name) for name in set_columns),
        )
        .filter(col("holders") == 1)
        .groupBy(*set_columns)
        .count()
        .filter(max_overlap * ratio.denominator < min_union * ratio.numerator)
        .select("number")
    )


def _regroup_by_rare_shingles(
    sets: DataFrame, likeness: SimilarityConfig, ids: DataFrame
) -> DataFrame:
    """Split the given cluster members into smaller groups connected by their rarest shingles."""
    entries = explode_prefix_shingles(sets.join(ids, "id", "left_semi"), likeness)
    star_edges = with_group_totals(entries, ["group"], hub=F.min("id")).select(
        "hub", "id"
    )
    subgroups = connected_components(star_edges).toDF("id", "group")
    members = materialize(sets.select("id", "size").join(subgroups, "id"))
    release(entries)
    return with_group_totals(members, ["group"], tiles=tile_count("size"))


def _verify_clusters(sets: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Find the connected components within candidate clusters using exact Jaccard similarity."""
    is_oversized = col("tiles") > 1
    cluster_stats, metrics = materialize_and_measure(
        sets.groupBy("group").agg(
            tile_count("size").alias("tiles"), F.min("size").alias("smallest")
        ),
        crowded=count_if(is_oversized),
    )
    members = sets.join(prepare_stored_lookup_table(cluster_stats), "group")
    if metrics["crowded"]:
        unlinkable = _find_unlinkable_sets(members.filter(is_oversized), likeness)
        members = members.join(unlinkable, "number", "left_anti")
    make_predicate = partial(odd_sketches.exact_test, likeness=likeness)
    members = members.select("group", "id", "size", "tiles")
    regroup = partial(_regroup_by_rare_shingles, sets, likeness)
    return find_linked_components(
        members, sets.select("id", "payload"), make_predicate, regroup
    )


def _merge_components_by_key(assignments: DataFrame) -> DataFrame:
    """Merge components that contain different texts with the same document key."""
    component_ranges = assignments.groupBy("id").agg(
        F.min("component").alias("a"), F.max("component").alias("b")
    )
    split_keys, num_split_keys = materialize_and_count(
        component_ranges.filter(col("a") < col("b"))
    )
    if not num_split_keys:
        return assignments
    merges = connected_components(
        assignments.join(split_keys, "id").select("a", "component")
    )
    joined = assignments.join(merges.toDF("component", "merged"), "component", "left")
    return joined.withColumn("component", coalesce("merged", "component"))


def group_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest key in the connected component, and that document is kept.
    Every match is verified on the complete shingle sets of the full texts, and the threshold is
    inclusive. The false negative rate is below 1 in 100,000 for pairs exactly at the threshold,
    and far lower for more similar pairs.

    Null texts and texts without words never match. Rows with a null key never match either, and are
    kept with a null component. Rows with the same key count as one document that can match through
    any of its texts, and each still gets an output row. Empty input returns no rows. Other columns
    are ignored.
    """
    texts = docs.select(col(key).cast("bigint"), text).toDF("id", "text")
    compute_signatures = partial(odd_sketches.signatures, likeness=likeness)
    signatures = with_kernel_columns(
        texts, "text", compute_signatures, odd_sketches.SIGNATURE_SCHEMA
    ).drop("text")
    is_eligible = (col("n_shingles") > 0) & col("id").isNotNull()
    signatures = materialize(
        signatures.withColumn("digest", when(is_eligible, col("digest")))
    )
    representatives = signatures.filter(is_eligible).groupBy(
        "digest", "bands", "sketch"
    )
    representatives = materialize(
        representatives.agg(F.min("id").alias("id"), F.max("id").alias("last_id"))
    )

    clusters = _find_candidate_clusters(texts, representatives, likeness)
    sets = materialize(
        _with_shingle_sets(texts, clusters.toDF("id", "group"), likeness)
    )
    components = _verify_clusters(sets, likeness)
    duplicate_digests = representatives.filter(col("id") < col("last_id")).select(
        "digest", "id"
    )
    assignments = materialize(
        signatures.join(duplicate_digests.toDF("digest", "node"), "digest", "left")
        .withColumn("node", coalesce("node", "id"))
        .join(components, "node", "left")
        .select("id", "n_shingles", coalesce("component", "node").alias("component"))
    )
    release(signatures, representatives, clusters, sets, components)
    return _merge_components_by_key(assignments).select(
        col("id").alias(key),
        "n_shingles",
        col("component").alias("component_id"),
        col("component").eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as kept, unchanged.

    Rows that share a kept key are deduplicated to one whose text sorts first in code point order.
    """
    flagged_keys, metrics = materialize_and_measure(
        group_near_duplicates(docs, likeness, key=key, text=text)
        .filter(col(key).isNotNull())
        .groupBy(col(key).alias("id"), "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
        .drop("count"),
        repeated=count_if("kept"),
    )
    rows = docs.select(struct("*"), key, text).toDF("row", "id", "text")
    deduplicated = rows.join(
        prepare_stored_lookup_table(flagged_keys), "id", "left_anti"
    ).select("row")
    if metrics["repeated"]:
        duplicate_key_rows = rows.join(
            allow_skew_split(flagged_keys.filter("kept")), "id", "left_semi"
        )
        deduplicated = deduplicated.union(
            top_rows(duplicate_key_rows, ["id"], [asc_nulls_last("text")], 1).select(
                "row"
            )
        )
    return deduplicated.select("row.*")
