"""Find artists with similar distinctive words by cosine similarity of their score vectors.

Common words would generate nearly all artist pairs while carrying little weight in any vector.
Each vector is therefore split, using a global rare-to-common word order, into a prefix and a tail
with a small norm, and only prefixes are joined (prefix filtering: Bayardo et al., 2007).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    log2,
    map_from_entries,
    map_values,
    map_zip_with,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from termlens.operators.dot_products import compute_dot_products
from termlens.operators.groups import number_rows, pair_above_threshold, top_rows
from termlens.operators.joins import (
    skew_join,
    prepare_lookup_table,
    prepare_stored_lookup_table,
)
from termlens.operators.numbering import decode_columns, encode_column
from termlens.sources.scratch import materialize, materialize_and_measure
from termlens.sources.sizes import round_up_to_core_multiple

# Decimal precision used when comparing cosine similarities with a threshold.
COSINE_DECIMALS = 9
# Words are grouped into tiers by artist count, with this many tiers per doubling.
TIERS_PER_DOUBLING = 4
# Fraction of the threshold that the exact search allows for unmatched words. Matched words must
# contribute the remainder, which prunes nearly all pairs that merely share a word.
TAIL_FRACTION = 0.85
# The approximate search ignores a tail with this norm, 9% of a vector's squared norm.
APPROXIMATE_TAIL = 0.3
# It also splits each word's artists into buckets of at most this size to keep the cost linear.
BUCKET_ARTISTS = 256
# Number of top-weighted words used to assign artists to buckets.
LEADING_WORDS = 8
# The exact cosine is computed for pairs whose prefix score reaches this fraction of the artist's
# k-th best score, limited to this many candidates per requested neighbour.
SHORTLIST_RATIO, SHORTLIST_PER_PLACE = 0.7, 8
# Target number of within-bucket artist pairs aggregated per task.
MATCHES_PER_SHARD = 2**22


def build_unit_vectors(rows: DataFrame, value: str) -> DataFrame:
    """L2-normalize each artist's positive values into a ``weight`` per ``artist`` and ``term``."""
    positive = rows.filter(col(value) > 0)
    entries = materialize(positive.select("artist", "term", col(value).cast("double")))
    norms = entries.groupBy("artist").agg(sqrt(F.sum(F.pow(value, 2))).alias("length"))
    with_norms = entries.join(prepare_lookup_table(norms), "artist")
    weight = col(value) / col("length")
    return materialize(with_norms.select("artist", "term", weight.alias("weight")))


def _assign_tiers(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the vector entries with their frequency ``tier``, and statistics per artist and tier.

    ``mass`` is the squared norm of the tier, and ``rest`` is the norm of the vector suffix that
    starts at that tier.
    """
    tier = floor(log2(count("*")) * TIERS_PER_DOUBLING)
    tiered = vectors.join(
        prepare_lookup_table(vectors.groupBy("term").agg(tier.alias("tier"))), "term"
    )
    suffix_window = Window.partitionBy("artist").orderBy(desc("tier"))
    tiers = (
        tiered.groupBy("artist", "tier")
        .agg(F.sum(F.pow("weight", 2)).alias("mass"))
        .withColumn("rest", sqrt(F.sum("mass").over(suffix_window)))
    )
    return tiered, materialize(tiers)


def _heads(tiered: DataFrame, tiers: DataFrame, max_tail_norm: float) -> DataFrame:
    """Return the prefix entries of each vector with their suffix norm, ``rest``."""
    suffix_norms = prepare_stored_lookup_table(
        tiers.filter(col("rest") >= max_tail_norm).drop("mass")
    )
    prefix_ends = (
        tiers.filter(col("rest") >= max_tail_norm)
        .groupBy("artist")
        .agg(F.max("tier").alias("end"))
    )
    prefixes = tiered.join(prepare_lookup_table(prefix_ends), "artist").filter(
        col("tier") <= col("end")
    )
    prefixes = prefixes.join(suffix_norms, ["artist", "tier"])
    return materialize(prefixes.select("term", "artist", "weight", "rest"))


def _matches(meetings: DataFrame) -> DataFrame:
    """Compute each artist pair's partial dot product over its matched words."""
    pair = col("a.artist").alias("artist_a"), col("b.artist").alias("artist_b")
    partial_dot_product = F.sum(col("a.weight") * col("b.weight"))
    return meetings.groupBy(*pair).agg(partial_dot_product.alias("matched"))


def _cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute exact cosines of distinct pairs, probing the longer vector with the shorter one."""
    return compute_dot_products(pairs.select("artist_a", "artist_b"), vectors).select(
        least("artist", "other").alias("artist_a"),
        greatest("artist", "other").alias("artist_b"),
        "shared_words",
        col("product").alias("cosine"),
    )


def find_shared_word_matches(
    vectors: DataFrame,
    cutoff: float,
    precomputed_tiers: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Pair artists on each shared word where their suffixes could still contribute ``cutoff``.

    The contribution is bounded by the product of the suffix norms (Anastasiu and Karypis, 2014).
    """
    prefixes = _heads(*(precomputed_tiers or _assign_tiers(vectors)), cutoff)
    return pair_above_threshold(prefixes, "term", "artist", "rest", cutoff)


def _with_upper_bounds(
    matches: DataFrame, tiers: DataFrame, cutoff: float
) -> DataFrame:
    """Add a cosine upper bound, ``ceiling``, to pairs matched on all tiers that reach ``cutoff``.

    Each remaining tier contributes at most the product of the two vectors' norms within that tier.
    """
    tier_map = map_from_entries(collect_list(struct("tier", struct("mass", "rest"))))
    tier_maps = materialize(tiers.groupBy("artist").agg(tier_map.alias("outline")))
    for side in "ab":
        matches = matches.join(tier_maps.toDF(f"artist_{side}", side), f"artist_{side}")

    def tier_upper_bound(_: Column, a: Column, b: Column) -> Column:
        return when(
            a["rest"] * b["rest"] < cutoff, sqrt(a["mass"] * b["mass"])
        ).otherwise(0.0)

    unmatched_bounds = map_values(map_zip_with("a", "b", tier_upper_bound))
    upper_bound = aggregate(unmatched_bounds, col("matched"), lambda acc, x: acc + x)
    return matches.withColumn("ceiling", upper_bound)


def find_similar_pairs(vectors: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Return the exact set of unit vector pairs whose cosine reaches a positive threshold.

    A pair's unmatched words contribute less than the cutoff in total, and the per-tier bound is
    usually much tighter. Computing an exact cosine takes one row per word, so pairs that fail
    either bound are pruned first.
    """
    cutoff = TAIL_FRACTION * threshold
    tolerance = 10.0**-COSINE_DECIMALS
    tiered, tiers = _assign_tiers(vectors)
    matches = _matches(find_shared_word_matches(vectors, cutoff, (tiered, tiers)))
    candidates = materialize(
        matches.filter(col("matched") + cutoff >= threshold - tolerance)
    )
    with_bounds = _with_upper_bounds(candidates, tiers, cutoff + tolerance)
    shortlist = with_bounds.filter(col("ceiling") >= threshold - tolerance)
    return _cosines(shortlist, vectors).filter(
        F.round("cosine", COSINE_DECIMALS) >= threshold
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as ``artist`` and ``neighbour``."""
    directions = (("artist_a", "artist_b"), ("artist_b", "artist_a"))
    edges = (
        struct(col(a).alias("artist"), col(b).alias("neighbour")) for a, b in directions
    )
    return pairs.select("*", inline(array(*edges)))


def _fallback_pairs(
    vectors: DataFrame, matched_artists: DataFrame, k: int
) -> DataFrame:
    """Pair artists not in ``matched_artists`` with the top-weighted artists of each word they use.

    This guarantees ``k`` neighbours for every artist that has at least that many.
    """
    unmatched = materialize(
        vectors.join(matched_artists, "artist", "left_anti").select("artist", "term")
    )
    shared_entries = skew_join(
        vectors, unmatched.select("term").distinct(), ["term"], "left_semi"
    )
    top_artists = top_rows(shared_entries, ["term"], [desc("weight"), "artist"], k + 1)
    candidates = unmatched.join(
        materialize(top_artists.select("term", col("artist").alias("other"))), "term"
    )
    return candidates.filter(col("artist") != col("other")).select("artist", "other")


def _bucket_artists(prefixes: DataFrame, vectors: DataFrame) -> DataFrame:
    """Split each word's artists into buckets of likely neighbours.

    Artists are sorted by the word's rank among their top-weighted words, then by those words.
    """
    top_entries = top_rows(vectors, ["artist"], [desc("weight"), "term"], LEADING_WORDS)
    top_terms = sort_array(collect_list(struct("rnk", "term")))["term"].alias("leading")
    enriched = prefixes.join(top_entries.groupBy("artist").agg(top_terms), "artist")
    term_rank = array_position(array_append("leading", col("term")), col("term"))
    enriched = enriched.withColumn("standing", term_rank)
    ranked = number_rows(enriched, ["term"], ["standing", "leading", "artist"])
    bucket = xxhash64("term", floor((col("place") - 1) / BUCKET_ARTISTS))
    return ranked.select(bucket.alias("bucket"), "artist", "weight")


def _top_bucket_matches(bucketed: DataFrame, most: int) -> DataFrame:
    """Return each artist's top ``most`` neighbours by ``matched``, summed over shared buckets.

    Pairs far outnumber bucket members, so they are never shuffled. Each bucket is replicated once
    to every shard that owns one of its artists, where their pairs are aggregated and ranked.
    """
    members = collect_list(struct("artist", "weight")).alias("members")
    buckets, metrics = materialize_and_measure(
        bucketed.groupBy("bucket")
        .agg(members)
        .filter(size("members") > 1)
        .select("members"),
        meetings=zeroifnull(F.sum(F.pow(size("members"), 2))),
    )
    num_shards = round_up_to_core_multiple(
        buckets, metrics["meetings"] / MATCHES_PER_SHARD
    )
    artists = col("members.artist")
    weights = col("members.weight")
    shard_ids = array_distinct(transform(artists, lambda artist: artist % num_shards))
    replicated = buckets.select(explode(shard_ids), artists, weights).toDF(
        "shard", "artists", "weights"
    )
    entries = inline(arrays_zip("artists", "weights"))
    matches = (
        replicated.repartitionById(num_shards, "shard")
        .select("*", entries.alias("artist", "weight"))
        .filter(col("artist") % num_shards == col("shard"))
        .select("shard", "artist", "weight", entries.alias("neighbour", "other_weight"))
        .filter(col("artist") != col("neighbour"))
        .groupBy("shard", "artist", "neighbour")
        .agg(F.sum(col("weight") * col("other_weight")).alias("matched"))
    )
    order = [desc("matched"), "neighbour"]
    return top_rows(matches, ["artist", "shard"], order, most).drop("shard")


def _score_candidate_pairs(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    ordered = pairs.select(least(*pairs.columns), greatest(*pairs.columns))
    distinct = ordered.toDF("artist_a", "artist_b").distinct()
    return _symmetrize_pairs(_cosines(distinct, vectors)).select(
        "artist", "neighbour", "cosine"
    )


def find_two_hop_neighbours(neighbours: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return each artist's two-hop neighbours with their cosines (Dong et al., 2011)."""
    edges = neighbours.select("artist", "neighbour")
    undirected_edges = edges.union(edges.select("neighbour", "artist")).toDF(
        "artist", "via"
    )
    paths = undirected_edges.join(edges.toDF("via", "other"), "via").filter(
        col("artist") != col("other")
    )
    return _score_candidate_pairs(paths.select("artist", "other"), vectors)


def find_candidate_neighbours(vectors: DataFrame, k: int) -> DataFrame:
    """Find and score at least ``k`` candidates that share rare words with each artist, if available.

    The cost is linear, but recall is high only when a few words dominate each vector.
    ``find_nearest_artists`` starts from these candidates, checks that, and finds any missed ones.
    """
    encoded, artists = encode_column(encode_column(vectors, "term")[0], "artist")
    bucketed = _bucket_artists(
        _heads(*_assign_tiers(encoded), APPROXIMATE_TAIL), encoded
    )
    top_matches = materialize(_top_bucket_matches(bucketed, SHORTLIST_PER_PLACE * k))
    min_score = (SHORTLIST_RATIO * col("matched")).alias("bar")
    min_scores = materialize(
        top_matches.filter(col("rnk") == k).select("artist", min_score)
    )
    shortlist = top_matches.join(min_scores, "artist").filter(
        col("matched") >= col("bar")
    )
    pairs = shortlist.select("artist", "neighbour").union(
        _fallback_pairs(encoded, min_scores, k)
    )
    return decode_columns(
        _score_candidate_pairs(pairs, encoded), artists, "artist", "neighbour"
    )
