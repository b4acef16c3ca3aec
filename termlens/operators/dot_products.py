"""Dot products for selected pairs of sparse vectors, without a row per pair and term.

Each pair is assigned to a shard by its longer vector. Vectors are packed into compact chunks and
shuffled once to each shard that needs them, regardless of how many pairs use them there.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from termlens.operators.groups import with_group_totals
from termlens.operators.joins import prepare_lookup_table
from termlens.operators.numbering import encode_column
from termlens.sources.scratch import materialize, materialize_and_measure
from termlens.sources.sizes import round_up_to_core_multiple

# Target number of vector entries per shard, and maximum number per packed row.
SHARD_ENTRIES, PIECE_ENTRIES = 2**22, 4096
# The pairs of a hot vector are salted into slices, sized so that this many fill a shard.
SHARD_SLICES = 4


def pack_vectors(vectors: DataFrame) -> DataFrame:
    """Pack each ``artist``'s entries into ``terms`` and ``weights`` arrays without a shuffle."""
    dtypes = dict(vectors.dtypes)
    max_entries = PIECE_ENTRIES

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            artists, *entries = batch.sort_by("artist").columns
            artist_starts = (
                np.flatnonzero(np.diff(artists.dictionary_encode().indices)) + 1
            )
            starts = np.union1d(artist_starts, np.arange(0, len(batch), max_entries))
            offsets = np.append(starts, len(batch)).astype(np.int32)
            arrays = (pa.ListArray.from_arrays(offsets, column) for column in entries)
            yield pa.record_batch(
                [artists.take(starts), *arrays], ["artist", "terms", "weights"]
            )

    schema = f"artist {dtypes['artist']}, terms array<{dtypes['term']}>, weights array<double>"
    return vectors.select("artist", "term", "weight").mapInArrow(pack_batches, schema)


def _compute_shard_products(pairs: pa.Table, pieces: pa.Table) -> pa.Table:
    """Compute a shard's dot products, densifying each ``other`` vector once for all its pairs."""
    pairs, pieces = pairs.select(["artist", "other"]).sort_by("other"), pieces.sort_by(
        "artist"
    )
    artists = pieces["artist"].combine_chunks().dictionary_encode()
    terms = pieces["terms"].combine_chunks()
    term_ids = terms.flatten().dictionary_encode().indices.to_numpy()
    weights = pieces["weights"].combine_chunks().flatten().to_numpy()
    first_rows = np.searchsorted(
        artists.indices, np.arange(len(artists.dictionary) + 1)
    )
    offsets = terms.offsets.to_numpy()[first_rows]
    spans = [slice(start, end) for start, end in zip(offsets, offsets[1:])]
    dense = np.zeros(term_ids.max() + 1)
    has_term = np.zeros(term_ids.max() + 1, dtype=bool)
    loaded_span = slice(0)
    shared_counts = []
    products = []
    for artist, other in zip(
        *(pc.index_in(side, artists.dictionary).to_pylist() for side in pairs)
    ):
        if spans[other] is not loaded_span:
            dense[term_ids[loaded_span]], has_term[term_ids[loaded_span]] = 0, False
            loaded_span = spans[other]
            dense[term_ids[loaded_span]], has_term[term_ids[loaded_span]] = (
                weights[loaded_span],
                True,
            )
        artist_span = spans[artist]
        shared_counts.append(np.count_nonzero(has_term[term_ids[artist_span]]))
        products.append((dense[term_ids[artist_span]] * weights[artist_span]).sum())
    return pairs.append_column("shared_words", [shared_counts]).append_column(
        "product", [products]
    )


def _shard_pairs(pairs: DataFrame, vectors: DataFrame) -> tuple[DataFrame, int]:
    """Assign each pair a ``shard`` and return the pairs with the shard count.

    In each pair, ``artist`` has the shorter vector and ``other`` the longer one.
    """
    sizes, vector_metrics = materialize_and_measure(
        vectors.groupBy("artist").count(), entries=zeroifnull(F.sum("count"))
    )
    pair_sizes = pairs.toDF("a", "b")
    for side in "ab":
        pair_sizes = pair_sizes.join(sizes.toDF(side, f"size_{side}"), side)
    a, b = (struct(col(f"size_{x}").alias("size"), col(x).alias("name")) for x in "ab")
    shorter, longer = least(a, b), greatest(a, b)
    oriented = pair_sizes.select(shorter["name"], longer["name"], shorter["size"])
    oriented, pair_metrics = materialize_and_measure(
        oriented.toDF("artist", "other", "size"), entries=zeroifnull(F.sum("size"))
    )
    num_shards = round_up_to_core_multiple(
        pairs, (vector_metrics["entries"] + pair_metrics["entries"]) / SHARD_ENTRIES
    )
    num_slices = ceil(col("load") * SHARD_SLICES / SHARD_ENTRIES)
    shard = pmod(
        F.hash("other") + pmod(xxhash64("artist"), num_slices), lit(num_shards)
    )
    pairs_with_load = with_group_totals(oriented, ["other"], load=F.sum("size"))
    return (
        materialize(
            pairs_with_load.select(shard.cast("int").alias("shard"), "artist", "other")
        ),
        num_shards,
    )


def compute_dot_products(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return ``artist``, ``other``, ``shared_words`` and ``product`` for pairs that share a term.

    ``pairs`` has two artist columns. ``vectors`` is materialized and has one ``weight`` per
    ``artist`` and ``term``.
    """
    if dict(vectors.dtypes)["term"] == "string":
        vectors = encode_column(vectors, "term")[0]
    sharded_pairs, num_shards = _shard_pairs(pairs, vectors)
    required_vectors = sharded_pairs.select(
        "shard", explode(array("artist", "other"))
    ).toDF("home", "artist")
    shards_by_artist = prepare_lookup_table(
        required_vectors.groupBy("artist").agg(collect_set("home").alias("homes"))
    )
    replicated = (
        pack_vectors(vectors)
        .join(shards_by_artist, "artist")
        .withColumn("home", explode("homes"))
    )
    artist_type = dict(vectors.dtypes)["artist"]
    return (
        sharded_pairs.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .cogroup(
            replicated.drop("homes").repartitionById(num_shards, "home").groupBy("home")
        )
        .applyInArrow(
            _compute_shard_products,
            f"artist {artist_type}, other {artist_type}, shared_words long, product double",
        )
        .filter(col("shared_words") > 0)
    )
