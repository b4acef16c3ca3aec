"""Compute text code lengths with online logistic context mixing (Mahoney, 2005).

Each text is predicted bit by bit. Count-based predictors look up the preceding bytes in counts from
the whole training corpus. A match model predicts repeats of earlier text or of a corpus passage.
A mixer combines their log odds, selecting a weight set by the number of reliable contexts and the
match confidence, and an adaptive probability map refines its output.

The trained model is stored in tables that grow with the corpus. The most frequent contexts are
broadcast. Texts are hashed into batches, and each batch fetches its other contexts once via a join.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    log,
    octet_length,
    pmod,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from termlens.llm import arrays, byte_contexts, match_models, mixer
from termlens.llm.byte_contexts import HISTORY_BYTES, ORDER_SHIFT, SlotTable
from termlens.llm.mixer import DEFAULT_MIXER_CONFIG, MixerConfig
from termlens.operators.joins import skew_join, prepare_stored_lookup_table
from termlens.sources.scratch import materialize, release

# One (order in bytes, log2 of broadcast slots) pair per count-based predictor, by ascending order.
# Each slot takes 73 bytes. The slot limit controls the join size and does not affect scores.
Contexts = tuple[tuple[int, int], ...]
CONTEXTS: Contexts = ((1, 13), (3, 17), (5, 19))
# Ratio between adjacent frequency buckets used to rank contexts for the broadcast.
LENGTH_BUCKET_RATIO = 1.1
# Target bytes of text per batch, and target batches per task.
BATCH_BYTES, TASK_BATCHES = 8 * 1024**2, 2
# Texts larger than this are batched separately.
LONG_TEXT_BYTES = 2**14
# Read batches in chunks of this size so the n-grams fit in the CPU cache.
READ_BYTES = 2**17

# Initial weights for the longest reliable context and for any longer contexts.
LONGEST_WEIGHT, UNTRUSTED_WEIGHT = 0.6, 0.1
# Scale factors for those weights, and the match model's weights, indexed by best match confidence.
COUNTED_SHARES = (1.0, 1.0, 0.7, 0.4)
REPEAT_WEIGHTS = (0.1, 0.6, 1.0, 1.0)


@dataclass(frozen=True)
class Predictors:
    """Trained bit predictors.

    ``counts`` has one row per short ``context`` in the corpus, with ``followers`` encoded as
    ``next_byte + 256 * count``. ``common`` is the broadcast ``SlotTable`` of the most frequent
    contexts. ``passages`` maps each long ``context`` to the most repeated ``passage`` after it.
    """

    orders: tuple[int, ...]
    counts: DataFrame
    common: Broadcast
    passages: DataFrame


def _counts_to_slots(counts: pa.Table) -> SlotTable:
    contexts = counts["context"].to_numpy()
    followers = counts["followers"].combine_chunks()
    return byte_contexts.build_slot_table(contexts, followers)


def _build_common_slots(counts: DataFrame, contexts: Contexts) -> SlotTable:
    """Build a slot table from the top frequency buckets that fit each order's slot limit."""
    order = shiftright("context", ORDER_SHIFT)
    bucket = floor(log(LENGTH_BUCKET_RATIO, "uses"))
    high_nibbles = array_distinct(transform("followers", lambda x: x.bitwiseAND(0xF0)))
    bucket_sizes = (
        counts.groupBy(order, bucket).agg(F.sum(1 + F.size(high_nibbles))).collect()
    )
    free_slots = {length: 2**bits for length, bits in contexts}
    min_buckets = {}
    for length, bucket_id, size in sorted(bucket_sizes, reverse=True):
        free_slots[length] -= size
        if free_slots[length] >= 0:
            min_buckets[length] = bucket_id
    is_common = lit(False)
    for length, bucket_id in min_buckets.items():
        is_common |= (order == length) & (bucket >= bucket_id)
    return _counts_to_slots(
        counts.filter(is_common).select("context", "followers").toArrow()
    )


def _find_repeated_passages(texts: DataFrame) -> DataFrame:
    """Count passages by digest, then extract each repeated passage from one source text.

    The digest list for each source text (``holder``) is bounded by that text's passage count.
    """
    texts = texts.withColumn("holder", xxhash64("text"))
    repeated_digests = materialize(
        texts.mapInArrow(match_models.list_digests, "digest bigint, holder bigint")
        .groupBy("digest")
        .agg(count("*").alias("uses"), F.min("holder").alias("holder"))
        .filter(col("uses") > 1)
        .groupBy("holder")
        .agg(collect_list(struct("digest", "uses")).alias("held"))
        .select("holder", col("held.digest").alias("digests"), "held.uses")
    )
    source_keys = prepare_stored_lookup_table(repeated_digests.select("holder"))
    passages = materialize(
        skew_join(texts, source_keys, ["holder"], "left_semi")
        .join(prepare_stored_lookup_table(repeated_digests), "holder")
        .mapInArrow(
            match_models.spell_passages, "context bigint, passage binary, uses bigint"
        )
        .groupBy("context")
        .agg(F.max(struct("uses", "passage"))["passage"].alias("passage"))
    )
    release(repeated_digests)
    return passages


def fit_predictors(
    docs: DataFrame, contexts: Contexts = CONTEXTS, *, text: str = "text"
) -> Predictors:
    """Fit predictors by counting passages and the next bytes for each order in ``contexts``."""
    orders = tuple(order for order, _ in contexts)
    texts = docs.select(text).toDF("text")
    if not all(0 <= order <= HISTORY_BYTES for order in orders):
        raise ValueError(f"a context has at most {HISTORY_BYTES} bytes")
    count_followers = partial(byte_contexts.count_followers, orders=orders)
    counts = materialize(
        texts.mapInArrow(count_followers, "context bigint, followers array<bigint>")
        # Counts are pre-aggregated per task, so a single shuffle serves both aggregations.
        .repartition("context")
        .select("context", explode("followers").alias("follower"))
        .groupBy("context", (col("follower") % 256).alias("byte"))
        .agg(F.sum(shiftright("follower", 8)).alias("uses"))
        .groupBy("context")
        .agg(
            collect_list(256 * col("uses") + col("byte")).alias("followers"),
            F.sum("uses").alias("uses"),
        )
    )
    common = docs.sparkSession.sparkContext.broadcast(
        _build_common_slots(counts, contexts)
    )
    return Predictors(orders, counts, common, _find_repeated_passages(texts))


def build_initial_weights(num_orders: int) -> np.ndarray:
    """Build the initial mixer weights, indexed by predictor and gate.

    Weights favor the longest reliable context, the next shorter one and the match model. Gates are
    ordered by the number of reliable contexts, then by best match confidence.
    """
    weights = np.zeros((num_orders, num_orders + 1))
    for num_reliable in range(num_orders + 1):
        longest = max(num_reliable - 1, 0)
        weights[longest + 1 :, num_reliable] = UNTRUSTED_WEIGHT
        weights[longest, num_reliable] = LONGEST_WEIGHT
        weights[max(longest - 1, 0), num_reliable] += 1 - LONGEST_WEIGHT
    return np.vstack(
        [np.kron(weights, COUNTED_SHARES), np.tile(REPEAT_WEIGHTS, num_orders + 1)]
    )


def _contexts_to_fetch(
    batch: pa.Table, orders: tuple[int, ...], common: SlotTable
) -> pa.Table:
    """Return the distinct contexts a batch needs that are not in the broadcast table."""
    texts = batch["text"].combine_chunks()
    short_contexts = []
    long_contexts = []
    for chunk in arrays.slices(texts):
        grams, lengths = byte_contexts.read(texts[chunk])
        long_contexts.append(match_models.passages(grams, lengths)[0])
        short_contexts.append(
            arrays.approx_deduplicate(
                byte_contexts.truncate_to_order(grams << 8 >> 8, max(orders))
            )
        )
    missing = byte_contexts.find_missing_contexts(
        arrays.distinct(np.concatenate(short_contexts)), orders, common
    )
    contexts = arrays.distinct(np.concatenate([missing, *long_contexts]))
    return pa.table(
        {"batch": pa.repeat(batch["batch"][0], len(contexts)), "context": contexts}
    )


class _BytePredictions:
    """Per-byte outputs of all predictors for a batch of texts, along with the text ``lengths``."""

    def __init__(
        self,
        texts: pa.Array,
        fetched: pa.Table,
        orders: tuple[int, ...],
        common: SlotTable,
    ) -> None:
        counts, passages = (
            fetched.filter(fetched[c].is_valid()) for c in ("followers", "passage")
        )
        contexts = passages["context"].to_numpy()
        encoder = arrays.IdEncoder()
        index = match_models.PassageIndex(
            contexts, passages["passage"].combine_chunks()
        )
        # Reading adds at most one terminator per text. The last position is a "no byte" sentinel.
        capacity = texts.nbytes + len(texts) + 1
        offset = 0
        self._rows = np.full(capacity, -1, np.int32)
        self._cells = np.zeros(capacity, np.int16)
        self.lengths = np.empty(len(texts), np.int64)
        for chunk in arrays.slices(texts, READ_BYTES):
            grams, self.lengths[chunk] = byte_contexts.read(texts[chunk])
            span = slice(offset, offset + len(grams))
            offset = offset + len(grams)
            self._cells[span] = match_models.best_match_cells(
                grams, self.lengths[chunk], index
            )
            self._rows[span] = encoder(
                byte_contexts.truncate_to_order(grams, max(orders))
            )
        self._counted = byte_contexts.predict_grams(
            encoder.values, orders, common, _counts_to_slots(counts)
        )

    def __call__(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, cells = (
            column.take(positions, mode="wrap") for column in (self._rows, self._cells)
        )
        entries = self._counted.take(rows, axis=0, mode="wrap").T.copy()
        confidence = np.maximum(match_models.confidences(cells), 1) - 1
        gates = entries[-1] * len(REPEAT_WEIGHTS) + confidence
        match_models.ENTRIES.take(cells, axis=1, out=entries[-2:], mode="wrap")
        return entries, gates


def _assign_batches(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, int]:
    """Hash documents into batches and return them with a suitable partition count.

    The output columns are ``text``, ``row`` (a struct of the other columns) and ``batch``.
    A batch takes as many steps as its longest text, so long texts are batched separately.
    """
    size = zeroifnull(octet_length(text)) + arrays.ROW_BYTES
    is_long = size > LONG_TEXT_BYTES
    cores = docs.sparkSession.sparkContext.defaultParallelism
    totals = (
        zeroifnull(F.sum(when(condition, size))) for condition in (is_long, ~is_long)
    )
    totals = docs.agg(*totals).first()
    batch_bytes = min(BATCH_BYTES, max(sum(totals) / cores, arrays.SLICE_BYTES))
    long_batches, short_batches = (
        max(math.ceil(total / batch_bytes), 1) for total in totals
    )
    row_hash = xxhash64(key, text)
    batch_id = (
        when(is_long, pmod(row_hash, long_batches))
        .otherwise(long_batches + pmod(row_hash, short_batches))
        .cast("int")
    )
    rows = docs.select(text, struct("*").withField(text, lit(0)), batch_id)
    num_partitions = max(
        min(cores, long_batches + short_batches),
        math.ceil((long_batches + short_batches) / TASK_BATCHES),
    )
    return rows.toDF("text", "row", "batch"), num_partitions


def with_code_lengths(
    docs: DataFrame,
    predictors: Predictors,
    learning: MixerConfig = DEFAULT_MIXER_CONFIG,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_bytes`` (text length as read by the model) and ``bits`` (code length).

    ``docs`` is read twice and shuffled once. ``key`` is only used to distribute identical texts
    across batches; each result depends only on the text and the model.
    """
    orders = predictors.orders
    common = predictors.common

    def score_batch(batch: pa.Table, fetched: pa.Table) -> pa.Table:
        predictions = _BytePredictions(
            batch["text"].combine_chunks(), fetched, orders, common.value
        )
        bits = mixer.compute_code_lengths(
            predictions,
            predictions.lengths,
            build_initial_weights(len(orders)),
            learning,
        )
        pa.default_memory_pool().release_unused()
        return batch.append_column("n_bytes", [predictions.lengths]).append_column(
            "bits", [bits]
        )

    rows, num_partitions = _assign_batches(docs, key, text)
    batches = rows.repartitionById(num_partitions, "batch").groupBy("batch")
    lookup_keys = batches.applyInArrow(
        lambda batch: _contexts_to_fetch(batch, orders, common.value),
        "batch int, context bigint",
    )
    counts = predictors.counts.drop("uses")
    lookup = counts.unionByName(predictors.passages, allowMissingColumns=True)
    # Avoid a broadcast join: the followers arrays are far larger in memory than on disk.
    fetched = lookup_keys.join(lookup.hint("merge"), "context").repartitionById(
        num_partitions, "batch"
    )
    schema = rows.withColumns(
        {"n_bytes": lit(0).cast("bigint"), "bits": lit(0.0)}
    ).schema
    scored = batches.cogroup(fetched.groupBy("batch")).applyInArrow(score_batch, schema)
    row = col("row").withField(text, col("text"))
    row = row.withField("n_bytes", col("n_bytes")).withField("bits", col("bits"))
    return scored.select(row.alias("row")).select("row.*")
