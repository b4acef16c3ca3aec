"""Topic modelling of the lyrics by probabilistic latent semantic analysis (Hofmann, 1999).

The model is a table with one row per word, so no process holds the full vocabulary. The texts are
partitioned into shards once and cached. Each iteration sends a shard one model row per distinct
word, fits each text's theme mixture, and sums each word's expected count in each theme.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    desc,
    get,
    inline,
    lit,
    md5,
    pmod,
    posexplode,
    sort_array,
    split,
    struct,
    try_divide,
    unhex,
    xxhash64,
    zip_with,
)

from termlens.operators.counts import SHUFFLE_WIDTH_FACTOR, count_terms
from termlens.operators.groups import top_rows
from termlens.operators.ranking import remove_stop_terms
from termlens.sources.scratch import materialize, materialize_and_measure, release
from termlens.sources.sizes import get_shuffle_partitions, round_up_to_core_multiple
from termlens.sources.store import Store, Table

NUM_THEMES = 20
WORDS_PER_THEME = 10
# Training stops once an iteration adds at most this fraction of the total log-likelihood gain.
CONVERGENCE_THRESHOLD = 0.02
# Number of updates to a text's mixture in each training iteration.
MIXTURE_ITERATIONS = 16
# Texts are fitted in blocks of about this many (text, term) entries.
BLOCK_ROWS = 50_000
# Approximate maximum number of entries in a task's shard, at about 13 bytes each.
SHARD_ROWS = 16_000_000
# Pseudocount added for every word in every theme, to avoid zero probabilities.
SMOOTHING = 1e-6

THEME_WORDS = Table("theme_words", "topic int, rnk bigint, word string, weight double")
THEME_MIXES = Table(
    "theme_mixes", "artist string, topic int, share double", sort_by=("artist",)
)


def _sum_theme_mass(k: int) -> Column:
    return F.array(*(F.sum(get("mass", theme)) for theme in range(k))).alias("mass")


def _bags(lyrics: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Return each distinct ``text`` with its space-separated non-stop ``terms`` and ``counts``."""
    texts = lyrics.select("text", "lyrics")
    texts = texts.repartition(
        SHUFFLE_WIDTH_FACTOR * get_shuffle_partitions(texts), "text"
    ).distinct()
    counts = remove_stop_terms(count_terms(texts, [1], ["text"]), stop_terms)
    entry = struct("term", col("cnt").cast("int").alias("cnt"))
    bags = counts.groupBy("text").agg(collect_list(entry).alias("bag"))
    terms = array_join("bag.term", " ").alias("terms")
    return bags.select("text", terms, col("bag.cnt").alias("counts"))


def _blocks(bags: pa.Table) -> Iterator[pa.Table]:
    ends = np.cumsum(pc.list_value_length(bags["counts"]).to_numpy())
    _, starts, lengths = np.unique(
        ends // BLOCK_ROWS, return_index=True, return_counts=True
    )
    return map(bags.slice, starts, lengths)


def _sum_by_group(group: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(group, theme_values) for theme_values in values])


class _BagOfWordsShards:
    """Materialized bags of words with ``size`` total entries, sharded and cached until ``release``."""

    def __init__(self, bags: DataFrame, size: int) -> None:
        self._count = min(
            round_up_to_core_multiple(bags, size / SHARD_ROWS),
            math.ceil(size / BLOCK_ROWS),
        )
        bags = bags.withColumn("shard", pmod(xxhash64("text"), self._count).cast("int"))
        entries = inline(arrays_zip(split("terms", " "), "counts")).alias("term", "cnt")
        words = bags.select("shard", entries).groupBy("shard", "term")
        self.words = materialize(words.agg(F.sum("cnt").alias("cnt")))
        partitioned = bags.repartitionById(self._count, "shard").sortWithinPartitions(
            "shard"
        )
        self._bags = partitioned.persist(StorageLevel.DISK_ONLY)
        # The planner only knows a cache's partitioning once the cache is populated.
        self._bags.count()

    def release(self) -> None:
        self._bags.unpersist()
        release(self.words)

    def explained(self, model: DataFrame, sizes: Sequence[float], by: str) -> DataFrame:
        """Compute each theme's expected count (``mass``), per shard and ``text`` or ``term``.

        ``fit`` is the log-likelihood of those occurrences, up to a constant.
        """

        def run_e_step(bags: pa.Table, words: pa.Table) -> pa.Table:
            term_to_row = {
                term: idx for idx, term in enumerate(words["term"].to_pylist())
            }
            masses = pc.list_flatten(words["mass"]).to_numpy().reshape(-1, len(sizes))
            keys = (words if by == "term" else bags)[by]
            text_offset = 0
            expected_counts = np.zeros((len(keys), len(sizes)))
            log_likelihood = np.zeros(len(keys))
            for block in _blocks(bags):
                terms = pc.split_pattern(block["terms"].combine_chunks(), " ")
                encoded, text_idx = (
                    terms.flatten().dictionary_encode(),
                    terms.value_parent_indices(),
                )
                word_idx, text_idx = (
                    array.to_numpy().astype(np.intp)
                    for array in (encoded.indices, text_idx)
                )
                term_rows = np.array(
                    [term_to_row[term] for term in encoded.dictionary.to_pylist()]
                )
                word_probs = (
                    (masses[term_rows] + SMOOTHING) / np.add(sizes, 1)
                ).T.take(word_idx, axis=1)
                counts = pc.list_flatten(block["counts"]).to_numpy()
                weights = word_probs
                for _ in range(MIXTURE_ITERATIONS):
                    mixtures = _sum_by_group(
                        text_idx, weights * (counts / weights.sum(axis=0))
                    )
                    weights = word_probs * mixtures.take(text_idx, axis=1)
                group, output_rows = (
                    (word_idx, term_rows)
                    if by == "term"
                    else (text_idx, slice(text_offset, text_offset + len(block)))
                )
                expected_counts[output_rows] += _sum_by_group(
                    group, weights * (counts / weights.sum(axis=0))
                ).T
                log_likelihood[output_rows] += np.bincount(
                    group, counts * np.log(weights.sum(axis=0))
                )
                text_offset += len(block)
            offsets = np.arange(0, expected_counts.size + 1, len(sizes), dtype=np.int32)
            mass = pa.ListArray.from_arrays(offsets, expected_counts.ravel())
            return pa.table({by: keys, "mass": mass, "fit": log_likelihood})

        schema = f"{by} {'string' if by == 'term' else 'binary'}, mass array<double>, fit double"
        sharded_model = self.words.join(model, "term").select("shard", "term", "mass")
        sharded_model = sharded_model.repartitionById(self._count, "shard").groupBy(
            "shard"
        )
        return (
            self._bags.groupBy("shard")
            .cogroup(sharded_model)
            .applyInArrow(run_e_step, schema)
        )


def _fit(shards: _BagOfWordsShards, k: int) -> tuple[DataFrame, list[float]]:
    """Fit the model and return each ``term``'s ``mass`` per theme, and each theme's total mass."""
    random_factors = (
        pmod(xxhash64(lit(theme), "term"), 1000) / 1000 + 0.1 for theme in range(k)
    )
    totals = shards.words.groupBy("term").agg(F.sum("cnt").alias("total"))
    initial_model = totals.select(
        "term",
        F.array(*(col("total") * factor for factor in random_factors)).alias("mass"),
    )
    model, metrics = materialize_and_measure(initial_model, sizes=_sum_theme_mass(k))
    log_liks = []
    while len(log_liks) < 2 or log_liks[-1] - log_liks[-2] > CONVERGENCE_THRESHOLD * (
        log_liks[-1] - log_liks[0]
    ):
        expected_counts = shards.explained(model, metrics["sizes"], "term").groupBy(
            "term"
        )
        previous_model = model
        updated_model = expected_counts.agg(
            _sum_theme_mass(k), F.sum("fit").alias("fit")
        )
        model, metrics = materialize_and_measure(
            updated_model, sizes=_sum_theme_mass(k), fit=F.sum("fit")
        )
        log_liks.append(metrics["fit"])
        release(previous_model)
    return model, metrics["sizes"]


def _top_theme_words(model: DataFrame, sizes: Sequence[float]) -> DataFrame:
    weights = zip_with("mass", lit(list(sizes)), try_divide)
    entries = model.select("term", posexplode(weights)).toDF("word", "topic", "weight")
    return top_rows(entries, ["topic"], [desc("weight"), "word"], WORDS_PER_THEME)


def _compute_artist_mixtures(
    by_text: DataFrame, lyrics: DataFrame, links: DataFrame, k: int
) -> DataFrame:
    """Compute the share of each artist's non-stop words attributed to each theme."""
    by_lyric = lyrics.join(by_text, "text").groupBy("lyricid").agg(_sum_theme_mass(k))
    by_artist = (
        links.join(materialize(by_lyric), "lyricid")
        .groupBy("artist")
        .agg(_sum_theme_mass(k))
    )
    total_mass = aggregate("mass", lit(0.0), lambda acc, x: acc + x).alias("whole")
    theme_masses = by_artist.select(
        "artist", total_mass, posexplode("mass").alias("topic", "part")
    )
    return theme_masses.withColumn("share", col("part") / col("whole"))


def fit_themes(
    store: Store,
    lyrics: DataFrame,
    links: DataFrame,
    stop_terms: DataFrame,
    k: int = NUM_THEMES,
) -> None:
    """Store each theme's top words, and the theme mixture of every artist with a non-stop word.

    Training uses all non-stop words and all texts. Texts are deduplicated first, so that repeated
    boilerplate notices do not form a theme.
    """
    lyrics = lyrics.withColumn("text", unhex(md5("lyrics")))
    bags, metrics = materialize_and_measure(
        _bags(lyrics, stop_terms), size=F.sum(F.size("counts"))
    )
    words = store.empty(THEME_WORDS)
    mixtures = store.empty(THEME_MIXES)
    if metrics["size"]:
        shards = _BagOfWordsShards(bags, metrics["size"])
        try:
            model, sizes = _fit(shards, k)
            by_text = materialize(shards.explained(model, sizes, "text"))
        finally:
            shards.release()
        words = _top_theme_words(model, sizes)
        mixtures = _compute_artist_mixtures(by_text, lyrics, links, k)
    with store.atomic():
        store.replace(THEME_WORDS, words)
        store.replace(THEME_MIXES, mixtures)


def read_mixtures_with_words(store: Store) -> DataFrame:
    """Read each artist's ``share`` of each stored theme, with its top ``words`` in rank order."""
    ranked_words = sort_array(collect_list(struct("rnk", "word")))["word"]
    words_by_theme = (
        store.read(THEME_WORDS).groupBy("topic").agg(ranked_words.alias("words"))
    )
    mixtures = store.read(THEME_MIXES).join(broadcast(words_by_theme), "topic")
    return mixtures.select("artist", "topic", "share", "words")
