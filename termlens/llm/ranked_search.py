"""The best documents for each query by BM25, exactly (Fontoura et al., 2011).

A join brings a block of queries to their terms' postings in each segment of the index. There, a
query's short lists are summed term at a time into accumulators. These become one more list with a
known highest gain, and all lists are then walked document at a time: those that cannot lift a
document into the result by themselves are only skipped through (Turtle and Flood, 1995).

Segments are searched in waves that each hold several times as many as the one before. A query's
best documents so far set its bar for the next wave, so most segments return nothing for it.

Scores are whole numbers, so no result depends on how the corpus is cut into segments.
"""

import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    ln,
    pmod,
    struct,
    xxhash64,
)

from termlens.llm.lexical_index import ANY_TERM, TIER_RATIO, Index, extract_terms
from termlens.operators.groups import top_rows
from termlens.sources.scratch import materialize, materialize_and_count, release
from termlens.sources.sizes import estimate_costly_step_partitions

# A list is long if it has more than this share of its segment's documents.
LONG_POSTINGS_FRACTION = 1 / 4
# The queries of a block have about this many terms together.
BLOCK_TERMS = 2**15
# Where a cursor stands after its last document.
NO_MORE_DOCS = 2**31


@dataclass(frozen=True)
class Bm25:
    """The parameters ``k1``, in tenths, and ``b``, in hundredths."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 must not be negative, and b must lie between 0 and 1")

    def damping(self, length: int, documents: int, terms: int) -> int:
        """A thousand times the uses at which a term gains half its weight in so long a document."""
        relative = self.b_percent * length * documents // terms
        return self.k1_tenths * (100 - self.b_percent + relative)


DEFAULT_BM25 = Bm25()


@dataclass
class Postings:
    """Ascending numbers of documents, and what each of them ``gains``."""

    docs: np.ndarray
    gains: np.ndarray

    @cached_property
    def walkable(self) -> tuple[list[int], list[int], int]:
        """Both as plain lists, which all cursors over them share, and the highest gain."""
        return (
            [*self.docs.tolist(), NO_MORE_DOCS],
            self.gains.tolist(),
            int(self.gains.max(initial=0)),
        )


class PostingsCursor:
    """Goes forward through postings that count ``repeats`` times, and add at most ``bound``."""

    __slots__ = ("_at", "_docs", "_gains", "_repeats", "bound", "doc")

    def __init__(self, postings: Postings, repeats: int) -> None:
        self._docs, self._gains, highest = postings.walkable
        self._at, self._repeats = 0, repeats
        self.doc = self._docs[0]
        self.bound = repeats * highest

    def take(self, doc: int) -> int:
        """Skip to just behind a document, and return what it gains here."""
        if self.doc < doc:
            self._at = bisect_left(self._docs, doc, self._at)
            self.doc = self._docs[self._at]
        if self.doc > doc:
            return 0
        self._at += 1
        self.doc = self._docs[self._at]
        return self._repeats * self._gains[self._at - 1]


def _max_score_search(
    cursors: Sequence[PostingsCursor], k: int, bar: int
) -> list[tuple[int, int]]:
    """The ``k`` best documents that score above ``bar``, each with its score.

    Only the leading cursors propose documents: the others together cannot pass the bar.
    """
    cursors = sorted(cursors, key=lambda cursor: cursor.bound)
    reaches = list(accumulate(cursor.bound for cursor in cursors))
    leading, trailing, best = cursors, [], []
    while True:
        while leading and reaches[len(trailing)] <= bar:
            trailing.insert(0, (leading.pop(0), reaches[len(trailing)]))
        doc = min([cursor.doc for cursor in leading], default=NO_MORE_DOCS)
        if doc == NO_MORE_DOCS:
            return [(-negated, score) for score, negated in best]
        score = sum([cursor.take(doc) for cursor in leading])
        for cursor, reach in trailing:
            if score + reach <= bar:
                break
            score += cursor.take(doc)
        if score > bar:
            (heapq.heappush if len(best) < k else heapq.heapreplace)(
                best, (score, -doc)
            )
            if len(best) == k:
                bar = best[0][0]


def top_k_documents(
    lists: Sequence[tuple[Postings, int]], documents: int, k: int, bar: int = 0
) -> list[tuple[int, int]]:
    """The ``k`` best of so many documents for some postings and their repeats, with their scores.

    Only scores above ``bar`` count. The ``k``-th largest accumulator is a score that ``k``
    documents reach, so it may raise that bar before the walk starts.
    """
    accumulators = np.zeros(documents, np.int64)
    cursors = []
    for postings, repeats in lists:
        if len(postings.docs) > LONG_POSTINGS_FRACTION * documents:
            cursors.append(PostingsCursor(postings, repeats))
        else:
            accumulators[postings.docs] += repeats * postings.gains
    if len(high := accumulators[accumulators > bar]) >= k:
        bar = int(np.partition(high, -k)[-k]) - 1
    needed = max(bar - sum(cursor.bound for cursor in cursors), 0)
    hopeful = np.flatnonzero(accumulators > needed)
    return _max_score_search(
        [*cursors, PostingsCursor(Postings(hopeful, accumulators[hopeful]), 1)], k, bar
    )


def _search_segment(
    rows: pa.Table, k: int, bm25: Bm25, corpus: tuple[int, int]
) -> pa.Table:
    everything = rows["term"].index(ANY_TERM).as_py()
    ids = rows["ids"][everything].values
    lengths = rows["uses"][everything].as_py()
    damping = np.array([bm25.damping(length, *corpus) for length in lengths])
    lists = defaultdict(list)
    for docs, uses, weight, askers in zip(
        rows["docs"], rows["uses"], rows["weight"], rows["askers"], strict=True
    ):
        docs = docs.values.to_numpy()
        uses = uses.values.to_numpy().astype(np.int64)
        postings = Postings(
            docs, weight.as_py() * (10**9 * uses // (1000 * uses + damping[docs]))
        )
        for asker in askers.as_py():
            lists[asker["query"]].append((postings, asker["repeats"]))
    bars = {
        entry["query"]: entry["bar"] for entry in rows["bars"][everything].as_py() or ()
    }
    hits = [
        (query, *hit)
        for query, own in lists.items()
        for hit in top_k_documents(own, len(ids), k, bars.get(query, 0))
    ]
    queries, numbers, scores = zip(*hits, strict=True) if hits else [()] * 3
    return pa.table(
        {
            "query": pa.array(queries, rows["askers"].type.value_type["query"].type),
            "doc": ids.take(pa.array(numbers, pa.int32())),
            "score": pa.array(scores, pa.int64()),
        }
    )


def _query_block(blocks: int) -> Column:
    return pmod(xxhash64("query"), blocks).alias("block")


def _build_query_terms(index: Index, queries: DataFrame) -> tuple[DataFrame, int]:
    """The weight and askers of each ``term`` in each ``block`` of queries, and how many blocks."""
    uses = queries.distinct().select(
        "query", explode(extract_terms("text")).alias("term")
    )
    asked, size = materialize_and_count(
        uses.groupBy("query", "term").agg(count("*").alias("repeats"))
    )
    blocks = max(math.ceil(size / BLOCK_TERMS), 1)
    weight = floor(1000 * ln(lit(2 * index.documents + 2) / (2 * F.sum("holders") + 1)))
    held = index.postings.join(asked, "term", "left_semi")
    weighted = asked.join(
        materialize(held.groupBy("term").agg(weight.alias("weight"))), "term"
    )
    terms = (
        weighted.filter(col("weight") > 0)
        .groupBy(_query_block(blocks), "term", "weight")
        .agg(collect_list(struct("query", "repeats")).alias("askers"))
    )
    lengths = queries.sparkSession.range(blocks).select(
        "id", lit(ANY_TERM), lit(0), array()
    )
    wanted = materialize(terms.union(lengths))
    release(asked)
    return wanted, blocks


def _with_score_thresholds(
    wanted: DataFrame, blocks: int, last_places: DataFrame
) -> DataFrame:
    """Add each block's ``bars`` to its row of ``ANY_TERM``. A tie with a last place passes them."""
    entry = struct("query", (col("score") - 1).alias("bar"))
    bars = last_places.groupBy(_query_block(blocks)).agg(
        collect_list(entry).alias("bars")
    )
    return wanted.join(
        bars.withColumn("term", lit(ANY_TERM)), ["block", "term"], "left"
    )


def _plan_tier_filters(index: Index) -> list[Column]:
    """Conditions that each take some tiers. The first takes about enough to keep all cores busy."""
    cores, top = index.postings.sparkSession.sparkContext.defaultParallelism, 0
    while cores * TIER_RATIO ** (top + 1) <= index.segments:
        top += 1
    return [col("tier") >= top, *(col("tier") == tier for tier in reversed(range(top)))]


def search(
    index: Index,
    queries: DataFrame,
    k: int = 20,
    bm25: Bm25 = DEFAULT_BM25,
    *,
    key: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Each query's ``k`` best documents: its ``key``, a ``rank`` from 1, ``doc_id`` and ``score``.

    A term that ``df`` of ``N`` documents hold weighs ``floor(1000 ln((2N + 2) / (2df + 1)))``. It
    gains that times its saturation in billionths, as often as the query has it. Only scores above 0
    are listed, and ties go to the smaller ``doc_id``, null last.

    Repeated rows count once. Different texts under one key, which may be null, make one query. A
    query that is null, empty or has no known term finds nothing. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = queries.select(key, text).toDF("query", "text")
    corpus = index.documents, index.terms
    id_type = index.postings.schema["ids"].dataType.elementType.simpleString()

    def hits(wave: Column, terms: DataFrame) -> DataFrame:
        return (
            index.postings.filter(wave)
            .join(terms, "term")
            .repartition(
                estimate_costly_step_partitions(index.postings), "segment", "block"
            )
            .groupBy("segment", "block")
            .applyInArrow(
                lambda rows: _search_segment(rows, k, bm25, corpus),
                f"query {queries.dtypes[0][1]}, doc {id_type}, score bigint",
            )
        )

    def best(found: DataFrame) -> DataFrame:
        return top_rows(found, ["query"], [desc("score"), asc_nulls_last("doc")], k)

    wanted, blocks = _build_query_terms(index, queries)
    no_bars = lit(None).cast(
        f"array<struct<query: {queries.dtypes[0][1]}, bar: bigint>>"
    )
    first, *later = _plan_tier_filters(index)
    ranked = best(hits(first, wanted.withColumn("bars", no_bars)))
    for wave in later:
        so_far = materialize(ranked)
        barred = materialize(
            _with_score_thresholds(wanted, blocks, so_far.filter(col("rnk") == k))
        )
        ranked = best(so_far.drop("rnk").union(hits(wave, barred)))
    listed = ranked.select("query", col("rnk").cast("int"), "doc", "score")
    return listed.toDF(key, "rank", "doc_id", "score")
