"""Count tokens by section or field, encoding each full document once.

Encoding sections separately gives wrong counts, because tokens merge across section boundaries.
Instead, the tokens of the full text are mapped back to character spans and interval-joined to the
sections, within the task that processes the document. An allocation rule decides how to count a
token that overlaps several sections:

* ``first``: assign it to the earliest section.
* ``largest``: assign it to the section with the largest character overlap, the earliest on a tie.
* ``proportional``: split it across the sections in proportion to their character overlap.
"""

import base64
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    posexplode_outer,
    struct,
    zeroifnull,
)

from termlens.llm import arrays
from termlens.llm.frames import Kernel, make_text_udf

ALLOCATION_RULES = ("first", "largest", "proportional")
# The standard byte-level BPE split pattern, with "\s+(?!\S)" rewritten to match in bounded chunks.
# This is equivalent, but avoids a stack overflow in the regex engine on very long whitespace runs.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{4096})*\s{1,4096}(?!\S)|\s+"
)
LINE_END = r"\n"
SENTENCE_END = r"[.!?]\s+|\n\s*"


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer, defined by a ``.tiktoken`` ranks file and a split pattern."""

    ranks_file: str
    pattern: str = SPLIT_PATTERN

    def ranks(self) -> dict[bytes, int]:
        """Load the mapping from token bytes to token id."""
        lines = map(bytes.split, Path(self.ranks_file).read_bytes().splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in lines}


def _token_weights(token_idx: np.ndarray, overlap: np.ndarray, rule: str) -> np.ndarray:
    """Return the token's weight in each (token, section) pair. Pairs must be sorted by token."""
    if rule == "proportional":
        return overlap / np.bincount(token_idx, overlap)[token_idx]
    candidates = np.arange(len(token_idx))
    if rule == "largest":
        max_overlap = np.zeros(token_idx.max(initial=0) + 1, overlap.dtype)
        np.maximum.at(max_overlap, token_idx, overlap)
        candidates = np.flatnonzero(overlap == max_overlap[token_idx])
    weights = np.zeros(len(token_idx), np.int64)
    weights[candidates[np.diff(token_idx[candidates], prepend=-1) > 0]] = 1
    return weights


class _TokenCounter:
    """Per-task token counter. Offsets index into the concatenated texts of a batch slice."""

    def __init__(self, ranks: Broadcast, pattern: str, rule: str) -> None:
        self._ranks = ranks
        self._pattern = pattern
        self._rule = rule

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=self._pattern,
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(self._encoding.n_vocab, np.int32)
        lengths[list(self._ranks.value.values())] = list(map(len, self._ranks.value))
        return lengths

    def _token_spans(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end character offsets of all tokens, and the token count per text.

        A token that covers only part of a multi-byte character spans the whole character.
        """
        token_ids = [
            self._encoding.encode_to_numpy(text, disallowed_special=())
            for text in texts
        ]
        byte_offsets = arrays.offsets(self._token_bytes[np.concatenate(token_ids)])
        text_bytes = np.frombuffer("".join(texts).encode(), np.uint8)
        char_ends = np.cumsum(arrays.is_char_start(text_bytes), dtype=np.int64)
        return (
            char_ends[byte_offsets[:-1]] - 1,
            char_ends[byte_offsets[1:] - 1],
            np.array(list(map(len, token_ids))),
        )

    def _attribute(
        self,
        texts: list[str],
        starts: np.ndarray,
        ends: np.ndarray,
        section_counts: np.ndarray,
    ) -> pa.Array:
        lengths = np.array(list(map(len, texts)))
        doc_idx = arrays.parent_indices(section_counts)
        doc_offsets = arrays.offsets(lengths)[doc_idx]
        starts = doc_offsets + np.clip(starts, 0, lengths[doc_idx])
        ends = np.maximum(doc_offsets + np.clip(ends, 0, lengths[doc_idx]), starts)
        order = np.argsort(starts, kind="stable")
        ends = np.maximum.accumulate(ends[order])
        starts = np.maximum(starts[order], np.append(0, ends)[:-1])

        token_starts, token_ends, doc_token_counts = self._token_spans(texts)
        first_section = np.searchsorted(ends, token_starts, side="right")
        match_counts = np.searchsorted(starts, token_ends, side="left") - first_section
        token_idx, section_idx = arrays.parent_indices(
            match_counts
        ), arrays.concat_ranges(first_section, match_counts)
        overlap = np.minimum(token_ends[token_idx], ends[section_idx])
        overlap -= np.maximum(token_starts[token_idx], starts[section_idx])
        token_idx, section_idx, overlap = (
            column[overlap > 0] for column in (token_idx, section_idx, overlap)
        )

        weights = _token_weights(token_idx, overlap, self._rule)
        inverse_order = np.argsort(order)
        is_crossing = overlap < (token_ends - token_starts)[token_idx]
        sections = arrays.records(
            start=starts[inverse_order] - doc_offsets,
            end=ends[inverse_order] - doc_offsets,
            tokens=np.bincount(section_idx, weights, len(order)).astype(weights.dtype)[
                inverse_order
            ],
            crossing_tokens=np.bincount(section_idx[is_crossing], minlength=len(order))[
                inverse_order
            ],
        )
        is_outside = np.bincount(token_idx, minlength=len(token_starts)) == 0
        return arrays.records(
            sections=arrays.lists(sections, section_counts),
            doc_tokens=doc_token_counts,
            outside_tokens=np.diff(
                arrays.offsets(is_outside)[arrays.offsets(doc_token_counts)]
            ),
        )

    def by_spans(self, texts: pa.Array, spans: pa.Array) -> pa.Array:
        starts, ends = (
            field.fill_null(0).to_numpy() for field in spans.flatten().flatten()
        )
        section_counts = spans.value_lengths().fill_null(0).to_numpy()
        return self._attribute(
            texts.fill_null("").to_pylist(), starts, ends, section_counts
        )

    def by_pattern(self, texts: pa.Array, end_pattern: re.Pattern) -> pa.Array:
        texts, starts, ends, section_counts = (
            texts.fill_null("").to_pylist(),
            [],
            [],
            [],
        )
        for text in texts:
            boundaries = sorted(
                {0, *map(re.Match.end, end_pattern.finditer(text)), len(text)}
            )
            starts += boundaries[:-1]
            ends += boundaries[1:]
            section_counts.append(len(boundaries) - 1)
        section_arrays = (
            np.array(values, np.int64) for values in (starts, ends, section_counts)
        )
        return self._attribute(texts, *section_arrays)


def _build_counter(docs: DataFrame, tokenizer: Tokenizer, rule: str) -> _TokenCounter:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}, not {rule!r}")
    ranks = docs.sparkSession.sparkContext.broadcast(tokenizer.ranks())
    return _TokenCounter(ranks, tokenizer.pattern, rule)


def _count_section_tokens(
    docs: DataFrame, key: str, kernel: Kernel, rule: str, *input_cols: Column | str
) -> DataFrame:
    count_type = "double" if rule == "proportional" else "bigint"
    section_type = f"struct<start: bigint, end: bigint, tokens: {count_type}, crossing_tokens: bigint>"
    schema = f"sections array<{section_type}>, doc_tokens bigint, outside_tokens bigint"
    doc_counts = docs.select(key, make_text_udf(kernel, schema)(*input_cols)).toDF(
        "id", "counted"
    )
    exploded = doc_counts.select(
        "id",
        "counted.doc_tokens",
        "counted.outside_tokens",
        posexplode_outer("counted.sections").alias("section", "found"),
    )
    return exploded.select(
        col("id").alias(key),
        "section",
        "found.start",
        "found.end",
        *(
            zeroifnull(f"found.{name}").alias(name)
            for name in ("tokens", "crossing_tokens")
        ),
        "doc_tokens",
        "outside_tokens",
    )


def count_by_span(
    docs: DataFrame,
    spans: Column | str,
    tokenizer: Tokenizer,
    rule: str = "largest",
    *,
    key: str = "doc_id",
    text: Column | str = "text",
) -> DataFrame:
    """Return token counts with one row per document and ``section`` (an index into ``spans``).

    Spans are structs of 0-based start and exclusive end character offsets. Each row has ``key``,
    ``section``, ``start``, ``end``, the ``tokens`` allocated to the section, and the
    ``crossing_tokens`` that cross its boundaries. A document's ``tokens`` and ``outside_tokens``
    (those that overlap no section) sum to its ``doc_tokens``. Other input columns are ignored.

    Spans are clipped to the text, null offsets count as 0, and overlapping characters belong to the
    span that starts first. Null text is treated as empty, and long text is encoded without
    chunking. A document without spans yields one row with a null section. Duplicate rows are
    counted separately, and empty input returns no rows.
    """
    spans = col(spans) if isinstance(spans, str) else spans
    spans = spans.cast("array<struct<start: bigint, end: bigint>>")
    return _count_section_tokens(
        docs, key, _build_counter(docs, tokenizer, rule).by_spans, rule, text, spans
    )


def count_by_section(
    docs: DataFrame,
    end_pattern: str,
    tokenizer: Tokenizer,
    rule: str = "largest",
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Like ``count_by_span``, but split the text after each match of the regex ``end_pattern``."""
    counter = _build_counter(docs, tokenizer, rule)
    regex = re.compile(end_pattern)
    return _count_section_tokens(
        docs, key, lambda texts: counter.by_pattern(texts, regex), rule, text
    )


def count_by_field(
    df: DataFrame,
    fields: Sequence[str],
    tokenizer: Tokenizer,
    rule: str = "largest",
    *,
    separator: str = "\n",
    key: str = "doc_id",
) -> DataFrame:
    """Like ``count_by_span``, for text columns concatenated with ``separator``.

    Adds a ``field`` column with the name of each section's source column.
    """
    texts = [coalesce(field, lit("")) for field in fields]
    spans, start = [], lit(0)
    for text in texts:
        end = start + length(text)
        spans.append(struct(start.alias("start"), end.alias("end")))
        start = end + len(separator)
    full_text = concat_ws(separator, *texts)
    token_counts = count_by_span(
        df, array(*spans), tokenizer, rule, key=key, text=full_text
    )
    return token_counts.withColumn("field", get(lit(list(fields)), col("section")))
