"""Mix data sources to target weights using capped water-filling.

The budget is allocated across sources by weight, with no source repeated more than ``max_epochs``
times. Any shortfall from a small source is redistributed to the others by weight. Each source then
contributes all its documents once per whole epoch, plus a seeded sample for the fractional epoch.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from termlens.llm.frames import with_lookup, with_prefix_sum
from termlens.operators.groups import number_rows
from termlens.operators.joins import prepare_stored_lookup_table
from termlens.sources.scratch import materialize, materialize_and_measure, release

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for a data mix.

    Attributes:
        weights: A mapping from source to weight, where unlisted sources have weight 0, or a
            sequence of weights cycled over the sources in code point order, nulls last.
        budget: The size of the mix, as a multiple of the total size of all documents.
        max_epochs: The maximum number of passes over a source.
        seed: The seed used to sample documents for fractional epochs.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 1

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its figures may be negative"
            )


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("bigint")


def _source_weight(recipe: MixRecipe) -> Column:
    if not isinstance(recipe.weights, Mapping):
        weight_cycle = lit([float(weight) for weight in recipe.weights])
        return get(weight_cycle, ((col("place") - 1) % len(recipe.weights)).cast("int"))
    named_weights = {
        name: float(weight)
        for name, weight in recipe.weights.items()
        if name is not None
    }
    names = lit(list(named_weights)).cast("array<string>")
    weights = map_from_arrays(
        names, lit(list(named_weights.values())).cast("array<double>")
    )
    null_source_weight = when(
        col("source").isNull(), float(recipe.weights.get(None, 0))
    )
    return coalesce(try_element_at(weights, "source"), null_source_weight, lit(0.0))


def _target_size(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Compute target sizes by raising the size per unit weight until no more sources are capped."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        num_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return least(cap, weight * level)
        level = max(level, (budget - capped_size) / uncapped_weight)
        prev_num_capped = num_capped


def _sampling_hash(key: str, recipe: MixRecipe) -> Column:
    return xxhash64(lit(recipe.seed), key)


def plan_mix(sizes: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Return the ``source_size``, ``weight``, ``target`` and ``whole_epochs`` of each ``source``.

    Documents with a sampling hash of at most ``last_draw`` form the source's fractional epoch.
    ``sizes`` must have three columns (document key, source and size) and is scanned three times.
    """
    sizes = sizes.toDF("id", "source", "size")
    sizes = sizes.withColumn("size", greatest(col("size").cast("bigint"), lit(0)))
    totals, metrics = materialize_and_measure(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        whole=zeroifnull(F.sum("source_size")),
    )
    sources = number_rows(
        totals.withColumn("last", isnull("source")), [], ["last", "source"]
    )
    sources = materialize(
        sources.drop("last").withColumn("weight", _source_weight(recipe))
    )
    target = _target_size(sources, recipe.budget * metrics["whole"], recipe.max_epochs)
    whole_epochs = zeroifnull(floor(try_divide(target, "source_size")))
    sources = sources.withColumns({"target": target, "whole_epochs": whole_epochs})

    remainder = col("target") - col("whole_epochs") * col("source_size")
    source_remainders = sources.select("source", "place", remainder.alias("missing"))
    candidates = with_lookup(
        sizes,
        "source",
        prepare_stored_lookup_table(source_remainders),
        lambda lookup_row: {
            "place": lookup_row["place"],
            "missing": lookup_row["missing"],
        },
    )
    candidates = (
        candidates.filter(col("missing") > 0)
        .groupBy("place", "missing", _sampling_hash("id", recipe).alias("draw"))
        .agg(F.sum("size").alias("size"))
    )
    hash_cutoffs = (
        with_prefix_sum(candidates, col("size"), by=["place"])
        .filter(col("before") + col("size") / 2 < col("missing"))
        .groupBy("place")
        .agg(F.max("draw").alias("last_draw"))
    )
    return materialize(sources.join(hash_cutoffs, "place", "left").drop("place"))


def with_copy_counts(
    docs: DataFrame,
    recipe: MixRecipe,
    size: Column | str,
    *,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, and its ``source_size`` and ``target``.

    Each source ends up within half a document of its target. If all weighted sources reach their
    caps, the mix stays below its budget. The result depends on keys, sizes and the seed, not on
    partitioning.

    A null source is treated as a regular source, and a null or negative ``size`` as 0. A source of
    size 0 gets no copies. Within a source, rows with the same key (including null) are sampled
    together as one document. Ties in document size are broken by the seeded key hash, and sources
    that reach their caps at the same level are capped together. Empty input returns no rows.
    """
    sizes = materialize(docs.select(key, source, size).toDF("id", "source", "size"))
    plan = plan_mix(sizes, recipe)
    release(sizes)

    def build_output_columns(plan_row: Column) -> dict[str, Column]:
        is_sampled = _sampling_hash(key, recipe) <= plan_row["last_draw"]
        copies = plan_row["whole_epochs"] + when(is_sampled, 1).otherwise(0)
        return {
            "source_size": plan_row["source_size"],
            "target": plan_row["target"],
            "copies": copies,
        }

    return with_lookup(
        docs, source, prepare_stored_lookup_table(plan), build_output_columns
    )


def mix_documents(
    docs: DataFrame,
    recipe: MixRecipe,
    size: Column | str,
    *,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Build the mix by repeating each row, unchanged, according to ``with_copy_counts``."""
    rows = docs.select(struct("*"), key, source, size).toDF(
        "row", "doc_id", "source", "size"
    )
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return with_copy_counts(rows, recipe, "size").select("row", repeats).select("row.*")
