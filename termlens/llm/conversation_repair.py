"""Detect faults in conversations and compute minimum-cost repairs.

A row gets the first fault that applies: ``blank`` if it has nothing but ASCII whitespace,
``duplicate`` if its role and text occur earlier in the conversation, or ``truncated`` if it does
not end in ``.``, ``!`` or ``?``. A repair keeps, re-roles, deletes and inserts turns until the
roles, compared by first letter, form an optional system turn followed by user/assistant pairs.
Blank and duplicate rows are always deleted.

Long conversations are split into parts, and each part is searched from every possible entry state.
The same search then runs over the part summaries to select their boundary states, so the result is
globally optimal without loading the whole conversation into one task.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    floor,
    get,
    greatest,
    inline_outer,
    left,
    lit,
    posexplode,
    right,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    try_subtract,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from termlens.llm import edit_search
from termlens.llm.dialogues import split_into_parts, aggregate_by_conversation
from termlens.llm.edit_search import (
    BLANK,
    DEFAULT_COSTS,
    DELETE,
    DONE,
    DUPLICATE,
    FAULTS,
    INSERT,
    KEEP,
    START,
    TRUNCATED,
    EditCosts,
    Transition,
    Step,
)
from termlens.operators.groups import with_group_totals
from termlens.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)
from termlens.sources.sizes import estimate_costly_step_partitions

# Maximum number of rows or summaries per search.
SEARCH_STEPS = 64
WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_TERMINATORS = [".", "!", "?"]
VALID_ROLE_TRANSITIONS = ["su", "ua", "au"]

STEP_SCHEMA = "array<struct<source: int, cost: bigint, audit: string, target: int, turns: bigint>>"
BOUNDARY_STATES_SCHEMA = "array<struct<source: int, goal: int, before: bigint>>"
EDITS_SCHEMA = (
    "array<struct<at: int, edit: string, cost: int, role: string, before: int>>"
)


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _memoized_udf(
    func: Callable[..., Sequence], result_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF memoized per batch. Nested values are passed as tuples."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        args = (_to_hashable(column.to_pylist()) for column in columns)
        return pa.array(list(map(cache(func), *args)), arrow_type)

    return evaluate_batch


def _build_steps(rows: tuple, is_last: bool, costs: EditCosts) -> list[Step]:
    step_by_row = {row: edit_search.build_row_step(*row, costs) for row in set(rows)}
    return [step_by_row[row] for row in rows] + [
        edit_search.build_closing_step(costs)
    ] * is_last


def _expand_path(path: Sequence[Transition], costs: EditCosts) -> Iterator[tuple]:
    """Yield (row index, edit, cost, expected role, preceding output turn count) for each edit."""
    turn_offset = 0
    for index, transition in enumerate(path):
        state = transition.source
        row_cost = transition.cost - costs.insert * transition.audit.count(INSERT)
        for edit in transition.audit:
            role, state = edit_search.expected_turn(state)
            yield index, edit, (
                costs.insert if edit == INSERT else row_cost
            ), role, turn_offset
            turn_offset += edit != DELETE


def _find_edits(
    rows: tuple, is_last: bool, source: int, goal: int, costs: EditCosts
) -> list[tuple]:
    path = edit_search.find_min_cost_path(
        _build_steps(rows, is_last, costs), source, goal
    )
    return list(_expand_path(path, costs))


def _summarize_part(rows: tuple, is_last: bool, costs: EditCosts) -> Step:
    return edit_search.compose_steps(_build_steps(rows, is_last, costs))


def _as_steps(summaries: tuple) -> list[Step]:
    return [list(map(Transition._make, transitions)) for transitions in summaries]


def _summarize_group(summaries: tuple) -> Step:
    return edit_search.compose_steps(_as_steps(summaries))


def _group_boundary_states(
    summaries: tuple, source: int, goal: int, before: int
) -> list[tuple]:
    path = edit_search.find_min_cost_path(_as_steps(summaries), source, goal)
    turn_offsets = accumulate((transition.turns for transition in path), initial=before)
    return [
        (transition.source, transition.target, next(turn_offsets))
        for transition in path
    ]


def _with_default_boundary_states(rows: DataFrame) -> DataFrame:
    before = lit(0).cast("bigint")
    return rows.withColumns({"source": lit(START), "goal": lit(DONE), "before": before})


def _resolve_boundary_states(summaries: DataFrame) -> DataFrame:
    """Return each part's optimal ``source`` and ``goal`` states and its turn offset, ``before``.

    Parts are searched in groups. Conversations with multiple groups are resolved recursively,
    treating each group as a part.
    """
    group_cols = floor(col("part") / SEARCH_STEPS), ceil(col("parts") / SEARCH_STEPS)
    steps = sort_array(collect_list(struct("part", "step")))["step"]
    groups, metrics = materialize_and_measure(
        summaries.groupBy("id", *group_cols)
        .agg(steps)
        .toDF("id", "part", "parts", "steps"),
        most=F.max("parts"),
    )
    resolved = _with_default_boundary_states(groups.where(col("parts") == 1))
    if metrics["most"] > 1:
        multi_group = groups.where(col("parts") > 1)
        group_states = _resolve_boundary_states(
            multi_group.withColumn(
                "step", _memoized_udf(_summarize_group, STEP_SCHEMA)("steps")
            )
        )
        resolved = resolved.unionByName(multi_group.join(group_states, ["id", "part"]))
    part_states = _memoized_udf(_group_boundary_states, BOUNDARY_STATES_SCHEMA)(
        "steps", "source", "goal", "before"
    )
    exploded = resolved.select(
        "id", "part", posexplode(part_states).alias("at", "crossing")
    )
    part = (col("part") * SEARCH_STEPS + col("at")).alias("part")
    return exploded.select("id", part, "crossing.*")


def _with_duplicate_positions(parts: DataFrame) -> DataFrame:
    """Add ``repeats``: positions of turns that also occur in an earlier part, or null if none."""
    turns = parts.select("id", "part", posexplode("turns").alias("at", "row"))
    hashed = turns.select(
        "id", "part", "at", "row.role", sha2("row.text", 256).alias("digest")
    )
    with_first_part = with_group_totals(
        hashed, ["id", "role", "digest"], first_part=F.min("part")
    )
    duplicates = with_first_part.where(col("part") > col("first_part")).groupBy(
        "id", "part"
    )
    return parts.join(
        duplicates.agg(collect_list("at").alias("repeats")), ["id", "part"], "left"
    )


def _with_faults(parts: DataFrame, duplicate_positions: Column) -> DataFrame:
    """Add the search inputs: ``rows`` (each turn's role initial and fault) and ``is_last``."""

    def classify_row(row: Column, index: Column) -> Column:
        last_char = right(rtrim(row["text"], lit(WHITE_SPACE)), lit(1))
        is_duplicate = array_contains(duplicate_positions, index) | exists(
            F.slice("turns", 1, index),
            lambda earlier: (earlier["text"] == row["text"])
            & (earlier["role"] == row["role"]),
        )
        fault = when(last_char == "", BLANK).when(is_duplicate, DUPLICATE)
        fault = fault.when(~last_char.isin(SENTENCE_TERMINATORS), TRUNCATED)
        return struct(_role_initial(row).alias("initial"), fault.alias("fault"))

    is_last = col("part") + 1 == col("parts")
    return parts.withColumns(
        {"rows": transform("turns", classify_row), "is_last": is_last}
    )


def _role_initial(row: Column) -> Column:
    return left(row["role"], lit(1))


def _to_edit_struct(edit: Column) -> Column:
    index = edit["at"]
    op = edit["edit"]
    new_turn = col("before") + edit["before"]
    input_index = when(op != INSERT, index)
    row = get("turns", input_index)
    previous = when(input_index == 0, col("previous")).otherwise(
        get("turns", input_index - 1)
    )
    is_legal = concat(_role_initial(previous), _role_initial(row)).isin(
        VALID_ROLE_TRANSITIONS
    )
    fields = {
        "position": col("start") + index + new_turn,
        "turn": row["turn"],
        "role": row["role"],
        "text": coalesce(row["text"], lit("")),
        "fault": get("rows", input_index)["fault"],
        "gap": greatest(try_subtract(row["turn"], previous["turn"]) - 1, lit(0)),
        "illegal": coalesce(~is_legal, lit(False)),
        "edit": op,
        "cost": edit["cost"],
        "new_turn": when(op != DELETE, new_turn),
        "new_role": when(op == KEEP, row["role"]).when(op != DELETE, edit["role"]),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _compute_part_edits(turns: DataFrame, costs: EditCosts, key: str) -> DataFrame:
    parts = split_into_parts(turns, SEARCH_STEPS, key)
    resolved = _with_default_boundary_states(
        _with_faults(parts.where("is_whole"), array().cast("array<int>"))
    )
    split_parts, num_split_parts = materialize_and_count(parts.where(~col("is_whole")))
    if num_split_parts:
        split_parts = _with_faults(
            _with_duplicate_positions(split_parts), col("repeats")
        ).drop("repeats")
        split_parts = materialize(
            split_parts.repartition(estimate_costly_step_partitions(split_parts))
        )
        step = _memoized_udf(partial(_summarize_part, costs=costs), STEP_SCHEMA)(
            "rows", "is_last"
        )
        boundary_states = _resolve_boundary_states(split_parts.withColumn("step", step))
        resolved = resolved.unionByName(
            split_parts.join(boundary_states, ["id", "part"])
        )
    raw_edits = _memoized_udf(partial(_find_edits, costs=costs), EDITS_SCHEMA)(
        "rows", "is_last", "source", "goal"
    )
    edits = transform("found", _to_edit_struct).alias("edits")
    return resolved.withColumn("found", raw_edits).select(
        "id", "is_whole", "part", edits
    )


def list_edits(
    turns: DataFrame, costs: EditCosts = DEFAULT_COSTS, *, key: str = "conv_id"
) -> DataFrame:
    """Return each conversation's minimum-cost repair, with one row per input or inserted turn.

    Each row has the ``key`` and a ``position`` that increases within the conversation. ``turn``,
    ``role`` and ``text`` come from the input; inserted rows have a null turn and role and empty
    text. ``fault`` is the first applicable fault, if any. ``gap`` counts the turn numbers missing
    before the row, and ``illegal`` flags an invalid role transition from the previous row. ``edit``
    is K (keep), R (re-role), D (delete) or I (insert), with its ``cost``. Rows that are not deleted
    get a zero-based ``new_turn`` and a ``new_role``.

    Cost ties are broken by the lexicographic order of the edit codes. Null roles and texts are
    treated as empty, null turns sort first, and null keys form one conversation. Repeated rows
    count as duplicates. Texts are compared in full regardless of length. Other columns are ignored,
    and empty input returns no rows.
    """
    return _compute_part_edits(turns, costs, key).select("id.*", inline_outer("edits"))


def repair_conversations(
    turns: DataFrame, costs: EditCosts = DEFAULT_COSTS, *, key: str = "conv_id"
) -> DataFrame:
    """Apply the edits from ``list_edits`` and return ``key``, ``turn``, ``role`` and ``text``."""
    repaired = list_edits(turns, costs, key=key).where(col("edit") != DELETE)
    return repaired.select(key, "new_turn", "new_role", "text").toDF(
        key, "turn", "role", "text"
    )


def build_repair_report(
    turns: DataFrame, costs: EditCosts = DEFAULT_COSTS, *, key: str = "conv_id"
) -> DataFrame:
    """Summarize the faults and edits from ``list_edits`` in one row per conversation.

    Includes totals for ``gaps``, each fault type, ``illegal`` rows and ``cost``. ``audit`` is the
    concatenated edit codes, and ``repaired_sha256`` hashes the repaired ``role:text`` lines.
    """

    def sum_over_edits(metric: Callable[[Column], Column]) -> Column:
        values = transform(
            "edits", lambda edit: zeroifnull(metric(edit).cast("bigint"))
        )
        return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)

    def count_faults(fault: str) -> Column:
        return sum_over_edits(lambda edit: edit["fault"] == fault)

    def format_line(edit: Column) -> Column:
        line_break = when(edit["new_turn"] > 0, "\n").otherwise("")
        return concat(line_break, edit["new_role"], lit(":"), edit["text"])

    sums = {
        "gaps": sum_over_edits(lambda edit: edit["gap"]),
        **{fault: count_faults(fault) for fault in FAULTS},
        "illegal": sum_over_edits(lambda edit: edit["illegal"]),
        "cost": sum_over_edits(lambda edit: edit["cost"]),
    }
    joins = {"audit": array_join("edits.edit", "")}
    digests = {"repaired_sha256": array_join(transform("edits", format_line), "")}
    return aggregate_by_conversation(
        _compute_part_edits(turns, costs, key), sums, joins, digests
    )
