"""Tests for conversation repair against an exhaustive edit search. All turns are synthetic."""

import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termlens.llm import conversation_repair, dialogues, edit_search
from termlens.llm.conversation_repair import (
    list_edits,
    repair_conversations,
    build_repair_report,
)
from termlens.llm.edit_search import DONE, START, EditCosts
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.llm.dialogue import (
    group_by_conversation,
    make_conversations_df,
    generate_faulty_turns,
    reference_repair,
    reference_report,
)
from tests.support import configured, sort_rows, collect_rows

KINDS = st.tuples(
    st.sampled_from("suat"), st.sampled_from([None, None, *edit_search.FAULTS])
)
COSTS = st.builds(EditCosts, *[st.integers(1, 6)] * 4)


def enumerate_repairs(kinds, costs):
    """Yield (cost, audit) for every edit sequence that produces a valid conversation."""
    insertions = [
        (costs.insert * len(new), "I" * len(new), new)
        for new in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for role_code, fault in kinds:
        penalty = costs.truncated * (fault == "truncated")
        keep_edits = [
            (penalty, "K", role_code),
            *((penalty + costs.rerole, "R", new) for new in "ua"),
        ]
        choices += [
            [(costs.delete, "D", ""), *keep_edits * (fault in (None, "truncated"))],
            insertions,
        ]
    for edits in product(*choices):
        edit_costs, edit_codes, roles = zip(*edits, strict=True)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            yield sum(edit_costs), "".join(edit_codes)


def run_edit_search(kinds, costs):
    steps = [edit_search.build_row_step(*kind, costs) for kind in kinds]
    path = edit_search.find_min_cost_path(
        [*steps, edit_search.build_closing_step(costs)], START, DONE
    )
    return sum(move.cost for move in path), "".join(move.audit for move in path)


@settings(deadline=None, max_examples=150)
@given(st.lists(KINDS, max_size=3), COSTS)
def test_search_finds_min_cost_repair(kinds, costs):
    assert run_edit_search(kinds, costs) == min(enumerate_repairs(kinds, costs))


def test_search_terminates_with_many_ties():
    assert run_edit_search([("u", None)] * 301, EditCosts()) == (152, "D" + "KR" * 150)


def test_list_edits_reports_every_edit(spark):
    """KRKDDIK has the same cost but loses the lexicographic tie-break."""
    rows = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hi?"),
        (4, "assistant", "Hello."),
    ]
    rows += [(5, "user", "cut of"), (5, "user", "cut of"), (6, "assistant", "Bye.")]
    edits = list_edits(
        make_conversations_df(spark, [(1, *row) for row in rows]), EditCosts(insert=1)
    )
    assert [tuple(edit)[2:] for edit in edits.orderBy("position").collect()] == [
        (0, "system", "Be brief.", None, 0, False, "K", 0, 0, "system"),
        (None, None, "", None, 0, False, "I", 1, 1, "user"),
        (1, "assistant", "Hi?", None, 0, True, "K", 0, 2, "assistant"),
        (4, "assistant", "Hello.", None, 2, True, "R", 1, 3, "user"),
        (5, "user", "cut of", "truncated", 0, False, "D", 2, None, None),
        (5, "user", "cut of", "duplicate", 0, True, "D", 2, None, None),
        (6, "assistant", "Bye.", None, 0, False, "K", 0, 4, "assistant"),
    ]


def assert_repaired(df, rows, costs):
    grouped = group_by_conversation(rows)
    reports = [
        (conv_id, *reference_report(turns, costs)) for conv_id, turns in grouped.items()
    ]
    assert collect_rows(build_repair_report(df, costs)) == sort_rows(reports)
    assert collect_rows(repair_conversations(df, costs)) == sort_rows(
        (conv_id, turn, *message)
        for conv_id, turns in grouped.items()
        for turn, message in enumerate(
            reference_repair([row[1:] for row in turns], costs)[2]
        )
    )


@pytest.mark.parametrize(
    ("steps", "costs"), [(64, EditCosts()), (4, EditCosts(2, 3, 1, 1))]
)
def test_long_conversation_repairs_are_globally_optimal(
    spark, monkeypatch, steps, costs
):
    monkeypatch.setattr(conversation_repair, "SEARCH_STEPS", steps)
    rows = [
        row
        for conv_id in range(150)
        for row in generate_faulty_turns(conv_id, 1 + conv_id % 9)
    ]
    rows += (
        generate_faulty_turns(-1, 400)
        + generate_faulty_turns(-2, 64)
        + generate_faulty_turns(-3, 65)
    )
    rows += [(None, 1, "user", " ")] * 70 + [
        (None, 2, "system", "Late."),
        (None, 3, "u", "So?"),
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_repaired(make_conversations_df(spark, rows).repartition(3), rows, costs)


def test_splits_conversations_by_turn_count_and_byte_size(spark, monkeypatch):
    monkeypatch.setattr(dialogues, "PART_BYTES", 1000)
    rows = [(1, 0, "user", "Same.")] * 95 + [
        (2, turn, "user", "x" * 500) for turn in range(5)
    ]
    parts = dialogues.split_into_parts(
        make_conversations_df(spark, [*rows, (3, 0, "user", "x" * 5000)]), 40
    )
    assert collect_rows(
        parts.selectExpr("id.conv_id", "start", "size(turns)", "is_whole")
    ) == [
        (1, 0, 40, False),
        (1, 40, 40, False),
        (1, 80, 15, False),
        (2, 0, 2, False),
        (2, 2, 2, False),
        (2, 4, 1, False),
        (3, 0, 1, True),
    ]


def test_repairs_edge_case_rows(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, None, "No role."),
        (2, None, "user", "No turn."),
        (2, 7, "", "😀!"),
    ]
    rows += [
        (None, 1, "user", "B."),
        (None, 1, "user", "A."),
        *[(None, 2, "agent", "Yes.")] * 2,
    ]
    rows += [
        (3, 0, "user", EDGE_CASE_TEXTS[-1] + "."),
        (3, 2**40, "user", EDGE_CASE_TEXTS[-1] + "!"),
    ]
    assert_repaired(
        with_clashing_columns(make_conversations_df(spark, rows)), rows, EditCosts()
    )
    assert_repaired(make_conversations_df(spark, []), [], EditCosts())


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="cost"):
        EditCosts(insert=0)
