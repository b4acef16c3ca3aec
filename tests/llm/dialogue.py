"""Synthetic test conversations and a pure-Python reference implementation of their repair."""

import hashlib
import random
from itertools import pairwise

from termlens.llm.edit_search import DEFAULT_COSTS
from tests.support import make_df

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "assistant", "system", "tool"]


def make_conversations_df(spark, rows):
    """Build a DataFrame from (conv_id, turn, role, text) tuples."""
    return make_df(spark, TURN_SCHEMA, rows)


def generate_faulty_turns(conv_id, length):
    """Generate a conversation with mostly alternating roles, turn gaps and every fault type."""
    rng, rows = random.Random(conv_id), []
    for i, turn in enumerate(sorted(rng.sample(range(2 * length), length))):
        role = rng.choice(ROLES) if rng.random() < 0.3 else ROLES[i % 2]
        texts = [
            f"Turn {turn}.",
            f"Is it {turn}? \n",
            f"cut at {turn}",
            " \t",
            "Again!",
            "again",
        ]
        rows.append((conv_id, turn, role, rng.choices(texts, [8, 2, 1, 1, 1, 1])[0]))
    return rows


def group_by_conversation(rows):
    """Return sorted (turn, role, text) rows per conversation. Null roles and texts become empty."""
    grouped = {}
    for conv_id, turn, role, text in rows:
        grouped.setdefault(conv_id, []).append((turn, role or "", text or ""))
    return {
        conv_id: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for conv_id, turns in grouped.items()
    }


def sha256(text):
    """Return the SHA-256 hex digest of a text."""
    return hashlib.sha256(text.encode()).hexdigest()


def reference_faults(messages):
    """Yield the first matching fault, or None, for each (role, text) message."""
    for i, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        has_fault = {"blank": not last_char, "duplicate": (role, text) in messages[:i]}
        has_fault["truncated"] = last_char not in ".!?"
        yield next((fault for fault in has_fault if has_fault[fault]), None)


def reference_repair(messages, costs=DEFAULT_COSTS):
    """Return the cheapest repair as (cost, audit, rows), by dynamic programming on the last role."""
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}

    def extend_repairs(repairs, edits):
        for last_role, (cost, audit, rows) in repairs.items():
            for edit_cost, edit, role, text in edits:
                if role is None:
                    yield last_role, (cost + edit_cost, audit + edit, rows)
                elif role and role[0] in transitions[last_role]:
                    yield role[0], (
                        cost + edit_cost,
                        audit + edit,
                        (*rows, (role, text)),
                    )

    insertion = [
        (0, "", None, None),
        *((costs.insert, "I", role, "") for role in ROLES[:2]),
    ]
    choices = [insertion] * 3
    for (role, text), fault in zip(messages, reference_faults(messages), strict=True):
        edits, penalty = [(costs.delete, "D", None, None)], costs.truncated * (
            fault == "truncated"
        )
        if fault not in ("blank", "duplicate"):
            edits += [
                (penalty + costs.rerole, "R", new_role, text) for new_role in ROLES[:2]
            ]
            edits.append((penalty, "K", role, text))
        choices += [edits, *[insertion] * 3]
    repairs = {"": (0, "", ())}
    for edits in choices:
        repairs = dict(sorted(extend_repairs(repairs, edits), reverse=True))
    return min(
        repair for last_role, repair in repairs.items() if last_role in ("", "a")
    )


def reference_report(rows, costs=DEFAULT_COSTS):
    """Compute the expected repair report metrics for one conversation's sorted rows."""
    messages = [row[1:] for row in rows]
    turns = {row[0] for row in rows} - {None}
    faults, (cost, audit, repaired) = list(
        reference_faults(messages)
    ), reference_repair(messages, costs)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(messages)
        ),
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired))),
    )


def reference_digests(rows):
    """Compute the expected format report counts and digests for one conversation's sorted rows."""
    loss_text = "".join(text for _, role, text in rows if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for _, role, text in rows)
    return len(rows), sha256(transcript), len(loss_text), sha256(loss_text)
