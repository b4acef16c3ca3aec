"""Render conversations as training text with loss spans.

A chat format consists of a template and the tokenizer's control strings. In roles and message
text, backslashes and the first character of each control string are escaped as a backslash, the
hexadecimal code point and a semicolon: ``</s>`` becomes ``\\3c;/s>``. A partial control string at
the end of the input is escaped the same way, since the text that follows could complete it.
"""

import re
import string
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    length,
    lit,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from termlens.llm.dialogues import split_into_parts, aggregate_by_conversation
from termlens.llm.template_compiler import (
    Message,
    Renderer,
    RenderContext,
    compile_tree,
)
from termlens.llm.template_syntax import parse

MAX_TURNS_PER_PART = 1024
ESCAPE_PATTERN = re.compile(r"\\([0-9a-f]+);")
FORMATTED_SCHEMA = "text string, loss_spans array<struct<start: bigint, end: bigint>>"
PARSED_SCHEMA = "turns array<struct<role: string, text: string>>, loss_text string"


@dataclass(frozen=True)
class ChatFormat:
    """Chat template configuration, validated on construction so errors surface before any job runs.

    Attributes:
        template: Template source, in the language defined by ``template_syntax``.
        controls: Control strings that only the template itself may emit.
        turn_pattern: Regex matching one rendered turn, used by ``parse_conversations``. The last
            matched group is the text. The role comes from the ``role`` group, falling back to the
            name of the last matched group.
        constants: Named values available to the template.
    """

    template: str
    controls: tuple[str, ...]
    turn_pattern: str | None = None
    constants: Mapping[str, str | int | bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for control in self.controls:
            if "\\" in control or control[:1] in ("", ";", *string.hexdigits.lower()):
                raise ValueError(
                    f"the control string {control!r} could overlap an escape"
                )
        self.renderer()

    def escaper(self) -> Callable[[str], str]:
        """Return a function that escapes control strings in text."""
        prefixes = {
            control[:end] for control in self.controls for end in range(1, len(control))
        }
        lookaheads = [
            (control[0], re.escape(control[1:])) for control in (*self.controls, "\\")
        ]
        lookaheads += [
            (prefix[0], re.escape(prefix[1:]) + r"\Z") for prefix in sorted(prefixes)
        ]
        pattern = re.compile(
            "|".join(f"{re.escape(first)}(?={rest})" for first, rest in lookaheads)
        )
        return partial(pattern.sub, lambda match: f"\\{ord(match[0]):x};")

    def renderer(self) -> Renderer:
        """Compile the template into a renderer."""
        return compile_tree(parse(self.template, self.constants), self.escaper())


INSTRUCT_FORMAT = ChatFormat(
    template="""
        {{- bos_token }}
        {%- for message in messages %}
            {%- if message.role == 'system' %}
                {{- '[SYSTEM] ' + message.content + ' [/SYSTEM]' }}
            {%- elif message.role == 'user' %}
                {{- '[INST] ' + message.content + ' [/INST]' }}
            {%- elif message.role == 'assistant' %}
                {{- ' ' }}{% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
            {%- else %}
                {{- '[ROLE] ' + message.role + ' [SAYS] ' + message.content + ' [/ROLE]' }}
            {%- endif %}
        {%- endfor -%}
    """,
    controls=tuple(
        "<s> </s> [SYSTEM] [/SYSTEM] [INST] [/INST] [ROLE] [SAYS] [/ROLE]".split()
    ),
    turn_pattern=(
        r"\[SYSTEM] (?P<system>.*?) \[/SYSTEM]|\[INST] (?P<user>.*?) \[/INST]"
        r"|\[ROLE] (?P<role>.*?) \[SAYS] (?P<text>.*?) \[/ROLE]| (?P<assistant>.*?)</s>"
    ),
    constants={"bos_token": "<s>", "eos_token": "</s>"},
)


def unescape(text: str) -> str:
    """Decode the escape sequences in a role or message text."""
    return ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _to_message(turn: dict | None) -> Message:
    return Message(turn["role"], turn["text"]) if turn else Message()


def _render_parts(parts: list[dict], chat: ChatFormat) -> Iterator[tuple]:
    render = chat.renderer()
    for part in parts:
        first_message = _to_message(part["opening"])
        previous_message = _to_message(part["previous"])
        context = RenderContext(
            part["size"], first_message, part["start"], previous_message
        )
        yield render(context, list(map(_to_message, part["turns"])))


def _parse_parts(parts: list[dict], turn: re.Pattern) -> Iterator[tuple]:
    for part in parts:
        text = part["text"]
        turns = [
            (unescape(_extract_role(match)), unescape(match[match.lastgroup]))
            for match in turn.finditer(text)
        ]
        loss_segments = (
            text[span["start"] : span["end"]] for span in part["loss_spans"]
        )
        yield turns, "".join(map(unescape, loss_segments))


def _extract_role(turn: re.Match) -> str:
    explicit_role = turn.groupdict().get("role")
    return turn.lastgroup if explicit_role is None else explicit_role


def _with_results(
    parts: DataFrame,
    input_cols: list[str],
    batch_fn: Callable[[list[dict]], Iterator],
    schema: str,
) -> DataFrame:
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def process_batch(rows: pa.Array) -> pa.Array:
        return pa.array(list(batch_fn(rows.to_pylist())), arrow_type)

    result = process_batch(struct(*input_cols))
    return parts.withColumns({name: result[name] for name in result_type.names})


def format_conversations(
    turns: DataFrame,
    chat: ChatFormat = INSTRUCT_FORMAT,
    *,
    part_turns: int = MAX_TURNS_PER_PART,
    key: str = "conv_id",
) -> DataFrame:
    """Render each conversation as ``text`` with ``loss_spans``.

    Spans are zero-based, end-exclusive character offsets. A conversation of up to ``part_turns``
    turns and 16 MB produces one row with ``is_whole`` set. Longer ones are rendered across multiple
    tasks, with one row per ``part``, numbered from 0. The parts concatenate to the full text, and
    each part's spans are relative to its own text.

    Turns are ordered by turn number (nulls first), then by role and text. Null roles and texts are
    treated as empty, and a null ``key`` is a valid grouping key. Duplicate rows count as separate
    turns, and text is never truncated. Other columns are ignored, and empty input returns no rows.
    """
    input_cols = ["size", "opening", "start", "previous", "turns"]
    parts = split_into_parts(turns, part_turns, key)
    rendered_df = _with_results(
        parts, input_cols, partial(_render_parts, chat=chat), FORMATTED_SCHEMA
    )
    return rendered_df.select("id.*", "part", "is_whole", "text", "loss_spans")


def parse_conversations(
    formatted_df: DataFrame, chat: ChatFormat = INSTRUCT_FORMAT
) -> DataFrame:
    """Add the ``turns`` parsed from each rendered text and the ``loss_text`` covered by its spans.

    Both are unescaped and derived only from the rendered output, so they reflect the model's input.
    """
    if chat.turn_pattern is None:
        raise ValueError("reading a format back takes its turn_pattern")
    parse_batch = partial(_parse_parts, turn=re.compile(chat.turn_pattern, re.DOTALL))
    return _with_results(
        formatted_df, ["text", "loss_spans"], parse_batch, PARSED_SCHEMA
    )


def build_format_report(
    formatted_df: DataFrame, chat: ChatFormat = INSTRUCT_FORMAT, *, key: str = "conv_id"
) -> DataFrame:
    """Summarize ``parse_conversations`` output per conversation, to reconcile with the source rows.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a line feed.
    ``loss_sha256`` hashes the ``loss_chars`` characters in the loss spans, out of
    ``formatted_chars`` in total.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    sum_exprs = {
        "n_turns": size("turns"),
        "loss_chars": length("loss_text"),
        "formatted_chars": length("text"),
    }
    digest_exprs = {
        "turns_sha256": array_join(lines, ""),
        "loss_sha256": col("loss_text"),
    }
    parts = parse_conversations(formatted_df, chat).withColumn("id", struct(key))
    return aggregate_by_conversation(parts, sum_exprs, {}, digest_exprs).select(
        key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"
    )
