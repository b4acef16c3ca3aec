"""Compile a template's syntax tree into Python closures that render conversations.

Constant folding runs first. The resulting constants are the template's own text and are emitted
verbatim. Values that depend on the conversation are escaped on output, after all filters, so
message text cannot inject a marker. It can only complete a partial marker in the template's text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, chain, groupby
from operator import attrgetter
from typing import Any, NamedTuple

from termlens.llm.template_syntax import Node, Tree, constant, node


class Message(NamedTuple):
    """One turn of a conversation."""

    role: str = ""
    content: str = ""


@dataclass(slots=True)
class RenderContext:
    """Rendering state and output buffer for a conversation of ``size`` messages.

    Rendering can start at any ``index``, given the ``previous`` and first (``opening``) messages.
    """

    size: int
    opening: Message
    index: int = 0
    previous: Message = field(default_factory=Message)
    message: Message = field(default_factory=Message)
    pieces: list[str] = field(default_factory=list)
    generated: list[tuple[int, int]] = field(default_factory=list)


Closure = Callable[[RenderContext], Any]
Renderer = Callable[
    [RenderContext, Sequence[Message]], tuple[str, list[tuple[int, int]]]
]

FIELD_GETTERS: dict[str, Closure] = {
    "messages": lambda ctx: range(ctx.size),
    "messages.0.role": attrgetter("opening.role"),
    "messages.0.content": attrgetter("opening.content"),
    "message.role": attrgetter("message.role"),
    "message.content": attrgetter("message.content"),
    "loop.previtem.role": attrgetter("previous.role"),
    "loop.previtem.content": attrgetter("previous.content"),
    "loop.index0": attrgetter("index"),
    "loop.index": lambda ctx: ctx.index + 1,
    "loop.revindex0": lambda ctx: ctx.size - ctx.index - 1,
    "loop.revindex": lambda ctx: ctx.size - ctx.index,
    "loop.length": attrgetter("size"),
    "loop.first": lambda ctx: ctx.index == 0,
    "loop.last": lambda ctx: ctx.index + 1 == ctx.size,
}


def _is_constant(tree: Node) -> bool:
    return tree.kind == "constant"


def _fold_constants(children: Sequence[Node]) -> Node:
    flattened = chain(
        *(child.children if child.kind == "join" else [child] for child in children)
    )
    parts = []
    for is_constant, group in groupby(flattened, _is_constant):
        if not is_constant:
            parts += group
        elif text := "".join(part.value for part in group):
            parts.append(constant(text))
    if len(parts) > 1:
        return node("join", str, *parts)
    return parts[0] if parts else constant("")


def folded(tree: Node) -> Node:
    """Fold constant calls, eliminate dead branches and merge adjacent string constants."""
    children = list(map(folded, tree.children))
    if tree.kind == "join":
        return _fold_constants(children)
    if tree.kind == "call" and all(map(_is_constant, children)):
        return constant(tree.value(*(child.value for child in children)))
    if tree.kind == "choice":
        condition, if_true, if_false = children
        if _is_constant(condition):
            return if_true if condition.value else if_false
        if if_true == if_false:
            return if_true
    return node(tree.kind, tree.type, *children, value=tree.value)


def _compile_branch(condition: Closure, if_true: Closure, if_false: Closure) -> Closure:
    return lambda ctx: if_true(ctx) if condition(ctx) else if_false(ctx)


def _compile_expression(tree: Node) -> Closure:
    """Compile an expression into a closure that evaluates it."""
    value = tree.value
    operands = list(map(_compile_expression, tree.children))
    if tree.kind == "constant":
        return lambda _: value
    if tree.kind == "field":
        return FIELD_GETTERS[value]
    if tree.kind == "choice":
        return _compile_branch(*operands)
    if tree.kind == "join":
        return lambda ctx: "".join([operand(ctx) for operand in operands])
    return lambda ctx: value(*[operand(ctx) for operand in operands])


def _compile_writer(tree: Node, escape: Callable[[str], str]) -> Closure:
    """Compile a node into a closure that appends its text to the output buffer."""
    if tree.kind == "constant":
        text = tree.value
        return lambda ctx: ctx.pieces.append(text)
    if tree.kind in ("field", "call"):
        evaluate = _compile_expression(tree)
        return lambda ctx: ctx.pieces.append(escape(evaluate(ctx)))
    if tree.kind == "choice":
        condition, *branches = tree.children
        return _compile_branch(
            _compile_expression(condition),
            *(_compile_writer(branch, escape) for branch in branches),
        )
    writers = [_compile_writer(child, escape) for child in tree.children]

    def write_all(ctx: RenderContext) -> None:
        for write in writers:
            write(ctx)

    def write_generation_block(ctx: RenderContext) -> None:
        start = len(ctx.pieces)
        write_all(ctx)
        ctx.generated.append((start, len(ctx.pieces)))

    return write_generation_block if tree.kind == "generation" else write_all


def compile_tree(tree: Tree, escape: Callable[[str], str]) -> Renderer:
    """Build a renderer that returns the text and generation spans of consecutive messages.

    The template's prefix is emitted with a conversation's first message and its suffix with the
    last, so separately rendered chunks concatenate to the text of the full conversation.
    """
    write_prefix, write_message, write_suffix = (
        _compile_writer(folded(part), escape) for part in tree
    )

    def render(
        ctx: RenderContext, messages: Sequence[Message]
    ) -> tuple[str, list[tuple[int, int]]]:
        if ctx.index == 0:
            write_prefix(ctx)
        for message in messages:
            ctx.message = message
            write_message(ctx)
            ctx.index, ctx.previous = ctx.index + 1, message
        if ctx.index == ctx.size:
            write_suffix(ctx)
        offsets = list(accumulate(map(len, ctx.pieces), initial=0))
        return "".join(ctx.pieces), [
            (offsets[start], offsets[stop]) for start, stop in ctx.generated
        ]

    return render
