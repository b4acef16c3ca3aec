"""Parser and syntax tree for the chat template language.

A template is text with ``{{ expression }}``, ``{# comment #}`` and the following statements. A
``-`` just inside a tag's delimiters strips the adjacent whitespace.

* ``{% for message in messages %} ... {% endfor %}``, exactly once and at the top level
* ``{% if ... %} ... {% elif ... %} ... {% else %} ... {% endif %}``
* ``{% set name = ... %}``
* ``{% generation %} ... {% endgeneration %}`` around text the model is trained to generate

Expressions support strings, integers, ``true``, ``false``, ``and``, ``or``, ``not``, ``a if b else
c``, and the entries of ``FIELDS`` and ``OPERATIONS``. ``in`` and ``not in`` test membership in a
string or a list literal, and ``text.strip()`` is equivalent to ``text | strip``. The language is
sandboxed: names and types are resolved at parse time, so a template cannot access anything else,
always terminates, and cannot fail on any conversation.
"""

import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any, NamedTuple

# Fields a template can read, and their types. ``message`` stands for the loop variable.
FIELDS = {
    "messages": list,
    "messages.0.role": str,
    "messages.0.content": str,
    "message.role": str,
    "message.content": str,
    "loop.previtem.role": str,
    "loop.previtem.content": str,
    "loop.index0": int,
    "loop.index": int,
    "loop.revindex0": int,
    "loop.revindex": int,
    "loop.length": int,
    "loop.first": bool,
    "loop.last": bool,
}
_ORDERING_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
_TEXT_METHODS = ("strip", "lstrip", "rstrip", "upper", "lower", "capitalize", "title")
# Operators and filters, as (name, *operand types) -> (function, result type).
OPERATIONS = {
    **{("==", type_, type_): (operator.eq, bool) for type_ in (str, int, bool)},
    **{("!=", type_, type_): (operator.ne, bool) for type_ in (str, int, bool)},
    **{
        (symbol, int, int): (compare, bool)
        for symbol, compare in _ORDERING_OPERATORS.items()
    },
    **{("string", type_): (str, str) for type_ in (int, bool)},
    **{("length", type_): (len, int) for type_ in (str, list)},
    ("in", str, str): (lambda substring, text: substring in text, bool),
    ("+", int, int): (operator.add, int),
    ("-", int, int): (operator.sub, int),
    ("%", int, int): (
        lambda number, divisor: number % divisor if divisor else number,
        int,
    ),
    ("trim", str): (str.strip, str),
    **{(name, str): (getattr(str, name), str) for name in _TEXT_METHODS},
}
# Operators from lowest to highest precedence. Filters bind tighter than any operator.
PRECEDENCE = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "in", *_ORDERING_OPERATORS),
    ("+", "-", "~"),
    ("%",),
)
# Limits on tree size (nodes plus characters in constants) and nesting depth.
MAX_SIZE, MAX_DEPTH = 1_000_000, 100

_STRING = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
_TAG_OPEN = re.compile(r"\s*(\{[{%#])-|(\{[{%#])")
_TAG_CLOSE = {
    opener: re.compile(rf"{skipped}(?:-{closer}\s*|{closer})", re.DOTALL)
    for opener, skipped, closer in (
        ("{{", r"\s*", "}}"),
        ("{%", r"\s*", "%}"),
        ("{#", ".*?", "#}"),
    )
}
_TOKEN = re.compile(
    rf"\s*({_STRING}|\w+|[=!<>]=|[-+~%|<>=.,()\[\]])", re.DOTALL | re.ASCII
)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
TEXT = "text "
TAG_END = "the end of the tag"
END = "the end of the template"


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox."""


class Node(NamedTuple):
    """A syntax tree node.

    ``kind`` is ``constant``, ``field``, ``call``, ``choice``, ``join`` or ``generation``.
    """

    kind: str
    type: type
    value: Any
    children: tuple["Node", ...]
    size: int
    depth: int


class Tree(NamedTuple):
    """A parsed template: prefix (``before``), message loop body (``each``), suffix (``after``)."""

    before: Node
    each: Node
    after: Node


def node(kind: str, result_type: type, *children: Node, value: Any = None) -> Node:
    """Build a node, raising ``TemplateError`` if the tree exceeds the size or depth limit."""
    size = (
        1
        + sum(child.size for child in children)
        + (len(value) if type(value) is str else 0)
    )
    depth = 1 + max((child.depth for child in children), default=0)
    if size > MAX_SIZE or depth > MAX_DEPTH:
        raise TemplateError("the template is too large or nested too deeply")
    return Node(kind, result_type, value, children, size, depth)


def constant(value: str | int | bool) -> Node:
    """Build a constant node from a string, integer or boolean."""
    if type(value) not in (str, int, bool):
        raise TemplateError(f"{value!r} is no text, whole number or truth value")
    return node("constant", type(value), value=value)


def _call(name: str, *operands: Node) -> Node:
    signature = (name, *(operand.type for operand in operands))
    if signature not in OPERATIONS:
        type_names = " and ".join(operand.type.__name__ for operand in operands)
        raise TemplateError(f"there is no {name!r} for {type_names}")
    function, result_type = OPERATIONS[signature]
    return node("call", result_type, *operands, value=function)


def _as_text(value: Node) -> Node:
    return value if value.type is str else _call("string", value)


def _conditional(condition: Node, if_true: Node, if_false: Node) -> Node:
    if if_true.type is not if_false.type:
        raise TemplateError("the two sides of a condition differ in type")
    return node("choice", if_true.type, condition, if_true, if_false)


def _negate(value: Node) -> Node:
    return _conditional(value, constant(False), constant(True))


def _binary(symbol: str, left: Node, right: Node) -> Node:
    true_node = constant(True)
    false_node = constant(False)
    if symbol == "and":
        return _conditional(
            left, _conditional(right, true_node, false_node), false_node
        )
    if symbol == "or":
        return _conditional(left, true_node, _conditional(right, true_node, false_node))
    if symbol == "~" or (symbol, left.type, right.type) == ("+", str, str):
        return node("join", str, _as_text(left), _as_text(right))
    return _call(symbol, left, right)


def _tokenize(source: str) -> Iterator[str]:
    """Yield literal text prefixed with ``TEXT``, and each tag's opener, tokens and ``TAG_END``."""
    pos = 0
    while open_match := _TAG_OPEN.search(source, pos):
        yield TEXT + source[pos : open_match.start()]
        pos = open_match.end()
        tokens = [open_match[1] or open_match[2]]
        while not (close_match := _TAG_CLOSE[tokens[0]].match(source, pos)):
            if not (token_match := _TOKEN.match(source, pos)):
                raise TemplateError(
                    f"cannot read the tag at character {open_match.start()}"
                )
            tokens.append(token_match[1])
            pos = token_match.end()
        pos = close_match.end()
        if tokens[0] != "{#":
            yield from (*tokens, TAG_END)
    yield from (TEXT + source[pos:], END)


class _Parser:
    """Recursive descent parser. Variables are inlined, so the tree has no variable nodes."""

    def __init__(self, source: str, constants: Mapping[str, Any]) -> None:
        self.unread = list(_tokenize(source))[::-1]
        predefined = {**constants, "true": True, "false": False}
        self.names = {name: constant(value) for name, value in predefined.items()}
        self.roots = {"messages": "messages"}
        self.is_generating = False

    def accept(self, *tokens: str) -> str | None:
        return self.unread.pop() if self.unread[-1] in tokens else None

    def expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self.accept(token):
                raise TemplateError(
                    f"expected {token!r}, but found {self.unread[-1]!r}"
                )

    def name(self) -> str:
        if not self.unread[-1].isidentifier():
            raise TemplateError(f"expected a name, but found {self.unread[-1]!r}")
        return self.unread.pop()

    def template(self) -> Tree:
        prefix = self.block()
        outer_scope = (self.names, self.roots)
        self.expect("{%", "for")
        self.roots = self.roots | {"loop": "loop", self.name(): "message"}
        self.expect("in", "messages", TAG_END)
        loop_body = self.block()
        self.expect("{%", "endfor", TAG_END)
        self.names, self.roots = outer_scope
        suffix = self.block()
        self.expect(END)
        return Tree(prefix, loop_body, suffix)

    def block(self) -> Node:
        statement_parsers = {
            "if": self.branches,
            "set": self.assignment,
            "generation": self.generation,
        }
        parts = []
        while True:
            if self.unread[-1].startswith(TEXT):
                parts.append(constant(self.unread.pop().removeprefix(TEXT)))
            elif self.accept("{{"):
                parts.append(_as_text(self.last_expression()))
            elif self.unread[-1] == "{%" and self.unread[-2] in statement_parsers:
                self.expect("{%")
                parts.append(statement_parsers[self.name()]())
            else:
                return node("join", str, *parts)

    def assignment(self) -> Node:
        name = self.name()
        self.expect("=")
        self.names = self.names | {name: self.last_expression()}
        return constant("")

    def generation(self) -> Node:
        if self.is_generating:
            raise TemplateError("generation blocks cannot be nested")
        self.expect(TAG_END)
        self.is_generating = True
        body = self.block()
        self.is_generating = False
        self.expect("{%", "endgeneration", TAG_END)
        return node("generation", str, body)

    def branches(self) -> Node:
        condition = self.last_expression()
        outer_scope = self.names
        if_true, if_false = self.block(), constant("")
        true_scope, self.names = self.names, outer_scope
        self.expect("{%")
        if self.accept("elif"):
            if_false = self.branches()
        else:
            if self.accept("else"):
                self.expect(TAG_END)
                if_false = self.block()
                self.expect("{%")
            self.expect("endif", TAG_END)
        self.names = {
            name: (
                value
                if value is true_scope[name]
                else _conditional(condition, true_scope[name], value)
            )
            for name, value in self.names.items()
            if name in true_scope
        }
        return _conditional(condition, if_true, if_false)

    def last_expression(self) -> Node:
        value = self.expression()
        self.expect(TAG_END)
        return value

    def expression(self) -> Node:
        value = self.operation(0)
        if not self.accept("if"):
            return value
        condition = self.operation(0)
        return _conditional(
            condition, value, self.expression() if self.accept("else") else constant("")
        )

    def operation(self, level: int) -> Node:
        if level == len(PRECEDENCE):
            return self.filtered()
        if "not" in PRECEDENCE[level] and self.accept("not"):
            return _negate(self.operation(level))
        value = self.operation(level + 1)
        while True:
            if "in" in PRECEDENCE[level] and self.unread[-1] in ("in", "not"):
                value = self.membership(value, level + 1)
            elif symbol := self.accept(*PRECEDENCE[level]):
                value = _binary(symbol, value, self.operation(level + 1))
            else:
                return value

    def membership(self, value: Node, level: int) -> Node:
        is_negated = self.accept("not")
        self.expect("in")
        if self.accept("["):
            is_member = constant(False)
            while not self.accept("]"):
                is_member = _binary(
                    "or", is_member, _call("==", value, self.expression())
                )
                if self.unread[-1] != "]":
                    self.expect(",")
        else:
            is_member = _call("in", value, self.operation(level))
        return _negate(is_member) if is_negated else is_member

    def filtered(self) -> Node:
        value = self.atom()
        while symbol := self.accept("|", "."):
            value = _call(self.name(), value)
            if symbol == ".":
                self.expect("(", ")")
        return value

    def atom(self) -> Node:
        if self.accept("("):
            value = self.expression()
            self.expect(")")
            return value
        if self.unread[-1].isdigit():
            return constant(int(self.unread.pop()))
        if self.unread[-1][0] in "'\"":
            literal = self.unread.pop()[1:-1]
            return constant(
                re.sub(r"(?s)\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), literal)
            )
        name = self.name()
        if name in self.roots:
            return self.field(self.roots[name])
        if name not in self.names:
            raise TemplateError(f"{name!r} is not known here")
        return self.names[name]

    def field(self, path: str) -> Node:
        while FIELDS.get(path) is not str and (accessor := self.accept(".", "[")):
            if accessor == ".":
                path += f".{self.name()}"
            else:
                path += f".{self.atom().value}"
                self.expect("]")
        if path not in FIELDS:
            raise TemplateError(f"a template cannot read {path}")
        return node("field", FIELDS[path], value=path)


def parse(source: str, constants: Mapping[str, str | int | bool]) -> Tree:
    """Parse a template into a syntax tree, with ``constants`` as predefined variables."""
    try:
        return _Parser(source, constants).template()
    except RecursionError as error:
        raise TemplateError("the template is nested too deeply") from error
