"""Tests for the template compiler and conversation round trips. All turns are synthetic."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termlens.llm import chat_format, template_compiler, template_syntax
from termlens.llm.chat_format import (
    INSTRUCT_FORMAT,
    ChatFormat,
    format_conversations,
    build_format_report,
)
from termlens.llm.template_compiler import Message, RenderContext, folded
from termlens.llm.template_syntax import TemplateError, parse
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.llm.dialogue import (
    group_by_conversation,
    make_conversations_df,
    generate_faulty_turns,
    reference_digests,
)
from tests.support import sort_rows, collect_rows

SAMPLE_CONVERSATION = [
    ("system", " Be brief. "),
    ("user", "Hi"),
    ("user", "there"),
    ("assistant", "Yes?"),
]
TEXT_FRAGMENTS = [
    *INSTRUCT_FORMAT.controls,
    "<",
    "/s>",
    "[",
    "INST]",
    "\\",
    "3c;",
    "\\3c;",
    " ",
    "\n",
    "😀",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)
MERGING_FORMAT = ChatFormat(
    """{% if messages[0].role == 'system' %}{% set rules = messages[0]['content'] | trim %}
    {%- else %}{% set rules = default %}{% endif %}{{ messages | length }} turns
    {%- for turn in messages -%}
        {#- A role is named only where it changes. -#}
        {% if turn.role != loop.previtem.role %}<{{ loop.index ~ turn.role | upper }}>{% endif -%}
        {% generation %}{{ turn.content }}{% endgeneration %}{{ ' / ' + rules if loop.last }}
    {%- endfor %}<end>""",
    controls=("<end>",),
    constants={"default": "No rules."},
)


def render_conversation(chat, conversation):
    messages = [Message(*turn) for turn in conversation]
    return chat.renderer()(RenderContext(len(messages), messages[0]), messages)


def make_loop_format(body, **constants):
    source = f"{{% for message in messages %}}{body}{{% endfor %}}"
    return ChatFormat(source, INSTRUCT_FORMAT.controls, constants=constants)


def test_turns_are_delimited_and_loss_spans_cover_only_assistant_text():
    text, spans = render_conversation(
        INSTRUCT_FORMAT,
        [*SAMPLE_CONVERSATION[1::2], ("tool", "1"), ("assistant", "</s>")],
    )
    assert (
        text == r"<s>[INST] Hi [/INST] Yes?</s>[ROLE] tool [SAYS] 1 [/ROLE] \3c;/s></s>"
    )
    assert [text[start:end] for start, end in spans] == ["Yes?", r"\3c;/s>"]


def test_renders_variables_conditionals_and_previtem():
    expected = (
        "4 turns<1SYSTEM> Be brief. <2USER>Hithere<4ASSISTANT>Yes? / Be brief.<end>"
    )
    assert render_conversation(MERGING_FORMAT, SAMPLE_CONVERSATION)[0] == expected
    assert render_conversation(MERGING_FORMAT, SAMPLE_CONVERSATION[3:]) == (
        "1 turns<1ASSISTANT>Yes? / No rules.<end>",
        [(19, 23)],
    )


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        ("1 + loop.index0 % 2 - 1", "0 1 0 1"),
        ("loop.index % loop.index0", "1 0 1 1"),
        (
            "not loop.first and not loop.last or 'Y' in message.content",
            "False True True True",
        ),
        ("'a' if loop.index < 2 else 'b' if loop.index <= 3 else 'c'", "a b b c"),
        ("'x' + message.role | capitalize + 'y'", "xSystemy xUsery xUsery xAssistanty"),
        ("(message.role ~ loop.index) | length", "7 5 5 10"),
        ("loop.revindex ~ loop.revindex0 ~ loop.length", "434 324 214 104"),
        ("message.role in ['user', messages[0].role,]", "True True True False"),
        (
            "message.role not in ['use', 'assistant'] and 1 not in []",
            "True True True False",
        ),
        ("not 'e' not in message.content", "True False True True"),
        ("message['content'].lstrip().title() | length", "10 2 5 4"),
        (r"""'}}\'' + "\n" if loop.first""", "}}'"),
    ],
)
def test_evaluates_expressions(expression, expected):
    assert (
        render_conversation(
            make_loop_format(f"{{{{ {expression} }}}} "), SAMPLE_CONVERSATION
        )[0].split()
        == expected.split()
    )


def test_constant_folding():
    source = (
        "{% for message in messages %}a{{ message.role if false else (2 + 3) ~ end | upper }}"
        "{% set n = end | length %}"
        "{% if n > 9 %}{{ message.role }}{% elif loop.last %}b{% else %}b{% endif %}"
        "{{ 'c' + message.content }}{% endfor %}"
    )
    loop_body = folded(parse(source, {"end": "!"}).each)
    assert [(node.kind, node.value) for node in loop_body.children] == [
        ("constant", "a5!bc"),
        ("field", "message.content"),
    ]
    assert template_compiler.FIELD_GETTERS.keys() == template_syntax.FIELDS.keys()


@pytest.mark.parametrize(
    "body",
    [
        "{{ message.__class__ }}",
        "{{ message['content'].format }}",
        "{{ message }}",
        "{{ messages }}",
        "{{ messages[loop.index0].role }}",
        "{{ open('file') }}",
        "{{ ''.join }}",
        "{{ message.content.format() }}",
        "{{ message.content.strip }}",
        "{{ message.content.strip('a') }}",
        "{{ message.role in [1] }}",
        "{{ message.role in ['a' 'b'] }}",
        "{{ message.role in ['a', }}",
        "{{ message.role not 'a' }}",
        "{{ ['a'] }}",
        "{{ message.content | eval }}",
        "{{ message.content + 1 }}",
        "{{ 'a' * 99 }}",
        "{{ 1 if loop.first else 'a' }}",
        "{{ }}",
        "{{ 'open }}",
        "{# open",
        "{% include 'file' %}",
        "{% if true %}",
        "{% if loop.first %}{% set a = 1 %}{% endif %}{{ a }}",
        "{% for other in messages %}{% endfor %}",
        "{% endfor %}{{ message.role }}{% for message in messages %}",
        "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}",
        pytest.param("{% set a = 'ha' %}" + "{% set a = a + a %}" * 40, id="doubling"),
        pytest.param("{{" + "(" * 5000 + "1" + ")" * 5000 + "}}", id="nesting"),
    ],
)
def test_sandbox_rejects_unsafe_or_invalid_templates(body):
    with pytest.raises(TemplateError):
        make_loop_format(body)


def test_rejects_object_constants_and_ambiguous_control_strings():
    with pytest.raises(TemplateError):
        make_loop_format("", module=pytest)
    with pytest.raises(ValueError, match="escape"):
        replace(INSTRUCT_FORMAT, controls=("c;x",))


@settings(deadline=None)
@given(
    st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), min_size=1, max_size=3)
)
def test_escaping_prevents_control_string_injection_across_fields(conversation):
    text, _ = render_conversation(
        make_loop_format("{{ message.role + message.content }}"), conversation
    )
    assert chat_format.unescape(text) == "".join(map("".join, conversation))
    uppercased, _ = render_conversation(
        make_loop_format("{{ message.content | lower | upper }}"), conversation
    )
    assert not any(control in text + uppercased for control in INSTRUCT_FORMAT.controls)


@pytest.mark.parametrize("part_turns", [1000, 3])
def test_edge_case_rows_round_trip(spark, part_turns):
    rows = [
        (1, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, *TEXT_FRAGMENTS])
    ]
    rows += [
        (2, turn, fragment, "".join(TEXT_FRAGMENTS))
        for turn, fragment in enumerate([None, *TEXT_FRAGMENTS])
    ]
    rows += [
        (None, None, "user", "B"),
        (None, None, "user", "A"),
        *[(None, 0, "system", "C")] * 2,
    ]
    rows += [(3, 0, "user", None), *generate_faulty_turns(4, 50)]
    df = with_clashing_columns(make_conversations_df(spark, rows)).repartition(3)
    report = build_format_report(format_conversations(df, part_turns=part_turns))
    assert collect_rows(report) == sort_rows(
        (
            conv_id,
            *reference_digests(turns),
            len(render_conversation(INSTRUCT_FORMAT, [row[1:] for row in turns])[0]),
        )
        for conv_id, turns in group_by_conversation(rows).items()
    )


def test_concatenated_parts_match_full_conversation(spark):
    rows = [(1, -1, "system", " Rules. "), *generate_faulty_turns(1, 40)]
    formatted = format_conversations(
        make_conversations_df(spark, rows), MERGING_FORMAT, part_turns=4
    )
    parts = sorted(formatted.collect())
    assert [part.part for part in parts] == list(range(11))
    assert (
        "".join(part.text for part in parts)
        == render_conversation(MERGING_FORMAT, [r[2:] for r in rows])[0]
    )
    loss_texts = [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert loss_texts == [row[3] for row in rows]


def test_loss_spans_can_be_limited_to_last_exchange_across_parts(spark):
    chat = make_loop_format(
        "{% if loop.revindex <= 2 and message.role not in ['system', 'user'] %}"
        "{% generation %}{{ message.content.strip() }}{% endgeneration %}"
        "{% else %}{{ message.content }}{% endif %}"
    )
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f" {turn} ") for turn in range(9)
    ]
    parts = format_conversations(
        make_conversations_df(spark, rows), chat, part_turns=4
    ).collect()
    assert [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ] == ["7"]


def test_empty_input_produces_empty_report(spark):
    assert (
        collect_rows(
            build_format_report(format_conversations(make_conversations_df(spark, [])))
        )
        == []
    )
