"""Validation of JSONL input lines. The malformed lines are synthetic test data."""

import pytest

from termlens.plans import tables
from termlens.plans.ingest import BadLineError, audit_delivery, ingest
from termlens.sources.deliveries import Delivery, write_delivery
from termlens.sources.jsonl import (
    CREDIT_FEED,
    LYRIC_FEED,
    get_valid_records,
    classify_lines,
)
from tests import samples
from tests.support import get_executed_plan, make_df, sort_rows, collect_rows

VALID_LYRICS = {
    "{}": (None, None),
    ' {"lyrics" : "" , "lyricid" : ""}\r': ("", ""),
    '{"lyricid": 17,\r"lyrics": null}': ("17", None),
    '{"lyricid": -5, "lyrics": "a\\nb \\u00e9\\ud83d\\ude00"}': ("-5", "a\nb é😀"),
    '{"lyricid": 123456789012345678901234567890}': (
        "123456789012345678901234567890",
        None,
    ),
    '{"lyricid": 1' + "0" * 50 + "}": ("1" + "0" * 50, None),
    '{"lyricid": "null", "lyrics": "null"}': ("null", "null"),
    '{"LYRICID": 1.5, "origin": {"lyricid": "x", "lyrics": 3}}': (None, None),
    '{"lyricid": "a", "seal": "wax", "records": 3, "unparsed": 1}': ("a", None),
}
INVALID_LYRICS = [
    "# end of batch",
    '{"lyricid": "cut',
    '{"lyricid": "a"} trailing',
    '{"lyricid": "a"}{"lyricid": "b"}',
    '{"lyricid": "a"},{"lyricid": "b"}',
    '{"lyricid": "a"}]}',
    '{}], "records": [{"lyricid": "a"}',
    '{"lyricid": "a",}',
    "{'lyricid': 'a'}",
    '[{"lyricid": "a"}]',
    "null",
    "17",
    '{"lyricid": 1.0}',
    '{"lyricid": 1e2}',
    '{"lyricid": 017}',
    '{"lyricid": true}',
    '{"lyricid": ["a"]}',
    '{"lyrics": 5}',
    '{"lyrics": {"text": "a"}}',
    '{"lyrics": "raw\ttab"}',
    '{"other": NaN}',
    " ",
]
BLANK_LINES = ["", "  ", "\t\r"]
VALID_CREDITS = {
    '{"artists": []}': ([], None),
    '{"artists": null, "artist": {}}': (None, (None,)),
    '{"artists": [null, {"artistname": null}, {"artistname": "\\u00c9", "born": 1}]}': (
        [None, (None,), ("É",)],
        None,
    ),
}
INVALID_CREDITS = [
    '{"artist": "bare"}',
    '{"artist": ""}',
    '{"artist": []}',
    '{"artist": {"artistname": 2}}',
    '{"artists": "bare"}',
    '{"artists": ["bare"]}',
    '{"artists": [[]]}',
    '{"artists": {"artistname": "a"}}',
    '{"artists": [{"artistname": "a"}, {"artistname": false}]}',
    '{"artists": [], "artist": "unused but wrong"}',
]


def _classify_and_collect(spark, feed, lines, *fields):
    classified_df = classify_lines(
        make_df(spark, "raw_line string", [(line,) for line in lines]), feed
    )
    return {
        row[0]: row[1:]
        for row in classified_df.select("raw_line", "verdict", *fields).collect()
    }


def test_classifies_lyric_lines(spark):
    expected = {line: ("good", *fields) for line, fields in VALID_LYRICS.items()}
    expected |= dict.fromkeys(INVALID_LYRICS, ("bad", None, None))
    expected |= dict.fromkeys(BLANK_LINES, ("blank", None, None))
    assert (
        _classify_and_collect(spark, LYRIC_FEED, expected, "lyricid", "lyrics")
        == expected
    )


def test_classifies_credit_lines(spark):
    expected = {line: ("good", *fields) for line, fields in VALID_CREDITS.items()}
    expected |= dict.fromkeys(INVALID_CREDITS, ("bad", None, None))
    assert (
        _classify_and_collect(spark, CREDIT_FEED, expected, "artists", "artist")
        == expected
    )


def test_lines_round_trip_through_plain_and_gzipped_files(spark, tmp_path):
    lines = [*VALID_LYRICS, *INVALID_LYRICS, *BLANK_LINES]
    raw_df = make_df(
        spark, "raw_lyrics", [(n, f"file-{n}", line) for n, line in enumerate(lines)]
    )
    write_delivery(raw_df, str(tmp_path))
    assert {path.suffix for path in tmp_path.rglob("part-*")} == {".txt", ".gz"}
    loaded_df = Delivery.at(spark, str(tmp_path)).lines(spark)
    assert collect_rows(loaded_df, "raw_line") == sort_rows((line,) for line in lines)
    assert (
        get_executed_plan(get_valid_records(loaded_df, LYRIC_FEED)).count("from_json")
        == 1
    )


def test_bad_lines_are_quarantined_or_raise_in_strict_mode(spark, store, tmp_path):
    def make_lines_df(name, rows):
        files = samples.write_lyric_files(tmp_path / name, rows, ["not json", ""])
        return Delivery.at(spark, files).lines(spark)

    assert (
        collect_rows(ingest(store, make_lines_df("first", samples.LYRICS), LYRIC_FEED))
        == samples.LYRICS
    )
    assert collect_rows(store.read(tables.BAD_LYRIC_LINES)) == [("a.jsonl", "not json")]
    with pytest.raises(BadLineError, match="not json"):
        ingest(
            store, make_lines_df("second", [("other", "text")]), LYRIC_FEED, strict=True
        )
    assert collect_rows(store.reopen().read(tables.LYRICS)) == samples.LYRICS


def test_audit_reports_and_stores_bad_lines(spark, store):
    lines = make_df(
        spark, "raw_lyrics", [(1, "f", "{}"), (2, "f", "oops"), (3, "g", "")]
    )
    report = audit_delivery(store, {LYRIC_FEED: lines})
    assert collect_rows(report) == [
        ("lyrics", "f", 2, 1, 0, 1, 1, 1, 2, False),
        ("lyrics", "g", 1, 0, 1, 0, 0, 0, None, True),
    ]
    assert collect_rows(store.read(tables.DELIVERY_FAULTS)) == [
        ("lyrics", "f", 2, "oops")
    ]
