"""Shared test data. All texts, names and malformed lines are synthetic."""

import gzip
import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from termlens.settings import Settings
from tests.support import make_credit

# With the default settings, every term in the six lyrics below would be a stop term.
SMALL_LISTS = Settings(stop_k=1, top_k=2, min_total=3)

LYRICS = [
    ("L1", "Love, love LOVE!\nthe night the night"),
    ("L2", "the love the fire 123 fire"),
    ("L3", "'Cause the night... don't"),
    ("L4", "the the rain"),
    ("L5", "!!! 42"),
    ("L6", "rain"),
]
CREDITS = [
    ("L1", None, {"artistname": "Ann"}),
    make_credit("L2", "ANN", "Bób"),
    ("L2", None, {"artistname": "ann"}),
    (*make_credit("L3", "Bób"), {"artistname": "Ignored"}),
    ("L4",),
    ("L5", None, {"artistname": "Cy"}),
    ("L6", [], {"artistname": "Ann"}),
    ("L9", None, {"artistname": "Dee"}),
]

EARLY = datetime(2024, 1, 31, 23, 59, 59)
LATE = datetime(2025, 1, 20)
EDGE_CASE_ROWS = {
    "lyrics": [
        *[(lyricid, text, EARLY) for lyricid, text in LYRICS],
        ("L1", LYRICS[0][1], None),
        ("L1", 'İZ ΟΔΟΣ a\tb c\r\nd café the:end say"so back\\slash a b', None),
        (None, "nobody sings this this", EARLY),
        ("", "the empty id sings", EARLY),
        ("L7", None, EARLY),
        ("L7", "", EARLY),
        ("L8", "la " * 300 + "x" * 3000, EARLY),
        ("L8 ", "solo", EARLY),
    ],
    "credits": [
        *CREDITS,
        make_credit("", "東京", None, " Padded "),
        make_credit(None, "No Id"),
        ("L8", [None, {"artistname": 'O"Quote/Slash'}]),
        make_credit("L8 ", "One Word", "ONE WORD"),
    ],
    "lyric_updates": [
        (-1, "L2", "fire and rain", None, LATE),
        (-1, "L2", "fire and rain", None, LATE),
        (-2, "L2", "loses the tie", False, LATE),
        (-3, "L3", "withdrawn with a text", True, LATE),
        (-4, "unknown", None, True, LATE),
        (-5, None, "has no id", False, LATE),
        (-6, "L9", "dee at last", False, LATE),
        (-7, "L4", None, False, LATE),
    ],
    "credit_updates": [
        make_credit("L2", "Cy", "Ann"),
        make_credit("L6", "Newcomer"),
        make_credit(None, "X"),
    ],
    "lookup_requests": [
        (-1, "ANN", None, LATE),
        (-1, "ANN", None, LATE),
        (-2, "Bób", "two_gram_count_mode", LATE),
        (-3, "", "single_word_count_mode", LATE),
        (-4, None, None, LATE),
        (-5, " ann", "no_such_mode", LATE),
        (-6, "ΟΔΟΣ", None, LATE),
        (-7, "BB", "two_gram_tfidf_mode", LATE),
        (-8, "z" * 2000, None, LATE),
        (-9, "cy", None, LATE),
    ],
    "raw_lyrics": [
        (-1, "odd.jsonl", '{"lyrics": "cut off'),
        (-2, "odd.jsonl", " \t\r"),
        (-3, "odd.jsonl", ' {"lyrics": "caf\\u00e9 au lait", "lyricid": 17}\r'),
        (-4, "odd.jsonl", '{"lyricid": "x", "lyrics": 5}'),
        (-5, "odd.jsonl", "{}"),
    ],
    "raw_credits": [
        (
            -1,
            "odd.jsonl",
            '{"lyricid": "17", "artists": [null, {}, {"artistname": "É"}]}',
        ),
        (-2, "odd.jsonl", '{"lyricid": "17", "artist": "bare"}'),
        (-3, "odd.jsonl", '{"artists": [], "artist": {"artistname": "unused"}}'),
    ],
    "documents": [
        (-1, None, "en", "src0"),
        (-2, "no source", "en", None),
        (-3, "no lang", None, ""),
    ],
}


def write_with_edge_case_rows(source_dir, target_dir):
    """Copy each input table to the target directory with its edge case rows appended."""
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        records = [dict(zip(table.column_names, row, strict=False)) for row in rows]
        extended = pa.concat_tables(
            [table, pa.Table.from_pylist(records, table.schema)]
        )
        pq.write_table(extended, target_dir / f"{name}.parquet")


def _write_lines(output_dir, lines):
    output_dir.mkdir(parents=True)
    (output_dir / "a.jsonl").write_text(
        "".join(f"{line}\n" for line in lines[::2]), encoding="utf-8"
    )
    (output_dir / "b.jsonl.gz").write_bytes(
        gzip.compress("\n".join(lines[1::2]).encode())
    )
    return str(output_dir)


def write_lyric_files(output_dir, rows=LYRICS, extra_lines=()):
    """Write lyrics across one plain and one gzipped JSONL file and return the directory."""
    lines = [json.dumps({"lyricid": lyricid, "lyrics": text}) for lyricid, text in rows]
    return _write_lines(output_dir, [*lines, *extra_lines])


def write_credit_files(output_dir, rows=CREDITS, extra_lines=()):
    """Write credits across one plain and one gzipped JSONL file and return the directory."""
    fields = ("lyricid", "artists", "artist")
    lines = [json.dumps(dict(zip(fields, row, strict=False))) for row in rows]
    return _write_lines(output_dir, [*lines, *extra_lines])
