"""End-to-end tests for the command-line interface."""

import json
import shutil
from datetime import datetime

import pytest

from termlens.cli import main
from termlens.plans import tables
from termlens.sources.store import Store
from termlens.streaming.artists import COUNT_DELTAS
from termlens.streaming.corpus import FIRST_USES, read_quarantined_lines
from termlens.streaming.searches import ANSWERS, DAILY_DEMAND
from tests import samples
from tests.support import make_df, collect_rows

SMALL_LISTS = ["--stop-k", "1", "--top-k", "2", "--min-total", "3"]


@pytest.fixture
def termlens(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""

    def run(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.strip()

    return run


def test_build_update_export_and_serve_lookups(spark, termlens, tmp_path):
    store_dir = tmp_path / "store"
    answers_dir = tmp_path / "answers"
    lyrics_dir = samples.write_lyric_files(tmp_path / "l")
    credits_dir = samples.write_credit_files(tmp_path / "c")
    input_args = ["--lyrics", lyrics_dir, "--credits", credits_dir]
    assert "artist_scores: computed" in termlens(
        "build", "--store", store_dir, *input_args, *SMALL_LISTS
    )
    rerun_output = termlens(
        "score-artists", "--store", store_dir, *SMALL_LISTS, "--ns", 2, 1
    )
    assert "artist_scores: reused" in rerun_output

    updates_dir = str(tmp_path / "updates")
    requests_dir = str(tmp_path / "requests")
    update_row = (1, "L9", "hum hum", None, datetime(2025, 1, 1))
    make_df(spark, "lyric_updates", [update_row]).write.parquet(updates_dir)
    termlens(
        "update", "--store", store_dir, "--lyric-updates", updates_dir, *SMALL_LISTS
    )
    profile = json.loads(termlens("lookup", "--store", store_dir, "DEE"))
    assert profile["top_single_word"] == [{"text": "hum", "value": 2}]

    termlens("fold", "--store", store_dir, *SMALL_LISTS)
    assert not Store(spark, str(store_dir)).has(tables.CORPUS_COUNT_CHANGES)
    assert (
        json.loads(termlens("term-totals", "--store", store_dir, "hum"))["total"] == 2
    )

    export_dir = termlens("export", "--store", store_dir)
    assert collect_rows(spark.read.json(export_dir), "artist") == [
        ("ann",),
        ("bb",),
        ("dee",),
    ]
    locations = json.loads(termlens("locations", "--store", store_dir))
    assert locations["tables"]["profile_export"] == [export_dir]

    make_df(spark, "lookup_requests", [(1, "Dee")]).write.parquet(requests_dir)
    termlens(
        "stream-answers",
        "--store",
        answers_dir,
        "--served",
        store_dir,
        "--requests",
        requests_dir,
    )
    assert (
        json.loads(Store(spark, str(answers_dir)).read(ANSWERS).first().response)
        == profile
    )


@pytest.mark.parametrize(
    ("name", "inputs", "table"),
    [
        ("stream-words", {"--lyrics": "lyrics"}, FIRST_USES),
        ("stream-links", {"--credits": "credits"}, tables.LINKS),
        ("stream-counts", {"--lyrics": "lyrics", "--credits": "credits"}, COUNT_DELTAS),
        ("stream-updates", {"--updates": "lyric_updates"}, tables.REVISIONS),
        ("stream-demand", {"--requests": "lookup_requests"}, DAILY_DEMAND),
    ],
)
def test_stream_command_populates_output_table(
    termlens, store, small_dir, tmp_path, name, inputs, table
):
    options = []
    for option, source in inputs.items():
        (tmp_path / source).mkdir()
        shutil.copy(f"{small_dir}/{source}.parquet", tmp_path / source)
        options += [option, tmp_path / source]
    termlens(name, "--store", store.folder.path, *options)
    assert not store.reopen().read(table).isEmpty()


def test_stream_totals_counts_terms_and_quarantines_malformed_lines(
    termlens, store, tmp_path
):
    # The malformed line is synthetic test data.
    lyrics_dir = samples.write_lyric_files(tmp_path / "lyrics", extra_lines=["broken"])
    termlens(
        "stream-totals",
        "--store",
        store.folder.path,
        "--lyrics",
        lyrics_dir,
        *SMALL_LISTS,
    )
    assert collect_rows(store.reopen().read(tables.STOP_TERMS), "n", "total") == [
        (1, 7),
        (2, 3),
    ]
    assert collect_rows(read_quarantined_lines(store), "raw_line") == [("broken",)]


def test_missing_stage_exits_with_clear_error(termlens, tmp_path):
    with pytest.raises(SystemExit, match="corpus_counts is missing or incomplete"):
        termlens("score-artists", "--store", tmp_path)
