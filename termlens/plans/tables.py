"""Definitions of the tables that the batch jobs persist in a store."""

from termlens.operators.profiles import LIST_NAMES, LIST_TYPE
from termlens.sources.datasets import CREDIT_COLUMNS, SCHEMAS
from termlens.sources.store import Table

_LINE_SCHEMA = "file_name string, raw_line string"
_PROFILE_SCHEMA = ", ".join(
    ["artist string", *(f"{name} {LIST_TYPE}" for name in LIST_NAMES)]
)


def _change_table(name: str, base_table: Table, *extra_columns: str) -> Table:
    schema = ", ".join([base_table.schema, *extra_columns, "revision int"])
    return Table(name, schema, sort_by=base_table.sort_by)


# Ingested inputs and their later revisions.
LYRICS = Table("lyrics", "lyricid string, lyrics string", sort_by=("lyricid",))
CREDITS = Table("credits", f"lyricid string, {CREDIT_COLUMNS}")
REVISIONS = Table("revisions", SCHEMAS["lyric_updates"], sort_by=("lyricid",))
LINKS = Table("links", "lyricid string, artist string", sort_by=("lyricid",))

# Quarantined input records.
BAD_LYRIC_LINES = Table("bad_lyric_lines", _LINE_SCHEMA)
BAD_CREDIT_LINES = Table("bad_credit_lines", _LINE_SCHEMA)
UNIDENTIFIED_UPDATES = Table("unidentified_updates", SCHEMAS["lyric_updates"])

# Counts and scores.
CORPUS_COUNTS = Table(
    "corpus_counts",
    "n int, term string, total bigint",
    partition_by=("n",),
    sort_by=("term",),
)
STOP_TERMS = Table("stop_terms", "n int, rnk bigint, term string, total bigint")
ARTIST_COUNTS = Table(
    "artist_counts",
    "artist string, n int, term string, cnt bigint",
    partition_by=("n",),
    sort_by=("artist",),
)
ARTIST_SCORES = Table(
    "artist_scores",
    "artist string, n int, term string, cnt bigint, score double",
    partition_by=("n",),
    sort_by=("artist",),
)
# Change tables: the new values of rows updated since the base tables were written.
CORPUS_COUNT_CHANGES = _change_table(
    "corpus_count_changes", CORPUS_COUNTS, "delta bigint"
)
ARTIST_COUNT_CHANGES = _change_table(
    "artist_count_changes", ARTIST_COUNTS, "delta bigint"
)
ARTIST_SCORE_CHANGES = _change_table("artist_score_changes", ARTIST_SCORES)
# Revision numbers of the credit deliveries that linked each artist to a lyric.
ARTIST_REVISIONS = Table("artist_revisions", "artist string, revision int")
TERM_VECTORS = Table(
    "term_vectors",
    "artist string, n int, block int,"
    " terms array<string>, counts array<bigint>, scores array<double>",
    sort_by=("artist",),
)

# Fixed-size sketches.
MONTH_SUMMARIES = Table(
    "month_summaries", "month_start date, n int, occurrences bigint, sketch binary"
)
TOTALS_SKETCH = Table("totals_sketch", "n int, cell int, hits bigint")

# Serving tables.
TOP_TERMS = Table(
    "top_terms",
    "artist string, n int, metric string, nontrivial boolean,"
    " rnk bigint, term string, value double",
    partition_by=("n", "metric"),
    sort_by=("artist",),
)
PROFILES = Table("profiles", _PROFILE_SCHEMA, sort_by=("artist",))
RENEWED_LISTS = _change_table("renewed_lists", TOP_TERMS)
RENEWED_PROFILES = _change_table("renewed_profiles", PROFILES)
PROFILE_EXPORT = Table("profile_export", _PROFILE_SCHEMA, file_format="json")
PROFILE_CHANGES = Table(
    "profile_changes",
    "artist string, list_name string, text string,"
    " old_rnk bigint, new_rnk bigint, old_value bigint, new_value bigint",
    sort_by=("artist",),
)
CONCORDANCE = Table(
    "concordance",
    "artist string, n int, term string, lyricid string, pos int,"
    " left_context string, spelling string, right_context string",
    sort_by=("artist", "term"),
)
TERM_INDEX = Table(
    "term_index",
    "n int, term string, rnk bigint, artist string, cnt bigint, artist_count bigint",
    partition_by=("n",),
    sort_by=("term",),
)

# Results of validating a delivery before a build.
DELIVERY_REPORT = Table(
    "delivery_report",
    "feed string, file_name string, line_count bigint, good bigint, blank bigint, bad bigint,"
    " no_id bigint, no_content bigint, first_bad bigint, accepted boolean",
)
DELIVERY_FAULTS = Table(
    "delivery_faults", "feed string, file_name string, line_id bigint, raw_line string"
)
