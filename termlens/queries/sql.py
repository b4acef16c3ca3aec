"""Shared SQL fragments for the DuckDB reference queries that define the expected results.

They implement the definitions directly and share no code with the Spark implementation, so
comparing the two is an independent correctness check.
"""


def tokenize(text_col: str) -> str:
    """Build an expression that splits a text column into a list of tokens."""
    normalized_token = r"regexp_replace(lower(piece), '^\PL+|\PL+$', '', 'g')"
    raw_tokens = rf"regexp_split_to_array({text_col}, '[ \n]')"
    return f"list_filter(list_transform({raw_tokens}, lambda piece: {normalized_token}), lambda t: t <> '')"


def select_terms(table: str, text_col: str = "lyrics", ns: str = "1, 2") -> str:
    """Build a query with one row per n-gram occurrence, keeping the table's other columns."""
    return f"""
        SELECT * EXCLUDE (tokens, start), array_to_string(tokens[start:start + n - 1], ' ') AS term
        FROM (
            SELECT *, unnest(range(1, len(tokens) - n + 2)) AS start
            FROM (SELECT * EXCLUDE ({text_col}), {tokenize(text_col)} AS tokens FROM {table}),
                 (SELECT unnest([{ns}]) AS n))"""


def normalize_artist(name_col: str) -> str:
    """Build an expression that lowercases an artist name and removes non-ASCII characters."""
    return rf"regexp_replace(lower({name_col}), '[^\x00-\x7F]', '', 'g')"


def select_mentions(table: str) -> str:
    """Build a query for the non-null artist names in a credits table."""
    return f"""
        SELECT * FROM (
            SELECT lyricid,
                   unnest(CASE WHEN artists IS NULL THEN [artist.artistname]
                               ELSE [entry.artistname FOR entry IN artists] END) AS spelling
            FROM {table})
        WHERE spelling IS NOT NULL"""


def select_links(table: str) -> str:
    """Build a query for the distinct lyric-artist pairs in a credits table."""
    return f"""
        SELECT DISTINCT lyricid, {normalize_artist("spelling")} AS artist
        FROM ({select_mentions(table)}) WHERE lyricid IS NOT NULL"""


def rank(partition_by: str, order_by: str) -> str:
    """Build a ``row_number()`` window expression aliased as ``rnk``."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS rnk"


SCORE = (
    "CASE WHEN total < 10 OR cnt = total THEN 0 ELSE cnt::DOUBLE / total * 1000000 END"
)
LIST_NAMES = (
    "top_single_word",
    "top_single_word_tfidf",
    "top_two_gram_word",
    "top_two_gram_word_tfidf",
)
PROFILE_JSON = (
    "json_object("
    + ", ".join(f"'{name}', {name}" for name in LIST_NAMES)
    + ")::VARCHAR"
)
PROFILE_SIZE = " + ".join(f"len({name})" for name in LIST_NAMES)
LISTS_OR_EMPTY = ", ".join(f"coalesce({name}, []) AS {name}" for name in LIST_NAMES)


def build_analysis_ctes(
    lyrics: str = "lyrics", credits: str = "credits", ns: str = "1, 2"
) -> str:
    """Build a WITH clause with one CTE per analysis step, from catalogue to profiles."""
    entries_agg = "list({'text': text, 'value': value} ORDER BY rnk)"
    profile_columns = ", ".join(
        f"coalesce({entries_agg} FILTER (list_name = '{name}'), []) AS {name}"
        for name in LIST_NAMES
    )
    return f"""
    WITH links AS ({select_links(credits)}),
    terms AS ({select_terms(lyrics, ns=ns)}),
    totals AS (SELECT n, term, count(*) AS total FROM terms GROUP BY ALL),
    stop AS (SELECT n, {rank("n", "total DESC, term")}, term, total FROM totals QUALIFY rnk <= 200),
    counts AS (
        SELECT artist, n, term, count(*) AS cnt FROM terms JOIN links USING (lyricid) GROUP BY ALL),
    scores AS (
        SELECT artist, n, term, cnt, total, {SCORE} AS score
        FROM counts JOIN totals USING (n, term)),
    metrics AS (
        SELECT artist, n, 'count' AS metric, term, cnt::DOUBLE AS value FROM scores
        UNION ALL SELECT artist, n, 'tfidf', term, score FROM scores),
    lists AS (
        SELECT artist, n, metric, nontrivial,
               {rank("artist, n, metric, nontrivial", "value DESC, term")}, term, value
        FROM (SELECT *, false AS nontrivial FROM metrics
              UNION ALL SELECT *, true FROM metrics ANTI JOIN stop USING (n, term))
        QUALIFY rnk <= 10),
    served AS (
        SELECT artist,
               if(n = 1, 'top_single_word', 'top_two_gram_word')
                   || if(metric = 'tfidf', '_tfidf', '') AS list_name,
               rnk, term AS text, floor(if(metric = 'tfidf', value / 1000, value))::BIGINT AS value
        FROM lists WHERE nontrivial),
    known AS (SELECT DISTINCT artist FROM counts),
    profiles AS (
        SELECT artist, {profile_columns} FROM known LEFT JOIN served USING (artist) GROUP BY artist)
    """


ANALYSIS = build_analysis_ctes()
FLAGGED_TOTALS = """
    SELECT n, term, total, rnk IS NOT NULL AS is_stop
    FROM totals LEFT JOIN stop USING (n, term, total)"""

LATEST_UPDATES = """(
    SELECT * FROM lyric_updates WHERE lyricid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lyricid ORDER BY changed_at DESC, update_id DESC) = 1
)"""
UPDATED_LYRICS = f"""(
    SELECT lyricid, lyrics, 'kept' AS origin FROM lyrics ANTI JOIN lyric_updates USING (lyricid)
    UNION ALL
    SELECT lyricid, lyrics, if(lyricid IN (SELECT lyricid FROM lyrics), 'replaced', 'inserted')
    FROM {LATEST_UPDATES} WHERE withdrawn IS NOT TRUE)"""
ALL_CREDITS = "(FROM credits UNION ALL FROM credit_updates)"


def _classify_lines(table: str, type_check: str, fields: str) -> str:
    return f"""(
    SELECT line_id, file_name, doc ->> '$.lyricid' AS lyricid, {fields},
           CASE WHEN trim(raw_line, E' \\t\\r') = '' THEN 'blank'
                WHEN json_type(doc) = 'OBJECT' AND {type_check}
                     AND {_has_json_type("lyricid", "'VARCHAR', 'BIGINT', 'UBIGINT'")} THEN 'good'
                ELSE 'bad' END AS verdict
    FROM (SELECT *, if(json_valid(raw_line), raw_line, 'null')::JSON AS doc FROM {table}))"""


def _has_json_type(path: str, types: str) -> str:
    return f"coalesce(json_type(doc, '$.{path}'), 'NULL') IN ('NULL', {types})"


def _all_have_json_type(path: str, types: str) -> str:
    return f"list_has_all(['NULL', {types}], json_type(doc, '$.{path}'))"


CLASSIFIED_LYRIC_LINES = _classify_lines(
    "raw_lyrics", _has_json_type("lyrics", "'VARCHAR'"), "doc ->> '$.lyrics' AS lyrics"
)
CLASSIFIED_CREDIT_LINES = _classify_lines(
    "raw_credits",
    " AND ".join(
        [
            _has_json_type("artist", "'OBJECT'"),
            _has_json_type("artist.artistname", "'VARCHAR'"),
            _has_json_type("artists", "'ARRAY'"),
            _all_have_json_type("artists[*]", "'OBJECT'"),
            _all_have_json_type("artists[*].artistname", "'VARCHAR'"),
        ]
    ),
    """json_transform(doc -> '$.artists', '[{"artistname": "VARCHAR"}]') AS artists,
       json_transform(doc -> '$.artist', '{"artistname": "VARCHAR"}') AS artist""",
)
DELIVERED_LYRICS = (
    f"(SELECT lyricid, lyrics FROM {CLASSIFIED_LYRIC_LINES} WHERE verdict = 'good')"
)
DELIVERED_CREDITS = f"""(
    SELECT lyricid, artists, artist FROM {CLASSIFIED_CREDIT_LINES} WHERE verdict = 'good')"""
DELIVERY_ANALYSIS = build_analysis_ctes(DELIVERED_LYRICS, DELIVERED_CREDITS)
