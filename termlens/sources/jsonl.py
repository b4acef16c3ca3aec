"""Parse and validate JSON Lines input, classifying each line as good, blank or bad.

Spark's JSON reader is too lenient to validate catalogue input: it coerces any value to a string
and ignores anything after the first object on a line. Files are therefore read as text and parsed
against a declared schema with variant leaf fields, which preserve the original JSON types.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    exists,
    forall,
    from_json,
    get,
    get_json_object,
    inline,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

from termlens.functions.names import credited_names
from termlens.sources.datasets import CREDIT_COLUMNS

GOOD, BLANK, BAD = "good", "blank", "bad"

BLANK_LINE = r"\A[ \t\r]*+\z"
INTEGER = r"\A-?[0-9]+\z"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


@dataclass(frozen=True)
class Feed:
    """The schema and validation rules for one type of input record.

    Attributes:
        name: The feed name used in reports.
        fields: The fields other than ``lyricid``, as a DDL string.
        well_typed: Checks that a parsed record's variant fields have the expected JSON types.
        has_content: Checks that a typed record has a non-null payload for its lyric.
    """

    name: str
    fields: str
    well_typed: Callable[[Column], Column]
    has_content: Callable[[], Column]


def _is_string_or_null(value: Column) -> Column:
    """Check whether a variant is a JSON string, a JSON null or missing."""
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")


def _has_valid_name_types(record: Column) -> Column:
    all_names_valid = forall(record["artists"]["artistname"], _is_string_or_null)
    return _is_string_or_null(record["artist"]["artistname"]) & (
        record["artists"].isNull() | all_names_valid
    )


LYRIC_FEED = Feed(
    name="lyrics",
    fields="lyrics string",
    well_typed=lambda record: _is_string_or_null(record["lyrics"]),
    has_content=lambda: col("lyrics").isNotNull(),
)
CREDIT_FEED = Feed(
    name="credits",
    fields=CREDIT_COLUMNS,
    well_typed=_has_valid_name_types,
    has_content=lambda: exists(credited_names(), lambda name: name.isNotNull()),
)


def _parse_with_sentinels(record_ddl: str) -> Column:
    """Parse a line wrapped in two sentinels into a ``records`` array and any ``unparsed`` text.

    A sentinel is a record whose id is the hash of the line, so the line cannot forge it. The
    sentinels are the first and third elements only if the line is exactly one JSON value.
    """
    sentinel = concat(lit('{"lyricid":'), _sentinel_id(), lit("}"))
    wrapped_json = concat(
        lit('{"records":['), concat_ws(",", sentinel, "raw_line", sentinel), lit("]}")
    )
    schema = f"records array<struct<{record_ddl.replace('string', 'variant')}>>, unparsed string"
    return from_json(wrapped_json, schema, STRICT_JSON_OPTIONS)


def _sentinel_id() -> Column:
    return xxhash64("raw_line").cast("string")


def _is_sentinel(index: int) -> Column:
    return get("records", index)["lyricid"].cast("string") == _sentinel_id()


def classify_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Validate each ``raw_line``, adding a ``verdict`` and, if valid, the feed's typed fields."""
    record_ddl = f"lyricid string, {feed.fields}"
    # Use a generator to block predicate pushdown, which would parse each line again.
    parsed_df = lines_df.select("*", inline(array(_parse_with_sentinels(record_ddl))))
    record = get("records", 1)
    # Variant types cannot distinguish 1.0 from an integer over 64 bits, so use the raw line's id.
    is_simple_id = _is_string_or_null(record["lyricid"]) | (
        schema_of_variant(record["lyricid"]) == "BIGINT"
    )
    raw_id = get_json_object("raw_line", "$.lyricid")
    is_valid = (
        col("unparsed").isNull()
        & _is_sentinel(0)
        & _is_sentinel(2)
        & record.isNotNull()
        & (is_simple_id | raw_id.rlike(INTEGER))
        & feed.well_typed(record)
    )
    verdict = (
        when(is_valid, GOOD)
        .when(col("raw_line").rlike(BLANK_LINE), BLANK)
        .otherwise(BAD)
    )
    fields = record.cast(f"struct<{record_ddl}>")
    fields = when(is_simple_id, fields).otherwise(fields.withField("lyricid", raw_id))
    return (
        parsed_df.withColumn("verdict", verdict)
        .withColumn("fields", when(col("verdict") == GOOD, fields))
        .select(*lines_df.columns, "verdict", "fields.*")
    )


def get_valid_records(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the typed records parsed from valid lines."""
    return (
        classify_lines(lines_df, feed)
        .filter(col("verdict") == GOOD)
        .drop("verdict", *lines_df.columns)
    )


def get_invalid_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the non-blank lines that fail validation."""
    return (
        classify_lines(lines_df, feed)
        .filter(col("verdict") == BAD)
        .select(*lines_df.columns)
    )
