"""Batch artist lookups over a request log.

Requested names are only lowercased, while credited names are also stripped of non-ASCII characters.
An accented request therefore matches no artist; ``explain_misses`` reports how often that happens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, lit, trim, when

from termlens.functions.names import strip_non_ascii
from termlens.functions.text import lowercase
from termlens.operators.profiles import (
    LIST_NAMES,
    LIST_TYPE,
    entry_count,
    list_name_for_mode,
    profile_to_json,
)


def has_artist_name() -> Column:
    """Return whether a request's ``artist`` is neither null nor empty."""
    return col("artist").isNotNull() & (col("artist") != "")


def normalize_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct non-empty requests with their id, lowercased ``artist`` and ``columns``."""
    valid_requests = requests.filter(has_artist_name())
    return valid_requests.select(
        "request_id", lowercase("artist").alias("artist"), *columns
    ).distinct()


def _join_profile_lists(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add a ``found`` flag and the four profile lists, which are empty for unmatched artists."""
    list_cols = {name: coalesce(name, array().cast(LIST_TYPE)) for name in LIST_NAMES}
    joined = requests.join(profiles, "artist", "left")
    return joined.withColumn("found", col(LIST_NAMES[0]).isNotNull()).withColumns(
        list_cols
    )


def lookup_profiles(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the four profile lists for each request that has an artist name."""
    joined = _join_profile_lists(normalize_requests(requests), profiles)
    return joined.select("request_id", "artist", *LIST_NAMES)


def lookup_profiles_by_artist(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the four profile lists for each distinct lowercased ``artist`` in the requests."""
    names = (
        requests.filter(has_artist_name())
        .select(lowercase("artist").alias("artist"))
        .distinct()
    )
    return _join_profile_lists(names, profiles).select("artist", *LIST_NAMES)


def build_responses(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build each row's ``status`` and JSON ``response``, which is ``{}`` if it has no artist name."""
    lowercased = requests.select("request_id", lowercase("artist").alias("artist"))
    status = (
        when(~has_artist_name(), "empty")
        .when(col("found"), "found")
        .otherwise("unknown")
    )
    return _join_profile_lists(lowercased, profiles).select(
        "request_id",
        "artist",
        status.alias("status"),
        when(has_artist_name(), entry_count()).otherwise(0).alias("entries"),
        when(has_artist_name(), profile_to_json()).otherwise("{}").alias("response"),
    )


def select_view_entries(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the served entries of the list selected by each request's ``view_mode``."""
    requested_lists = normalize_requests(
        requests, list_name_for_mode(col("view_mode")).alias("list_name")
    )
    view_entries = requested_lists.join(entries, ["artist", "list_name"])
    return view_entries.select("request_id", "rnk", "text", "value")


def misses(requests: DataFrame, artists: DataFrame) -> DataFrame:
    """Return each ``requested`` name that is not in ``artists``, with its ``requests`` count."""
    request_counts = (
        normalize_requests(requests).groupBy("artist").agg(count("*").alias("requests"))
    )
    return request_counts.join(artists, "artist", "left_anti").withColumnRenamed(
        "artist", "requested"
    )


def explain_misses(requests: DataFrame, artists: DataFrame) -> DataFrame:
    """Return each miss with its ``cause`` and the artist ``resolved`` by name cleanup, if any."""
    cleaned_names = {
        "non_ascii": strip_non_ascii("requested"),
        "padding": trim(strip_non_ascii("requested")),
    }
    unmatched = misses(requests, artists)
    for cause, cleaned_name in cleaned_names.items():
        candidates = artists.select(col("artist").alias(cause))
        unmatched = unmatched.join(candidates, cleaned_name == col(cause), "left")
    causes = (when(col(cause).isNotNull(), cause) for cause in cleaned_names)
    return unmatched.select(
        "requested",
        "requests",
        coalesce(*causes, lit("unknown")).alias("cause"),
        coalesce(*cleaned_names).alias("resolved"),
    )
