"""Read and write the lyric-to-artist link table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from termlens.operators.credits import build_credit_links
from termlens.operators.joins import prepare_stored_lookup_table
from termlens.operators.updates import LINK_KEY, find_new_links
from termlens.plans.stages import StaleStageError
from termlens.plans.tables import LINKS
from termlens.settings import DEFAULTS, Settings
from termlens.sources.store import Store

NAMING_METADATA_KEY = "ascii_names"


def replace_links(
    store: Store, credits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the link table with links built from ``credits`` and return them."""
    with store.atomic():
        store.set_note(NAMING_METADATA_KEY, settings.ascii_names)
        return store.replace(LINKS, build_credit_links(credits, settings))


def add_links(
    store: Store, credits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append links from ``credits`` that are not already stored, and return only the new links.

    Name normalization must match earlier loads, or one artist could be stored under two names.
    """
    if not store.has(LINKS):
        return replace_links(store, credits, settings)
    if store.note(NAMING_METADATA_KEY) not in (None, settings.ascii_names):
        raise StaleStageError(
            "links were built with another ascii_names setting; refresh them"
        )
    return store.append(
        LINKS, find_new_links(build_credit_links(credits, settings), store.read(LINKS))
    )


def read_links_with_new_flag(store: Store, added_links: DataFrame) -> DataFrame:
    """Read all stored links, setting ``is_new`` for those returned by ``add_links``."""
    flagged_links = prepare_stored_lookup_table(
        added_links.withColumn("is_new", lit(True))
    )
    return (
        store.read(LINKS)
        .join(flagged_links, LINK_KEY, "left")
        .fillna({"is_new": False})
    )
