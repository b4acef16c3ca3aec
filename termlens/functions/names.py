"""Column expressions for normalizing credited names into artist keys."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, regexp_replace

from termlens.functions.text import lowercase

NON_ASCII = r"[^\x00-\x7F]"


def credited_names() -> Column:
    """Return the names in ``artists``, or in ``artist`` if that is null. Null names are kept."""
    return coalesce(col("artists.artistname"), array("artist.artistname"))


def strip_non_ascii(name: Column | str) -> Column:
    """Remove non-ASCII characters from a name."""
    return regexp_replace(name, NON_ASCII, "")


def artist_key(name: Column | str) -> Column:
    """Normalize a name to a lowercase ASCII artist key. The key is not trimmed and may be empty."""
    return strip_non_ascii(lowercase(name))
