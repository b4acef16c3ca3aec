"""Streaming queries over the search log. Requests are deduplicated with no lateness limit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from termlens.functions.text import lowercase
from termlens.operators.groups import top_rows
from termlens.operators.lookups import has_artist_name, build_responses
from termlens.operators.updates import net
from termlens.plans.serving import read_current_profiles
from termlens.sources.scratch import materialize
from termlens.sources.store import Store, Table
from termlens.streaming.runner import Runner, deduplicate_stream

ANSWERS = Table(
    "answers",
    "request_id bigint, artist string, status string, entries bigint, response string",
)
# Each micro-batch appends its incremental request counts per day and artist.
DAILY_DEMAND = Table("daily_demand", "request_day date, artist string, requests bigint")


def _read_daily_demand(store: Store) -> DataFrame:
    return net(store.read_or_empty(DAILY_DEMAND), "requests")


def answer_arriving_requests(
    runner: Runner, requests_path: str, served: Store
) -> StreamingQuery:
    """Append one response per request, using the profiles in ``served`` at processing time."""

    def process_batch(batch_df: DataFrame) -> None:
        # A stateful stream's session disables adaptive execution, which skewed artist keys need.
        requests = materialize(batch_df, runner.store.spark)
        runner.store.append(
            ANSWERS, build_responses(requests, read_current_profiles(served.reopen()))
        )

    requests = runner.read("lookup_requests", requests_path).select(
        "request_id", "artist"
    )
    return runner.start("answers", deduplicate_stream(requests), process_batch)


def count_arriving_requests(runner: Runner, requests_path: str) -> StreamingQuery:
    """Maintain daily request counts per artist. Late rows count toward their event date."""

    def process_batch(batch_df: DataFrame) -> None:
        increments = batch_df.select("request_day", "artist", lit(1).alias("requests"))
        runner.store.append(DAILY_DEMAND, net(increments, "requests"))

    def compact() -> None:
        runner.store.replace(DAILY_DEMAND, _read_daily_demand(runner.store))

    valid_requests = runner.read("lookup_requests", requests_path).filter(
        has_artist_name()
    )
    day = to_date("requested_at").alias("request_day")
    requests = valid_requests.select(
        "request_id", day, lowercase("artist").alias("artist")
    )
    return runner.start("demand", deduplicate_stream(requests), process_batch, compact)


def get_most_requested(store: Store, k: int = 10) -> DataFrame:
    """Return the ``k`` most requested artists for each day, based on the counts so far."""
    ranked = top_rows(
        _read_daily_demand(store), ["request_day"], [desc("requests"), "artist"], k
    )
    return ranked.select("request_day", "rnk", "artist", "requests")
