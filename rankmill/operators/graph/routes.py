"""Message passing for iterative graph algorithms, implemented by joining per-article state to the links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod

from rankmill.operators.skew import plan_salting
from rankmill.runtime.iteration import Loop, hint_shuffle_hash

# A lookup table with this many narrow rows is only a few megabytes.
_MAX_BROADCAST_ROWS = 100_000


class RoutingTable:
    """Cached routes ``(article_id, receiver_id, ...)``, partitioned by sender.

    Over reversed links, a hub sends to a large part of the corpus. Such hot keys are salted: the hub's routes are
    spread across many tasks, and its single state row is replicated to each of them.
    """

    def __init__(self, loop: Loop, pairs: DataFrame, articles: int):
        self._salting = plan_salting(pairs, ["article_id"], most_per_key=articles)
        self._pairs = loop.pin(self._salting.scatter(pairs), *self._salting.join_keys)

    def send(self, state: DataFrame) -> DataFrame:
        """Emit each state row once per route, with the receiver as ``article_id`` and the sender as ``sender_id``."""
        messages = hint_shuffle_hash(self._salting.replicate(state)).join(
            self._pairs, self._salting.join_keys
        )
        return messages.withColumnRenamed("article_id", "sender_id").withColumnRenamed(
            "receiver_id", "article_id"
        )


def join_on_pointer(
    loop: Loop, state: DataFrame, lookup: DataFrame, pointer: str, most_rows: int
) -> DataFrame:
    """Left-join ``state`` to ``lookup``, which has at most ``most_rows`` rows, on the ``pointer`` column.

    The join can be heavily skewed, since most articles may point to the same row. Unless the lookup is small enough
    to broadcast, the join key is salted with one salt value per task.
    """
    # Unless Spark knows that the keys are distinct, its estimate of the state's size is squared in every step, and
    # soon has so many digits that planning stalls.
    lookup = lookup.dropDuplicates([pointer])
    if most_rows <= _MAX_BROADCAST_ROWS:
        return state.join(broadcast(lookup), pointer, "left")
    salted = state.withColumn("_salt", pmod(F.hash("article_id"), lit(loop.tasks)))
    join_keys = [pointer, "_salt"]
    replicated_lookup = (
        salted.select(*join_keys)
        .distinct()
        .join(lookup, pointer)
        .dropDuplicates(join_keys)
    )
    return salted.join(replicated_lookup, join_keys, "left").drop("_salt")


def forwards(links: DataFrame) -> DataFrame:
    """Return routes from each link's source to its target."""
    return links.selectExpr("source_id AS article_id", "target_id AS receiver_id")


def backwards(links: DataFrame) -> DataFrame:
    """Return routes from each link's target to its source."""
    return links.selectExpr("target_id AS article_id", "source_id AS receiver_id")


def to_bidirectional(links: DataFrame) -> DataFrame:
    """Return routes in both directions for each link, distinguished by ``is_forward``."""
    return links.selectExpr(
        "stack(2, source_id, target_id, true, target_id, source_id, false) AS (article_id, receiver_id, is_forward)"
    )
