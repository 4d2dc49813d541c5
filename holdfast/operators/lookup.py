"""Skew-aware join of events to customers, for when a few customers produce a large fraction of the events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# A customer with at least this fraction of the events is a hot key, so there are at most 1 / HOT_KEY_FRACTION of them.
HOT_KEY_FRACTION = 0.002

# At or below this event count, skew is negligible and the customer ID hashes are small enough to broadcast.
SMALL_EVENTS_THRESHOLD = 500_000

_ID_HASH = "xxhash64(customer_id)"


def join_customers(
    events: DataFrame,
    customers: DataFrame,
    event_id: str,
    how: str = "left",
    few_events: int = SMALL_EVENTS_THRESHOLD,
) -> DataFrame:
    """Join events to customers on ``customer_id``. ``events`` is scanned several times, so it should be cheap to read.

    For small event tables, a broadcast semi join filters customers before the shuffle. Otherwise, a frequent-items
    sketch detects hot keys, including null, and their events are salted across the shuffle partitions. Only hot-key
    customer rows are replicated, once per partition; all other keys join as usual.
    """
    id_hashes = events.selectExpr(f"{_ID_HASH} AS id_hash")
    if events.count() <= few_events:
        matched_customers = customers.join(
            broadcast(id_hashes), expr(f"{_ID_HASH} = id_hash"), "left_semi"
        )
        return events.join(matched_customers, "customer_id", how)

    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_hashes = id_hashes.freqItems(["id_hash"], HOT_KEY_FRACTION).first()[0]
    is_hot = (
        f"{_ID_HASH} IN ({', '.join(f'{id_hash}L' for id_hash in hot_hashes)})"
        if hot_hashes
        else "false"
    )
    salted = events.selectExpr(
        "*", f"IF({is_hot}, pmod(hash({event_id}), {num_partitions}), 0) AS _salt"
    )
    replicated = customers.selectExpr(
        "*",
        f"explode(IF({is_hot}, sequence(0, {num_partitions - 1}), array(0))) AS _salt",
    )
    return salted.join(replicated, ["customer_id", "_salt"], how).drop("_salt")
