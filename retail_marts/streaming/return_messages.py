"""Land the return message feed: every message once, unusable ones set aside.

A message can be delivered again at any time, even years later, and an earlier
delivery can arrive after a later one. One stream therefore appends what arrives
to a delivery log, exactly once, as Spark's file sink does across stops and
restarts. A second stream merges what is new in the log into both tables. Of the
messages already there it reads only id and time; the log is consulted only for
those whose new delivery is not later than the published one. Arrival order and
batch size cannot change the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.functions.scalar import unpack_json
from retail_marts.operators.relational import materialize
from retail_marts.sources.schemas import RETURN_MESSAGE_BODY
from retail_marts.sources.store import TableStore

MESSAGE = "message_id long, received_at timestamp, body string"
RETURNS, QUARANTINE = ("bronze", "returns_from_messages"), ("bronze", "return_messages_rejected")
DELIVERIES = ("bronze", "return_deliveries")


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """The earliest delivery of each message; of several at one time, that with the smallest body."""
    first = deliveries.groupBy("message_id").agg(F.min(F.struct("received_at", "body")).alias("first"))
    return first.select("message_id", "first.*")


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable messages with their typed fields, and the others with their body.

    A message is unusable without a product or with a quantity of 0 or less; an
    unreadable body has neither.
    """
    typed = materialize(messages.select("message_id", "received_at", "body", *unpack_json("body", RETURN_MESSAGE_BODY)))
    usable = F.col("ProductKey").isNotNull() & F.coalesce(F.col("ReturnQuantity") > 0, F.lit(True))
    return typed.where(usable).drop("body"), typed.where(~usable).select("message_id", "received_at", "body")


def publish_all(store: TableStore, log: DataFrame) -> None:
    """Work both tables out from the whole delivery log."""
    accepted, rejected = split_messages(first_deliveries(log))
    store.overwrite(rejected, *QUARANTINE)
    store.overwrite(accepted, *RETURNS)


def merge_deliveries(store: TableStore, log: DataFrame, arrived: DataFrame) -> None:
    """Bring both tables up to date with the deliveries ``arrived``, which are in ``log`` too.

    New rows are added before outdated ones are removed, so a merge that stopped
    anywhere can be repeated: it finds the outdated rows again. If a table is
    missing or was being replaced at that moment, both are worked out anew.
    """
    if not (store.is_whole(*RETURNS) and store.is_whole(*QUARANTINE)):
        publish_all(store, log)
        return
    first = materialize(first_deliveries(arrived))
    published = store.read(*RETURNS).select("message_id", "received_at").unionAll(
        store.read(*QUARANTINE).select("message_id", "received_at")
    )
    times = first.select("message_id", F.col("received_at").alias("arrived_at"))
    known = materialize(published.join(times, "message_id"))
    unseen = first.join(known, "message_id", "left_anti")
    contested = known.where(F.col("arrived_at") <= F.col("received_at")).select("message_id").distinct()
    if contested.isEmpty():
        accepted, rejected = split_messages(unseen)
        store.append_rows(accepted, *RETURNS)
        store.append_rows(rejected, *QUARANTINE)
        return

    settled = first_deliveries(log.join(contested, "message_id", "left_semi"))
    outdated = {}
    for table, wanted in zip((RETURNS, QUARANTINE), split_messages(unseen.unionByName(settled)), strict=True):
        current = materialize(store.read(*table).join(contested, "message_id", "left_semi"))
        outdated[table] = current.subtract(wanted)
        store.append_rows(wanted.subtract(current), *table)
    for table, rows in outdated.items():
        if not rows.isEmpty():
            old = rows.select([F.col(c).alias(f"_old_{c}") for c in rows.columns])
            kept = store.read(*table)
            same = [kept[c].eqNullSafe(old[f"_old_{c}"]) for c in kept.columns]
            store.overwrite_staged(kept.join(old, same, "left_anti"), *table)


def land_return_messages(
    spark: SparkSession, feed: str, store: TableStore, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Land all messages that arrived in the folder ``feed`` since the last run in both tables.

    ``checkpoint`` holds the progress of both streams and must be on shared storage.
    ``max_files_per_trigger`` bounds how much one step copies to the log; all that
    is new there is merged at once. Every message has an id and a time.
    Returns the returns table; rejected messages are in the quarantine table.
    """
    path = store.path(*DELIVERIES)
    new_files = spark.readStream.schema(MESSAGE).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        new_files = new_files.option("maxFilesPerTrigger", str(max_files_per_trigger))
    logging = new_files.parquet(feed).writeStream.format("parquet").option("path", path)
    logging.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()

    log = spark.read.schema(MESSAGE).parquet(path)
    logged = spark.readStream.schema(MESSAGE).option("maxFileAge", "36500d").parquet(path)
    merging = logged.writeStream.foreachBatch(lambda arrived, _: merge_deliveries(store, log, arrived))
    merging.option("checkpointLocation", f"{checkpoint}/merged").trigger(availableNow=True).start().awaitTermination()
    if not store.exists(*RETURNS):  # nothing has ever arrived
        publish_all(store, log)
    return store.read(*RETURNS)
