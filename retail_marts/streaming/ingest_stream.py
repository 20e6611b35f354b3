"""Incremental landing of newly arrived sales files with Structured Streaming.

A file stream over the landing folder discovers only files it has not seen,
remembering them in the query's checkpoint, so old files are never re-read.
Each micro-batch appends the rows whose line key is not yet in the bronze
table (NULL equal to NULL). Within one micro-batch only the rows of the
earliest landing of each key count, so the result does not depend on how
many files a micro-batch happens to hold.

Restarts are safe: the progress log names the files of every planned batch,
and re-running a batch whose write finished before a crash appends nothing,
because its rows are then already in the table under the same file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_marts.operators.relational import materialize
from retail_marts.sources.schemas import AUDIT_FIELDS, SALES, SALES_LINE_KEY
from retail_marts.sources.store import TableStore

BRONZE_LAYER = "bronze"
BRONZE_SALES = "sales_raw"


def read_sales_stream(
    spark: SparkSession,
    landing: str,
    fmt: str = "csv",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the sales files of a landing folder under the fixed schema.

    CSV files get their audit columns on landing: the path, and the time of
    the run. Parquet files that already carry audit columns keep them. Files
    are taken oldest first, however old they are.
    """
    reader = spark.readStream.option("latestFirst", "false").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        df = (
            reader.schema(SALES)
            .options(header="true", mode="PERMISSIVE", quote='"', escape='"')
            .csv(landing)
        )
        return df.select(
            "*",
            F.col("_metadata.file_path").alias("_source_file"),
            F.current_timestamp().alias("_ingestion_timestamp"),
        )
    if fmt == "parquet":
        schema = StructType(SALES.fields + AUDIT_FIELDS)
        return reader.schema(schema).parquet(landing)
    raise ValueError(f"unknown landing format {fmt!r}")


def first_landing_per_key(batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose landing time is the earliest of their key within the batch.

    The earliest time per key is an aggregate, combined on each task before
    its shuffle, then joined back null-safely on the key; a key with very
    many rows is split by adaptive execution's skew handling, not sorted in
    one task.
    """
    firsts = batch.groupBy(*[F.col(k).alias(f"_f_{k}") for k in keys]).agg(
        F.min("_ingestion_timestamp").alias("_f_ts")
    )
    cond = [batch[k].eqNullSafe(firsts[f"_f_{k}"]) for k in keys] + [
        batch["_ingestion_timestamp"] == firsts["_f_ts"]
    ]
    return batch.join(firsts, cond, "left_semi")


def append_first_landings(batch: DataFrame, store: TableStore, keys: list[str]) -> int:
    """Append the batch rows whose line key no earlier batch landed; return how many.

    Arrival counts, not the files' times: a late file adds only keys that the
    table lacks. Within the batch, a key's earliest landing wins. A batch that
    runs again after a crash finds its own keys in the table and adds nothing.
    """
    return store.append_new_keys(materialize(first_landing_per_key(batch, keys)), BRONZE_LAYER, BRONZE_SALES, keys)


def append_batch(store: TableStore, keys: list[str]):
    """The ``foreachBatch`` function: insert-only append by line key."""

    def run(batch: DataFrame, batch_id: int) -> None:
        append_first_landings(batch, store, keys)

    return run


def ingest_new_sales_files(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint: str,
    fmt: str = "csv",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land every file that arrived since the last run, then stop.

    Runs the stream with an available-now trigger: all files present at the
    start are processed (in batches of ``max_files_per_trigger`` files when
    given) and the query ends. Progress lives in ``checkpoint``, which must be
    on shared storage; calling again later picks up only newer files.
    Returns the bronze sales table.
    """
    keys = list(SALES_LINE_KEY)
    stream = read_sales_stream(spark, landing, fmt, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(append_batch(store, keys))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read(BRONZE_LAYER, BRONZE_SALES)
