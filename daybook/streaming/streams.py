"""Structured Streaming jobs: receipt ingestion, live store revenue and ledger upserts.

Each job reads a source table as a stream of files, keeps its progress in a checkpoint
folder and can be stopped and restarted at any time: the checkpoint records which files
were read and the state of deduplication and aggregation, so a restart resumes without
loss or double counting. Late receipts are never dropped, so no watermark bounds the
deduplication state; the state store holds one key per receipt id, which is why the
recommended session settings use the RocksDB state store (state on local disk, not on
the heap).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybook.config import CUSTOMER_RECEIPT_TYPES, RETURN_RECEIPT_TYPE
from daybook.functions.columns import conform
from daybook.operators.merge import CurrentStateTable
from daybook.schemas import schema_of
from daybook.session import is_file
from daybook.sources.ingest import BAD_DAY, RECEIPT_COLUMNS
from daybook.sources.receipts import parse_receipts

LIVE_REVENUE_COLUMNS = "day date, store int, revenue decimal(18,2), customers bigint"


def read_table_stream(spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """A source table as a stream of its Parquet files, with the declared schema.

    A table stored as a folder is watched as such; a table stored as one file is
    watched through its folder with a file-name filter.
    """
    path = f"{root.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


def _run(writer, trigger_once: bool) -> StreamingQuery:
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_receipt_ingest(raw: DataFrame, out_dir: str, checkpoint_dir: str, trigger_once: bool = True
                         ) -> list[StreamingQuery]:
    """Two queries: typed receipts appended once per receipt_id, and unreadable rows quarantined.

    The Parquet file sink commits each micro-batch with the checkpoint, so the output is
    exactly once across restarts.
    """
    parsed = parse_receipts(raw)
    valid = parsed.filter(F.col("day").isNotNull()).select(*RECEIPT_COLUMNS).dropDuplicates(["receipt_id"])
    bad = parsed.filter(F.col("day").isNull()).select(
        "receipt_id", "store", F.col("day_text").alias("day"),
        *[c for c in RECEIPT_COLUMNS if c not in ("receipt_id", "store", "day")],
        F.lit(BAD_DAY).alias("reason"),
    )
    out, ck = out_dir.rstrip("/"), checkpoint_dir.rstrip("/")
    return [
        _run(valid.writeStream.format("parquet").option("path", f"{out}/curated")
             .option("checkpointLocation", f"{ck}/curated").outputMode("append"), trigger_once),
        _run(bad.writeStream.format("parquet").option("path", f"{out}/quarantine")
             .option("checkpointLocation", f"{ck}/quarantine").outputMode("append"), trigger_once),
    ]


def live_revenue(raw: DataFrame) -> DataFrame:
    """Streaming plan of running revenue and customers per (day, store) over valid receipts."""
    parsed = parse_receipts(raw)
    valid = (
        parsed.filter(F.col("day").isNotNull())
        .select("receipt_id", "store", "day", "status", "doc_type", "receipt_no", "gross", "vat")
        .dropDuplicates(["receipt_id"])
        .filter(F.col("status") == "0")
    )
    not_return = F.coalesce(F.col("doc_type") != F.lit(RETURN_RECEIPT_TYPE), F.lit(True))
    return valid.groupBy("day", "store").agg(
        F.sum(F.when(not_return, F.col("gross") - F.col("vat"))).alias("revenue"),
        F.count_if(F.col("receipt_no").isNotNull() & F.col("doc_type").isin(*CUSTOMER_RECEIPT_TYPES))
        .alias("customers"),
    )


def start_live_store_revenue(raw: DataFrame, out_dir: str, checkpoint_dir: str, trigger_once: bool = True
                             ) -> StreamingQuery:
    """Keep a snapshot table of live store revenue up to date.

    The aggregate runs in update mode, so each micro-batch emits only the (day, store)
    groups its receipts changed; those rows are written as that batch's changes, and
    the snapshot is the newest change of each group. A batch that is re-run after a
    failure writes the same folder again, so it is applied once.
    """
    out = out_dir.rstrip("/")

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id:012d}"))

    writer = (
        live_revenue(raw).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir).foreachBatch(write_changes)
    )
    return _run(writer, trigger_once)


def read_live_store_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current snapshot: the newest emitted row of every (day, store)."""
    changes = spark.read.parquet(f"{out_dir.rstrip('/')}/changes")
    latest = changes.groupBy("day", "store").agg(
        F.max_by(F.struct("revenue", "customers"), "batch_id").alias("v"))
    return conform(latest.select("day", "store", "v.revenue", "v.customers"), LIVE_REVENUE_COLUMNS)


def start_ledger_upserts(versions: DataFrame, table: CurrentStateTable, checkpoint_dir: str,
                         trigger_once: bool = True) -> StreamingQuery:
    """Upsert every micro-batch of ledger versions into the current-state table.

    The upsert keeps the greater updated_at per line and is idempotent, so a batch that
    runs again after a failure leaves the table as it was.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch)

    writer = versions.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(upsert)
    return _run(writer, trigger_once)
