"""Streaming ingest of daily rows into the curated current-value table.

Daily files are read as a file stream; each micro-batch is decoded (stream-
static join with the small encoding table) and upserted into the curated table
with the same partition-scoped merge as the batch job. The merge keeps, per key,
the row with the latest ``ingested_at`` (ties: larger raw), which is
associative, commutative and idempotent: batches may come in any split and
order, a batch replayed after a restart changes nothing, and a correction that
arrives years after its observation time still wins. No watermark is used
because no row may be dropped as late; the state lives in the curated table,
not in the streaming state store, so it does not grow in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seaclim.operators.curate import CURRENT_COLUMNS, candidate_rows
from seaclim.plans.curate import current_table, upsert_curated
from seaclim.session import table_dir
from seaclim.sources.tables import SCHEMAS, Tables, table_path


def _stream_location(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A file stream watches a folder: a single-file table is watched through its
    parent folder with a file-name filter; a folder table is watched as is."""
    files = spark.read.parquet(source).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(source.rstrip("/").rsplit("/", 1)[-1]):
        parent, name = source.rstrip("/").rsplit("/", 1)
        return parent, name
    return source, None


def start_batches(spark: SparkSession, source: str, encoding: DataFrame, checkpoint: str,
                  upsert: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None, available_now: bool = True):
    """Stream the decoded daily rows of ``source`` to ``upsert`` in micro-batches; returns the ``StreamingQuery``.

    ``available_now`` processes everything present and stops (scheduled runs);
    otherwise the query keeps polling for new files every minute. Each
    micro-batch rewrites the (variable, year) partitions it touches, so all files
    that wait are taken at once: a backlog cut into batches would be rewritten with every one of them.
    ``max_files_per_trigger`` limits a batch. After a stop
    the last batch may come again, so ``upsert`` must not count it twice.
    """
    folder, name = _stream_location(spark, source)
    reader = spark.readStream.schema(SCHEMAS["ocean_daily"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name:
        reader = reader.option("pathGlobFilter", name)
    rows = candidate_rows(reader.parquet(folder), encoding)
    writer = rows.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_ingest(spark: SparkSession, source: str, encoding: DataFrame, table: str, checkpoint: str, **options):
    """Keep the curated table at ``table`` up to date (``options`` as in ``start_batches``)."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_curated(batch.sparkSession, batch, table)

    return start_batches(spark, source, encoding, checkpoint, upsert, **options)


def stream_ingest_daily(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the folder's daily rows as a stream until caught up; return the curated table."""
    t = Tables(spark, root)
    table = table_dir(spark, root, "stream_current")
    query = start_ingest(spark, table_path(root, "ocean_daily"), t.var_encoding, table,
                         table_dir(spark, root, "stream_checkpoint"))
    query.awaitTermination()
    return current_table(spark, table).read().select(*CURRENT_COLUMNS)
