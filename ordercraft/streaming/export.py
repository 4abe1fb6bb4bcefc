"""Loading export files as they land in a folder.

Each micro-batch takes one new file (the file source remembers which files it
has read in its checkpoint) and loads it with ``operators.load.incremental_load``,
which commits the file's inserts to all four tables together and records the
file as committed for that batch. A batch replayed after a restart finds its files
committed and inserts nothing, so every line is loaded exactly once, also if an export
file lands as several stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordercraft.operators.load import incremental_load
from ordercraft.sources.export import EXPORT_TEXT_SCHEMA
from ordercraft.sources.store import TableStore


def start_export_stream(spark: SparkSession, folder: str, store: TableStore, quarantine_root: str,
                        checkpoint: str, available_now: bool = True,
                        max_files: int = 1) -> StreamingQuery:
    """Watch ``folder`` for export files (declared text schema) and load them,
    up to ``max_files`` files per micro-batch, each committed on its own."""
    stream = (spark.readStream.schema(EXPORT_TEXT_SCHEMA).option("maxFilesPerTrigger", max_files)
              .parquet(folder))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        files = sorted(r[0] for r in batch.select("source_file").distinct().collect())
        if files:
            incremental_load(batch, store, quarantine_root, files, batch=f"batch-{batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def file_counts(store: TableStore) -> DataFrame:
    """Per committed file: lines read and rejected, and keys inserted per table."""
    from ordercraft.operators.load import FILE_COUNT_SCHEMA
    rows = []
    for f, c in sorted(store.meta().get("file_counts", {}).items()):
        rows.append((f, c.get("lines_read", 0), c.get("lines_rejected", 0),
                     c.get("regions_inserted", 0), c.get("customers_inserted", 0),
                     c.get("products_inserted", 0), c.get("lines_inserted", 0)))
    return store.spark.createDataFrame(rows, FILE_COUNT_SCHEMA)
