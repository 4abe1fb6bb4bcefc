"""Exactly-once sinks for ``foreachBatch``.

Structured Streaming replays a micro-batch after a failure with the same batch
id. Every sink here records the last committed batch id in the store's
manifest, in the same version as the data, and skips a batch it has already
committed, so a restart neither loses nor repeats a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ordercraft.sources.store import TableStore


def committed_batch(store: TableStore, name: str) -> int:
    return int(store.meta().get(f"batch:{name}", -1))


def once_per_batch(store: TableStore, name: str,
                   body: Callable[[DataFrame, int], dict]) -> Callable[[DataFrame, int], None]:
    """Wrap ``body(batch, batch_id)``, which returns what to publish (see ``TableStore.publish``),
    so that each batch id publishes once; the batch is persisted while ``body`` uses it."""
    def run(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= committed_batch(store, name):
            return
        batch = batch.persist()
        try:
            result = body(batch, batch_id)
            store.publish(**{**result, "meta": {**result.get("meta", {}), f"batch:{name}": batch_id}})
        finally:
            batch.unpersist()
    return run


def upsert_by_key(store: TableStore, name: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A sink for update-mode output: rows of the batch replace the stored rows
    with the same (non-NULL) keys; other stored rows stay and are not rewritten."""
    def body(batch: DataFrame, batch_id: int):
        return {"changes": {name: (list(keys), batch)}} if store.has(name) else {"tables": {name: batch}}
    return once_per_batch(store, name, body)
