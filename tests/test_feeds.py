"""Streams end in the state of the batch jobs, with late changes in their place."""

from __future__ import annotations

import tempfile

from compare import assert_same_rows, rows_of_spark
from ordercraft.operators import changes
from ordercraft.sources.store import TableStore
from ordercraft.sources.tables import read_table
from ordercraft.streaming import feeds
from stored_tables import data_dir


def test_audit_log_grows_and_is_corrected(spark):
    root, base = data_dir("odd"), tempfile.mkdtemp(prefix="ordercraft-feed-")
    lines, log, feed = (read_table(spark, root, n) for n in ("sales_orders", "sales_audit_log", "line_changes"))
    store = TableStore(spark, f"{base}/store")
    store.publish({"base_lines": lines, "sales_audit_log": log})
    given = log.count()
    # Every third change comes late, after those that follow it.
    parts = [feed.where("change_seq % 3 = 1"), feed.where("change_seq % 3 = 2"), feed.where("change_seq % 3 = 0")]
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(f"{base}/landing")
        feeds.start_line_state_stream(feeds.read_feed(spark, f"{base}/landing", feed.schema), store, f"{base}/checkpoint").awaitTermination()
        so_far = parts[0] if i == 0 else parts[0].union(parts[1]) if i == 1 else feed
        expected_lines, audit, _ = changes.apply_line_changes(lines, so_far, log)
        assert_same_rows(rows_of_spark(store.read("sales_audit_log")), rows_of_spark(log.unionByName(audit)))
        assert store.read("sales_audit_log").count() > given
    assert_same_rows(rows_of_spark(feeds.current_lines(store)), rows_of_spark(expected_lines))
