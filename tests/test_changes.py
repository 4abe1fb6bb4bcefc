"""Change feeds, audit trail and customer maintenance.

Jobs with a direct SQL statement are compared with it; the feed replay and
identity grouping are compared with brute-force Python over the same rows.
"""

from __future__ import annotations

import unicodedata
from decimal import Decimal

import pytest

from compare import assert_same_rows, rows_of_spark
from small_tables import small_tables
from stored_tables import data_dir, duck
from ordercraft import jobs
from ordercraft.operators import changes
from ordercraft.operators import changes_sql as sql
from ordercraft.schema import LINE_COLUMNS, LINE_VALUE_COLUMNS

CASES = {
    "dedupe_change_deliveries": (jobs.dedupe_change_deliveries, sql.DEDUPE_CHANGE_DELIVERIES),
    "latest_line_state": (jobs.latest_line_state, sql.LATEST_LINE_STATE),
    "late_change_report": (jobs.late_change_report, sql.LATE_CHANGE_REPORT),
    "delete_lines_where": (jobs.delete_lines_where, sql.DELETE_LINES_WHERE),
    "delete_blockers": (jobs.delete_blockers, sql.DELETE_BLOCKERS),
    "audit_activity_by_user": (jobs.audit_activity_by_user, sql.AUDIT_ACTIVITY_BY_USER),
    "line_sales_history": (jobs.line_sales_history, sql.LINE_SALES_HISTORY),
    "sales_as_of": (jobs.sales_as_of, sql.SALES_AS_OF),
    "audit_consistency_check": (jobs.audit_consistency_check, sql.AUDIT_CONSISTENCY_CHECK),
    "upsert_customers": (jobs.upsert_customers, sql.UPSERT_CUSTOMERS),
    "customer_scd2_history": (jobs.customer_scd2_history, sql.CUSTOMER_SCD2_HISTORY),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_change_job_matches_sql(spark, name, sf):
    job, query = CASES[name]
    root = data_dir(sf)
    df = job(spark, root)
    expected = duck(root).execute(query).fetchall()
    assert_same_rows(rows_of_spark(df), expected, df.columns)


def brute_force_replay(lines, feed):
    """Apply changes one by one in change_seq order to a dict of rows."""
    table = {r["row_id"]: dict(r) for r in lines}
    audit, rejected = [], []
    seen = set()
    for ch in sorted(feed, key=lambda r: r["change_seq"]):
        if ch["change_seq"] in seen:
            continue
        seen.add(ch["change_seq"])
        rid, op = ch["row_id"], ch["op"]
        if op == "insert":
            if rid in table:
                rejected.append(ch["change_seq"])
            else:
                table[rid] = {"row_id": rid, **{c: ch[c] for c in LINE_VALUE_COLUMNS}}
        elif op == "update":
            if rid not in table:
                rejected.append(ch["change_seq"])
                continue
            row = table[rid]
            old_sales, old_profit = row["sales"], row["profit"]
            for c in ch["set_columns"]:
                row[c] = ch[c]
            if row["sales"] != old_sales:
                audit.append((ch["change_seq"], rid, old_sales, row["sales"], old_profit,
                              row["profit"], ch["changed_at"], ch["changed_by"]))
        else:
            if rid not in table:
                rejected.append(ch["change_seq"])
            else:
                del table[rid]
    return table, audit, rejected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_apply_line_changes_equals_sequential_replay(spark, sf):
    root = data_dir(sf)
    lines = spark.read.parquet(f"{root}/sales_orders.parquet")
    feed = spark.read.parquet(f"{root}/line_changes.parquet")
    log = spark.read.parquet(f"{root}/sales_audit_log.parquet")
    table, audit, rejected = brute_force_replay(
        [r.asDict() for r in lines.collect()], [r.asDict() for r in feed.collect()])
    result, audit_rows, rejected_rows = changes.apply_line_changes(lines, feed, log)
    expected = [tuple(r[c] for c in LINE_COLUMNS) for r in table.values()]
    assert_same_rows(rows_of_spark(result), expected)
    start = log.agg({"log_id": "max"}).first()[0]
    expected_audit = [(start + i + 1, *a[1:]) for i, a in enumerate(sorted(audit))]
    assert_same_rows(rows_of_spark(audit_rows), expected_audit)
    assert sorted(r[0] for r in rejected_rows.select("change_seq").collect()) == sorted(rejected)
    # the job publishes the same snapshot
    assert_same_rows(rows_of_spark(jobs.apply_line_changes(spark, root)), expected)
    assert_same_rows(rows_of_spark(jobs.audit_sales_changes(spark, root)), expected_audit)


def test_replay_edge_cases(spark):
    # Hand-made lines and changes covering re-insert after delete, updates on
    # missing rows, NULL sales edits and repeated deliveries.
    schema = spark.read.parquet(f"{data_dir('sf0.001')}/sales_orders.parquet").schema
    import datetime as dt
    d = dt.date(2024, 1, 1)
    lines = spark.createDataFrame([
        (1, "SO-1", d, d, "Same Day", "C1", "P1", Decimal("1.0000"), 1, Decimal("0.00"), Decimal("0.5000")),
        (2, "SO-2", d, d, "Same Day", "C1", "P1", None, 1, Decimal("0.00"), None),
    ], schema)
    ts = dt.datetime(2025, 1, 1)
    feed_schema = spark.read.parquet(f"{data_dir('sf0.001')}/line_changes.parquet").schema

    def ch(seq, op, rid, cols, sales=None, profit=None):
        row = {f.name: None for f in feed_schema.fields}
        row.update(change_seq=seq, changed_at=ts, received_at=ts, op=op, row_id=rid,
                   set_columns=cols, sales=sales, profit=profit, changed_by="tester")
        if op == "insert":
            row.update(order_id="SO-9", order_date=d, quantity=2)
        return tuple(row[f.name] for f in feed_schema.fields)

    rows = [
        ch(1, "update", 1, ["sales"], Decimal("2.0000")),          # 1 -> 2: logged
        ch(2, "update", 1, ["sales"], None),                        # 2 -> NULL: logged
        ch(3, "update", 2, ["sales"], None),                        # NULL -> NULL: not logged
        ch(4, "update", 2, ["profit"], None, Decimal("3.0000")),    # profit only: not logged
        ch(5, "delete", 1, []),
        ch(6, "update", 1, ["sales"], Decimal("5.0000")),           # missing row: rejected
        ch(7, "insert", 1, LINE_VALUE_COLUMNS, Decimal("7.0000")),  # re-insert after delete
        ch(8, "insert", 2, LINE_VALUE_COLUMNS, Decimal("8.0000")),  # existing key: rejected
        ch(9, "update", 1, ["sales"], Decimal("7.0")),              # 7 -> 7.0: not logged
    ]
    feed = spark.createDataFrame(rows + rows[:2], feed_schema)
    result, audit_rows, rejected = changes.apply_line_changes(lines, feed, None)
    got = {r["row_id"]: r for r in result.collect()}
    assert got[1]["sales"] == Decimal("7.0000") and got[1]["order_id"] == "SO-9"
    assert got[2]["profit"] == Decimal("3.0000") and got[2]["sales"] is None
    audit = sorted((r["log_id"], r["old_sales"], r["new_sales"]) for r in audit_rows.collect())
    assert audit == [(1, Decimal("1.0000"), Decimal("2.0000")), (2, Decimal("2.0000"), None)]
    assert sorted(r[0] for r in rejected.select("change_seq").collect()) == [6, 8]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_insert_new_lines(spark, sf):
    root = data_dir(sf)
    lines = spark.read.parquet(f"{root}/sales_orders.parquet")
    feed = spark.read.parquet(f"{root}/line_changes.parquet")
    present = {r[0] for r in lines.select("row_id").collect()}
    expected = []
    seen = set()
    for r in sorted(feed.where("op = 'insert'").collect(), key=lambda r: r["change_seq"]):
        if r["change_seq"] in seen:
            continue
        seen.add(r["change_seq"])
        if r["row_id"] in present:
            expected.append((r["change_seq"], r["row_id"], "rejected_duplicate_key"))
        else:
            present.add(r["row_id"])
            expected.append((r["change_seq"], r["row_id"], "inserted"))
    assert_same_rows(rows_of_spark(jobs.insert_new_lines(spark, root)), expected)


def brute_force_groups(rows):
    parent = {r["customer_id"]: r["customer_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for r in rows:
        name = " ".join(p for p in unicodedata.normalize("NFC", r["customer_name"]).lower()
                        .strip(" ").split(" ") if p)
        keys = [("n", name)]
        if r["postal_code"] is not None and r["city"] is not None:
            keys.append(("a", r["postal_code"], r["city"]))
        for k in keys:
            if k in by_key:
                union(by_key[k], r["customer_id"])
            else:
                by_key[k] = r["customer_id"]
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    return [(cid, min(g), len(g)) for g in groups.values() for cid in g]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_customer_identity_groups(spark, sf):
    root = data_dir(sf)
    rows = [r.asDict() for r in spark.read.parquet(f"{root}/customers.parquet").collect()]
    assert_same_rows(rows_of_spark(jobs.customer_identity_groups(spark, root)),
                     brute_force_groups(rows))


@pytest.mark.parametrize("chunk", [1, 7])
def test_replay_across_chunks_equals_sequential(spark, chunk):
    # Narrow change_seq ranges split every line's changes over many chunks,
    # exercising the carried state between chunks.
    root = data_dir("odd")
    lines = spark.read.parquet(f"{root}/sales_orders.parquet")
    feed = spark.read.parquet(f"{root}/line_changes.parquet")
    table, audit, rejected = brute_force_replay(
        [r.asDict() for r in lines.collect()], [r.asDict() for r in feed.collect()])
    r = changes.replay_changes(lines, feed, chunk=chunk)
    expected = [tuple(row[c] for c in LINE_COLUMNS) for row in table.values()]
    assert_same_rows(rows_of_spark(r.lines), expected)
    got_audit = sorted(tuple(x) for x in r.audit.select(
        "change_seq", "row_id", "old_sales", "new_sales", "old_profit", "new_profit",
        "changed_at", "changed_by").collect())
    assert got_audit == sorted(audit)
    assert sorted(x[0] for x in changes.rejected_changes(r).select("change_seq").collect()) == sorted(rejected)


@pytest.mark.parametrize("chunk", [1, 5])
def test_chunked_orderings_equal_plain_ones(spark, chunk):
    # Narrow id ranges put a line's entries in many ranges; results must not change.
    from ordercraft.operators import audit
    root = data_dir("odd")
    log = spark.read.parquet(f"{root}/sales_audit_log.parquet")
    feed = spark.read.parquet(f"{root}/line_changes.parquet")
    assert_same_rows(rows_of_spark(audit.line_sales_history(log, chunk=chunk)),
                     rows_of_spark(audit.line_sales_history(log)))
    assert_same_rows(rows_of_spark(changes.late_change_report(feed, chunk=chunk)),
                     rows_of_spark(changes.late_change_report(feed)))


def test_scd2_history_across_ranges(spark):
    # One-second ranges split customers' updates over many ranges; the history must not change.
    from ordercraft.operators import customers
    root = data_dir("odd")
    c = spark.read.parquet(f"{root}/customers.parquet")
    u = spark.read.parquet(f"{root}/customer_updates.parquet")
    assert_same_rows(rows_of_spark(customers.customer_scd2_history(c, u, range_seconds=1)),
                     rows_of_spark(customers.customer_scd2_history(c, u)))
    expected = duck(root).execute(sql.CUSTOMER_SCD2_HISTORY).fetchall()
    assert_same_rows(rows_of_spark(customers.customer_scd2_history(c, u, range_seconds=1)), expected)


def test_time_zone_does_not_change_results(spark):
    # The same jobs under a session zone with daylight saving give the same rows.
    from ordercraft.operators import customers
    root = data_dir("sf0.01")
    feed = spark.read.parquet(f"{root}/line_changes.parquet")
    c = spark.read.parquet(f"{root}/customers.parquet")
    u = spark.read.parquet(f"{root}/customer_updates.parquet")
    from ordercraft import jobs as named
    utc_late = rows_of_spark(changes.late_change_report(feed))
    utc_hist = rows_of_spark(customers.customer_scd2_history(c, u, range_seconds=60))
    utc_as_of = rows_of_spark(named.sales_as_of(spark, root))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(rows_of_spark(changes.late_change_report(feed)), utc_late)
        assert_same_rows(rows_of_spark(customers.customer_scd2_history(c, u, range_seconds=60)), utc_hist)
        assert_same_rows(rows_of_spark(named.sales_as_of(spark, root)), utc_as_of)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_snapshot_audit_defaults_and_serials(spark):
    # Made-up lines for the test: sales 1 -> 2, 1 -> NULL, NULL -> 1, NULL -> NULL, profit-only edit.
    import datetime as dt
    schema = spark.read.parquet(f"{data_dir('sf0.001')}/sales_orders.parquet").schema
    d = dt.date(2024, 1, 1)

    def line(rid, sales, profit):
        return (rid, f"SO-{rid}", d, d, "Same Day", "C1", "P1", sales, 1, Decimal("0.00"), profit)

    one, two = Decimal("1.0000"), Decimal("2.0000")
    before = spark.createDataFrame([line(1, one, one), line(2, one, one), line(3, None, one),
                                    line(4, None, one), line(5, one, one)], schema)
    after = spark.createDataFrame([line(1, two, one), line(2, None, one), line(3, one, one),
                                   line(4, None, one), line(5, one, two)], schema)
    log = spark.read.parquet(f"{data_dir('sf0.001')}/sales_audit_log.parquet")
    start = log.agg({"log_id": "max"}).first()[0]
    now = dt.datetime(2025, 5, 1, 12, 0)
    rows = changes.audit_snapshot_changes(before, after, log, now=now, user="tester").collect()
    assert [(r["log_id"], r["row_id"], r["old_sales"], r["new_sales"]) for r in sorted(rows)] == [
        (start + 1, 1, one, two), (start + 2, 2, one, None), (start + 3, 3, None, one)]
    assert {r["changed_by"] for r in rows} == {"tester"} and {r["changed_at"] for r in rows} == {now}
    # an explicit NULL is kept; only omitted columns get their default
    regions = spark.createDataFrame([(1, "West", None)], "region_id bigint, region_name string, country string")
    assert changes.apply_defaults(regions, ["country"]).first()["country"] is None
    assert changes.apply_defaults(regions.drop("country"), ["country"]).first()["country"] == "United States"


def test_bulk_discount_by_hand(spark):
    t = small_tables(spark)
    after = {r["row_id"]: str(r["discount"]) for r in changes.bulk_discount(t).collect()}
    # the only phone bought by a customer in the West is line 4
    assert after == {i: "0.15" if i == 4 else "0.10" for i in range(1, 9)}


def test_insert_refuses_repeated_new_keys(spark):
    rows = small_tables(spark).regions
    with pytest.raises(changes.KeyConflict):
        changes.insert_rows(rows.limit(0), rows.union(rows), "region_id")
    assert changes.insert_rows(rows.limit(0), rows, "region_id").count() == 2


def test_replay_reads_the_line_table_once(spark):
    from pyspark.sql import functions as F

    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(row_id):
        read.add(1)
        return row_id

    lines = small_tables(spark).sales_orders
    feed = lines.where("row_id < 4").select(
        F.col("row_id").alias("change_seq"), F.lit("update").alias("op"), F.array(F.lit("sales")).alias("set_columns"),
        "row_id", *[c for c in LINE_VALUE_COLUMNS if c != "sales"], F.lit(7).cast("decimal(10,4)").alias("sales"),
        F.lit("2025-01-01").cast("timestamp_ntz").alias("changed_at"), F.lit("ann").alias("changed_by"))
    replay = changes.replay_changes(lines.withColumn("row_id", counted.asNondeterministic()("row_id")), feed)
    assert sorted((r["row_id"], r["sales"]) for r in replay.touched.collect()) == [(i, Decimal(7)) for i in (1, 2, 3)]
    assert replay.audit.count() == 3
    assert read.value == 8
