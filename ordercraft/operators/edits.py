"""Edits of stored tables under their declared rules, as batches of steps.

A step is an insert, an update or a delete. Its rows are found once, as pairs of what a
row was and what it becomes; everything else works on these pairs: the rule checks, the
audit rows of changed sales and the rows written to the store. The cost of a step is
thus its own rows, apart from the search for them and for keys they refer to.

A batch is published as one version. If a step breaks a rule, nothing is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.ordering import materialize
from ordercraft.operators.changes import AUDIT_COLUMNS, apply_defaults, assign_serial
from ordercraft.operators.quality import check_rows, check_unique
from ordercraft.schema import SPECS, TableSpec, Tables
from ordercraft.sources.store import DELETED, TableStore

AUDIT_LOG = "sales_audit_log"


@dataclass(frozen=True)
class Insert:
    """New rows; columns that are left out get their default or NULL."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Update:
    """New values, computed from the old ones, for the rows where a condition is true."""

    table: str
    where: Column | Callable[[Tables], Column]
    values: dict[str, Column]


@dataclass(frozen=True)
class Delete:
    """Removes the rows where a condition is true."""

    table: str
    where: Column | Callable[[Tables], Column]


@dataclass(frozen=True)
class Savepoint:
    """Names the state that ``RollBack`` returns to."""

    name: str


@dataclass(frozen=True)
class RollBack:
    """Undoes the steps since a savepoint."""

    name: str


Step = Insert | Update | Delete | Savepoint | RollBack


class BrokenRules(ValueError):
    """An edit breaks declared rules; ``examples`` holds some of its violations."""

    def __init__(self, examples: list):
        super().__init__("; ".join(f"{v['table_name']}.{v['column_name']} {v['row_key']}: {v['rule']}" for v in examples))
        self.examples = examples


class _Batch:
    """The tables of a store with the steps done so far, not yet published."""

    def __init__(self, store: TableStore):
        self.store, self.base = store, store.manifest()
        self.entries = dict(self.base["tables"])

    def read(self, name: str) -> DataFrame:
        return self.store.read_entry(self.entries[name])

    def tables(self) -> Tables:
        return Tables(**{n: self.read(n) for n in Tables.__dataclass_fields__ if n in self.entries})

    def pairs(self, step: Insert | Update | Delete) -> DataFrame:
        """The rows a step touches: ``old`` and ``new``, one of them NULL for inserts and deletes."""
        table = self.read(step.table)
        if isinstance(step, Insert):
            rows = apply_defaults(step.rows, [c for c in table.columns if c == "country"])
            rows = rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(table.schema[c].dataType).alias(c)
                                 for c in table.columns])
            new = F.struct(*rows.columns)
            return rows.select(F.when(F.lit(False), new).alias("old"), new.alias("new"))
        where = step.where(self.tables()) if callable(step.where) else step.where
        old = F.struct(*table.columns)
        if isinstance(step, Delete):
            return table.where(where).select(old.alias("old"), F.when(F.lit(False), old).alias("new"))
        new = F.struct(*[(step.values[c].cast(table.schema[c].dataType) if c in step.values else F.col(c)).alias(c)
                         for c in table.columns])
        return table.where(where).select(old.alias("old"), new.alias("new"))

    def check(self, step: Insert | Update | Delete, spec: TableSpec, pairs: DataFrame) -> list[DataFrame]:
        """Violations of the rules that the step's rows can break."""
        found, key = [], spec.key[0]
        columns = [*step.values] if isinstance(step, Update) else spec.schema.names
        if not isinstance(step, Delete):
            rows = pairs.select("new.*")
            own = replace(spec, not_null=[c for c in spec.not_null if c in columns], unique=[],
                          domains={c: v for c, v in spec.domains.items() if c in columns},
                          max_length={c: n for c, n in spec.max_length.items() if c in columns})
            if own.not_null or own.domains or own.max_length:
                found.append(check_rows(rows, own))
            for column, (parent, parent_key) in spec.foreign_keys.items():
                if column in columns:
                    parents = self.read(parent).select(F.col(parent_key).alias(column))
                    orphans = rows.where(F.col(column).isNotNull()).join(parents, column, "left_anti")
                    found.append(_violations(orphans, spec.name, "foreign_key", column, key))
            for column in [c for c in [key, *spec.unique] if c in columns]:
                # Rows keep their places: what they held before is free for others of the batch.
                given_up = pairs.where("old is not null").select(F.col(f"old.{column}").alias(column))
                taken = self.read(spec.name).select(column).join(rows.select(column), column, "left_semi")
                taken = taken.join(given_up, column, "left_anti")
                found.append(_violations(rows.join(taken, column, "left_semi"), spec.name, "duplicate_key", column, key))
                found.append(check_unique(rows, replace(spec, key=[column], unique=[])))
        if isinstance(step, Delete) or key in columns:
            # Keys that go away must not be referred to.
            gone = (pairs.where("old is not null").select(F.col(f"old.{key}").alias(key))
                    .join(pairs.where("new is not null").select(F.col(f"new.{key}").alias(key)), key, "left_anti"))
            for child in SPECS.values():
                for column, (parent, _) in child.foreign_keys.items():
                    if parent == spec.name and child.name in self.entries:
                        children = self.read(child.name).join(gone.select(F.col(key).alias(column)), column, "left_semi")
                        found.append(_violations(children, child.name, "still_referenced", column, child.key[0]))
        return found

    def apply(self, step: Insert | Update | Delete, now: dt.datetime | None, user: str | None) -> None:
        spec = SPECS[step.table]
        pairs = materialize(self.pairs(step))
        examples = []
        for violations in self.check(step, spec, pairs):
            examples += violations.limit(20 - len(examples)).collect() if len(examples) < 20 else []
        if examples:
            raise BrokenRules(examples)
        if step.table == "sales_orders" and isinstance(step, Update) and AUDIT_LOG in self.entries:
            self.audit(pairs, now, user)
        key = spec.key[0]
        old = pairs.where("old is not null").select("old.*")
        if isinstance(step, Delete):
            changed = old.withColumn(DELETED, F.lit(True))
        else:
            changed = pairs.select("new.*").withColumn(DELETED, F.lit(False))
            if isinstance(step, Update) and key in step.values:
                gone = old.join(changed.select(key), key, "left_anti")
                changed = changed.unionByName(gone.withColumn(DELETED, F.lit(True)))
        self.entries[step.table] = self.store.with_changes(step.table, self.entries[step.table], spec.key, changed)

    def audit(self, pairs: DataFrame, now: dt.datetime | None, user: str | None) -> None:
        """Log old and new sales and profit of the lines whose sales change."""
        edits = (pairs.where(~F.col("old.sales").eqNullSafe(F.col("new.sales")))
                 .select(F.col("new.row_id").alias("row_id"),
                         *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("sales", "profit") for side in ("old", "new")]))
        edits = apply_defaults(edits, ["changed_at", "changed_by"], now, user)
        rows = assign_serial(edits, self.read(AUDIT_LOG), "log_id", [F.col("row_id").asc()])
        part = self.store.write_part(AUDIT_LOG, rows.select(*AUDIT_COLUMNS), "edits")
        self.entries[AUDIT_LOG] = self.store.with_parts(self.entries[AUDIT_LOG], [part])


def _violations(rows: DataFrame, table: str, rule: str, column: str, key: str) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                       F.col(key).cast("string").alias("row_key"), F.col(column).cast("string").alias("value"))


def apply_edits(store: TableStore, steps: Sequence[Step], now: dt.datetime | None = None,
                user: str | None = None) -> int:
    """Apply ``steps`` in order to the star tables of ``store`` and publish them as one version.

    Each step sees what the steps before it did. New rows and updated columns must obey
    the declared rules: NOT NULL, allowed values, text widths, unique keys and names, and
    references in both directions. The first step that breaks one raises ``BrokenRules``
    and leaves every table as it was. Updates that change a line's sales add rows to
    ``sales_audit_log``, with ``now`` and ``user`` or else the current time and account.
    """
    batch, savepoints = _Batch(store), {}
    for step in steps:
        if isinstance(step, Savepoint):
            savepoints[step.name] = dict(batch.entries)
        elif isinstance(step, RollBack):
            batch.entries = dict(savepoints[step.name])
        else:
            batch.apply(step, now, user)
    return store.commit(batch.base, batch.entries)
