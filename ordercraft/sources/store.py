"""A versioned store that publishes several Parquet tables at once.

Each publish writes its new tables to folders of their own under ``<root>/data`` and
then a manifest ``<root>/_manifests/<version>.json`` naming the files of every
table in that version. The manifest is written to a temporary name and renamed
into place last, so a reader that takes the newest manifest never sees a
half-written version, and a failed publish leaves the previous version current.
Tables that a publish does not change are carried over by path, not rewritten;
a table may consist of several paths (a base and appended parts).

Edits of a table with a key are stored as layers of changed rows over its base: new
images of rows, and marks for deleted ones. Reading merges them, the latest layer
winning, so an edit writes as much as it changes. After ``MAX_LAYERS`` layers they are
merged into one, or into a new base once they hold a quarter of its rows.

All file access goes through Hadoop's FileSystem API, so the root can be any
file system the cluster can reach.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELETED = "_deleted"  # marks rows of a layer that are no longer in the table
MAX_LAYERS = 8


class _FS:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._path(p)

    def exists(self, p: str) -> bool:
        return self.fs.exists(self.path(p))

    def write_text(self, p: str, text: str) -> None:
        tmp = f"{p}.tmp-{uuid.uuid4().hex[:8]}"
        out = self.fs.create(self.path(tmp), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not self.fs.rename(self.path(tmp), self.path(p)):
            raise OSError(f"could not publish {p}: another writer committed this version")

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def list_names(self, p: str) -> list[str]:
        if not self.fs.exists(self.path(p)):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]

    def delete(self, p: str) -> None:
        self.fs.delete(self.path(p), True)


class TableStore:
    """Versioned tables under ``root``; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)
        self._written: list[str] = []   # data folders and manifests made by this object

    # ---- reading -------------------------------------------------------
    def versions(self) -> list[int]:
        names = self._fs.list_names(f"{self.root}/_manifests")
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def manifest(self, version: int | None = None) -> dict:
        version = self.current_version() if version is None else version
        if version is None:
            return {"version": 0, "tables": {}, "meta": {}}
        return json.loads(self._fs.read_text(f"{self.root}/_manifests/{version:08d}.json"))

    def has(self, name: str, version: int | None = None) -> bool:
        return name in self.manifest(version)["tables"]

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self.read_entry(self.manifest(version)["tables"][name])

    def read_entry(self, entry: dict) -> DataFrame:
        """The rows of a table as a manifest describes it."""
        base = (self.spark.read.schema(entry["schema"]).parquet(*entry["paths"])
                if entry["paths"] else self.spark.createDataFrame([], entry["schema"]))
        if not entry.get("layers"):
            return base
        changed = self._changed_rows(entry)
        kept = base.join(changed.select(*entry["key"]), entry["key"], "left_anti").select(*base.columns)
        return kept.unionByName(changed.where(~F.col(DELETED)).select(*base.columns))

    def _changed_rows(self, entry: dict) -> DataFrame:
        """One row for each key in the layers, from the last that has it."""
        layers = [self.spark.read.schema(f"{entry['schema']}, `{DELETED}` boolean").parquet(*layer["paths"])
                  .withColumn("_layer", F.lit(i)) for i, layer in enumerate(entry["layers"])]
        rows = reduce(DataFrame.unionByName, layers).withColumn(DELETED, F.coalesce(DELETED, F.lit(False)))
        if len(layers) > 1:
            values = [c for c in rows.columns if c not in (*entry["key"], "_layer")]
            rows = (rows.groupBy(*entry["key"]).agg(F.max_by(F.struct(*values), "_layer").alias("_row"))
                    .select(*entry["key"], "_row.*"))
        return rows.drop("_layer")

    def changed_keys(self, before: dict, after: dict, key: str) -> DataFrame | None:
        """Keys of the rows that a table gained, lost or changed from one manifest entry to a later one.

        Only the files added in between are read. None if the table was rewritten since, so
        that any row may differ.
        """
        old, new = (set(_files(entry)) for entry in (before, after))
        if not old <= new:
            return None
        added = sorted(new - old)
        schema = next(f for f in T.StructType.fromDDL(after["schema"]).fields if f.name == key)
        if not added:
            return self.spark.createDataFrame([], T.StructType([schema]))
        return self.spark.read.schema(T.StructType([schema])).parquet(*added).distinct()

    def meta(self, version: int | None = None) -> dict:
        return self.manifest(version).get("meta", {})

    # ---- writing -------------------------------------------------------
    def publish(self, tables: dict[str, DataFrame] | None = None,
                appends: dict[str, list[str]] | None = None,
                meta: dict | None = None, drop: tuple[str, ...] = (),
                changes: dict[str, tuple[list[str], DataFrame]] | None = None) -> int:
        """Write ``tables`` (replacing those names), add ``appends`` (extra
        paths of already written parts) and ``changes`` (a table's key and its changed
        rows, see ``with_changes``) and commit all as one new version."""
        base = self.manifest()
        entries = {k: v for k, v in base["tables"].items() if k not in drop}
        for name, df in (tables or {}).items():
            entries[name] = self.new_entry(name, df)
        for name, paths in (appends or {}).items():
            entries[name] = self.with_parts(entries[name], list(paths))
        for name, (key, rows) in (changes or {}).items():
            entries[name] = self.with_changes(name, entries[name], key, rows)
        return self.commit(base, entries, meta)

    def commit(self, base: dict, entries: dict, meta: dict | None = None) -> int:
        """Make ``entries`` the version after manifest ``base``; refused if there is one already."""
        version = base["version"] + 1
        manifest = {"version": version, "tables": entries,
                    "meta": {**base.get("meta", {}), **(meta or {})}}
        path = f"{self.root}/_manifests/{version:08d}.json"
        self._fs.write_text(path, json.dumps(manifest))
        self._written.append(path)
        return version

    def new_entry(self, name: str, df: DataFrame) -> dict:
        return {"paths": [self._write(f"data/{name}", df)], "schema": _ddl(df)}

    def with_parts(self, entry: dict, paths: list[str]) -> dict:
        """``entry`` with parts whose keys are all new to the table."""
        layers = entry.get("layers", [])
        if not layers:
            return {**entry, "paths": entry["paths"] + paths}
        if layers[-1]["parts"]:
            return {**entry, "layers": [*layers[:-1], {"paths": layers[-1]["paths"] + paths, "parts": True}]}
        return {**entry, "layers": [*layers, {"paths": paths, "parts": True}]}

    def with_changes(self, name: str, entry: dict, key: list[str], rows: DataFrame) -> dict:
        """``entry`` with ``rows`` in place of those with the same ``key``.

        Each key comes once. Rows whose column ``_deleted`` is true leave the table.
        """
        path = self._write(f"changes/{name}", rows)
        entry = {**entry, "key": list(key), "layers": [*entry.get("layers", []), {"paths": [path], "parts": False}]}
        return self.compact(name, entry) if len(entry["layers"]) > MAX_LAYERS else entry

    def compact(self, name: str, entry: dict) -> dict:
        """``entry`` with its layers merged into one, or with the base if they hold a quarter of its rows."""
        changed = self._changed_rows(entry)
        whole = self.spark.read.parquet(*entry["paths"]).count() if entry["paths"] else 0
        path = self._write(f"changes/{name}", changed)
        entry = {**entry, "layers": [{"paths": [path], "parts": False}]}
        if 4 * self.spark.read.parquet(path).count() < whole:
            return entry
        return self.new_entry(name, self.read_entry(entry))

    def write_part(self, name: str, df: DataFrame, part: str) -> str:
        """Write one appendable part of table ``name``; returns its path. The
        part becomes visible only when a ``publish`` lists it."""
        return self._write(f"parts/{name}/{part}", df)

    def _write(self, place: str, df: DataFrame) -> str:
        """Write ``df`` to a folder of its own; a failed attempt's files are never reused."""
        path = f"{self.root}/{place}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        self._written.append(path)
        return path

    def remove_outdated(self) -> list[str]:
        """Delete the versions before the current one that this object published, with the
        files only they use. Returns the version files left by other runs, for their owner
        to remove."""
        current = self.current_version()
        newest = f"{self.root}/_manifests/{current:08d}.json" if current else None
        entries = self.manifest()["tables"].values()
        used = {p for e in entries for p in _files(e)}
        outdated = [p for p in self._written if p != newest and p not in used]
        # Manifests go first, so no version names files that are gone.
        for path in sorted(outdated, key=lambda p: not p.endswith(".json")):
            self._fs.delete(path)
        self._written = [p for p in self._written if p not in outdated]
        return [f"{self.root}/_manifests/{v:08d}.json" for v in self.versions() if v != current]


def _files(entry: dict) -> list[str]:
    """The folders that a manifest entry names, of the base and of all layers."""
    return [*entry["paths"], *[p for layer in entry.get("layers", []) for p in layer["paths"]]]


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
