"""Stored tables: named, external, unpartitioned Parquet tables in the catalog.

Stock Spark cannot run ``DELETE``, ``MERGE`` or ``CREATE OR REPLACE`` on a
plain Parquet table, so every change that rewrites rows goes through one
*staged write*:

1. the new contents are written to a fresh, uniquely named folder;
2. only when that write has committed is the table name pointed at it
   (``createTable`` for a new name, ``ALTER TABLE ... SET LOCATION`` when the
   columns are unchanged, drop-and-create when the schema changes).

A failed write therefore leaves the table readable as it was.  Superseded
folders are kept: DataFrames built before the change keep reading them, until
``expire_versions`` is asked to remove them.
Adding a column is a catalog change only and rewrites no data file.

While many batches change a table one after the other (``sources.batch_states``), its name is a
view of the rows that one batch left.  Whatever replaces the table's rows makes it a table again.

The catalog is the only record of state.  ``change`` notices when another run has changed
the table since it was read, and starts again from there; runs of one process can't miss each
other.  All other writes assume one writer per table.
"""

from __future__ import annotations

import datetime as dt
import re
import threading
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewright.functions.columns import sql_type_text
from tablewright.session import shared_dir


# Held while a name is checked and pointed at a new version.
_POINTING = threading.Lock()

# Where the rows of many states are stored together: the batch that brought a row, and the one that replaces it.
SINCE, UNTIL = "_since", "_until"
# The place of a version that is such a state: the folder, the batch and, at times, the run.
_STATE = re.compile(rf"(.+)/{SINCE}=(-?\d+)(?:-run\d+)?")


class UnsupportedTable(Exception):
    """Raised for tables the maintenance jobs must not mutate."""


@dataclass(frozen=True)
class TableName:
    """A three-part table name: catalog, database, table."""

    catalog: str
    database: str
    table: str

    @classmethod
    def of(cls, catalog: str, database: str, table: str) -> "TableName":
        for part in (catalog, database, table):
            if not part:
                raise ValueError("table name parts must not be empty")
        return cls(catalog, database, table)

    @classmethod
    def parse(cls, text: str, catalog: str = "spark_catalog", database: str = "default") -> "TableName":
        """Parse ``table``, ``db.table`` or ``catalog.db.table``; parts may be backquoted."""
        parts = [p.replace("``", "`") for p in _split_name(text)]
        if len(parts) == 1:
            return cls.of(catalog, database, parts[0])
        if len(parts) == 2:
            return cls.of(catalog, parts[0], parts[1])
        if len(parts) == 3:
            return cls.of(*parts)
        raise ValueError(f"not a table name: {text!r}")

    @property
    def quoted(self) -> str:
        """Each part quoted as an identifier, safe to pass to ``IDENTIFIER(:t)``."""
        return ".".join(_quote(p) for p in (self.catalog, self.database, self.table))

    def __str__(self) -> str:
        return f"{self.catalog}.{self.database}.{self.table}"


def _quote(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"


_NAME_PART = re.compile(r"`((?:[^`]|``)*)`|([^.`]+)")


def _split_name(text: str) -> list[str]:
    parts, pos = [], 0
    while pos <= len(text):
        m = _NAME_PART.match(text, pos)
        if not m:
            raise ValueError(f"not a table name: {text!r}")
        parts.append(m.group(1) if m.group(1) is not None else m.group(2).strip())
        pos = m.end()
        if pos == len(text):
            return parts
        if text[pos] != ".":
            raise ValueError(f"not a table name: {text!r}")
        pos += 1
    raise ValueError(f"not a table name: {text!r}")


def schema_text(schema: T.StructType) -> list[tuple[str, str]]:
    """Column names with SQL type text; nullability ignored."""
    return [(f.name, sql_type_text(f.dataType)) for f in schema.fields]


class TableStore:
    """Create, read, rewrite and alter stored tables through the session catalog.

    ``root`` is the folder under which new table versions are written; it must
    be reachable by every executor.  Without it, new versions go next to the
    table's current folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._checked: set[TableName] = set()
        self._append_paths: dict[TableName, str] = {}
        # Folders written by this object, the only ones it may remove.
        self._versions: dict[TableName, list[tuple[str, float]]] = {}
        self._stages: dict[str, list[str]] = {}
        self._state_tables: dict[str, TableName] = {}

    # -- reading -----------------------------------------------------------
    def exists(self, name: TableName) -> bool:
        return self.spark.catalog.tableExists(name.quoted)

    def read(self, name: TableName) -> DataFrame:
        """The table's current rows, read by name."""
        return self.spark.table(name.quoted)

    def sql(self, text: str, name: TableName, **args) -> DataFrame:
        """Run ``text`` with the table bound to ``IDENTIFIER(:t)``; no name is spliced in."""
        return self.spark.sql(text, args={"t": name.quoted, **args})

    def details(self, name: TableName) -> dict[str, str]:
        rows = self.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:t)", name).collect()
        found = {r.col_name: r.data_type for r in rows if r.col_name in ("Type", "Provider", "Location", "Comment")}
        if found.get("Type") == "VIEW" and _STATE.fullmatch(found.get("Comment", "")):
            found["Location"] = found["Comment"]
        return found

    def _shows_state(self, name: TableName) -> bool:
        return _STATE.fullmatch(self.details(name).get("Location", "")) is not None

    def location(self, name: TableName) -> str:
        return self.details(name)["Location"]

    # -- checks ------------------------------------------------------------
    def check_mutable(self, name: TableName) -> None:
        """Refuse managed, partitioned, bucketed or non-Parquet tables.

        Rewriting such a table by repointing its folder would either delete
        data (managed) or keep old rows (partitioned).  A table this store
        created or has checked already is not checked again.
        """
        if name in self._checked:
            return
        info = self.details(name)
        if _STATE.fullmatch(info.get("Location", "")):
            self._checked.add(name)
            return
        if info.get("Type", "").upper() != "EXTERNAL":
            raise UnsupportedTable(f"{name} is not an external table")
        if info.get("Provider", "").lower() != "parquet":
            raise UnsupportedTable(f"{name} is not stored as Parquet")
        for col in self.spark.catalog.listColumns(name.quoted):
            if col.isPartition or col.isBucket:
                raise UnsupportedTable(f"{name} is partitioned or bucketed")
        self._checked.add(name)

    # -- writing -----------------------------------------------------------
    def _new_version_dir(self, name: TableName, run: int | None = None) -> str:
        base = self.root
        if base is None:
            if not self.exists(name):
                raise ValueError(f"a root folder is needed to create {name}")
            place = self.location(name).rstrip("/")
            state = _STATE.fullmatch(place)
            base = (state[1] if state else place).rsplit("/", 1)[0]
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        suffix = "" if run is None else f"-run{run}"
        return f"{base}/{name.database}.{name.table}/v-{stamp}-{uuid.uuid4().hex[:8]}{suffix}"

    def current_run(self, name: TableName) -> int | None:
        """The ``run`` given when the table's current version was written, if any."""
        found = re.search(r"-run(\d+)/?$", self.location(name))
        return int(found[1]) if found else None

    def create_or_replace(
        self, df: DataFrame, name: TableName, before_pointing: Callable[[str], None] | None = None, run: int | None = None
    ) -> None:
        """Store ``df`` under ``name``, replacing rows and schema of any table there.

        Never appends.  The write happens before the catalog changes, so a
        failing ``df`` leaves the old table readable.  ``before_pointing`` is
        given the new folder once it is written and before the name points at it.
        ``run`` becomes part of the folder's name, so that pointing at it also
        records which run did.
        """
        if self.exists(name):
            self.check_mutable(name)
        path = self._new_version_dir(name, run)
        self._versions.setdefault(name, []).append((path, time.time()))
        df.write.mode("errorifexists").parquet(path)
        if before_pointing:
            before_pointing(path)
        self._point(name, path, df.schema)

    def rewrite(
        self, df: DataFrame, name: TableName, before_pointing: Callable[[str], None] | None = None, run: int | None = None
    ) -> None:
        """Replace the rows of an existing table with ``df`` (staged write)."""
        if not self.exists(name):
            raise ValueError(f"{name} does not exist")
        self.create_or_replace(df, name, before_pointing, run)

    def change(self, name: TableName, step: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the table's rows with ``step(rows)``, beside other runs that do the same.

        If the table was changed since it was read, the result is dropped and ``step`` is
        applied to the new rows.  That another run got ahead means that it is done, so this ends.
        """
        self.check_mutable(name)
        while True:
            seen = self.location(name), self.spark.table(name.quoted).schema
            df = step(self.read(name))
            path = self._new_version_dir(name)
            df.write.mode("errorifexists").parquet(path)
            with _POINTING:
                if (self.location(name), self.read(name).schema) == seen:
                    self._point(name, path, df.schema)
                    self._versions.setdefault(name, []).append((path, time.time()))
                    return
            self._remove(path)

    def _point(self, name: TableName, path: str, schema: T.StructType) -> None:
        catalog = self.spark.catalog
        if not self.exists(name):
            self._ensure_database(name)
            catalog.createTable(name.quoted, path=path, source="parquet", schema=schema)
            self._checked.add(name)
            return
        state, old_path = _STATE.fullmatch(path), self.location(name)
        if state or _STATE.fullmatch(old_path):
            self._point_with_states(name, path, schema, old_path)
            return
        old_schema = self.read(name).schema
        if schema_text(old_schema) == schema_text(schema):
            self._append_paths.pop(name, None)
            self.sql("ALTER TABLE IDENTIFIER(:t) SET LOCATION :loc", name, loc=path)
            catalog.refreshTable(name.quoted)
            return
        self.sql("DROP TABLE IDENTIFIER(:t)", name)
        self._append_paths.pop(name, None)
        try:
            catalog.createTable(name.quoted, path=path, source="parquet", schema=schema)
        except Exception:
            catalog.createTable(name.quoted, path=old_path, source="parquet", schema=old_schema)
            raise

    def _point_with_states(self, name: TableName, path: str, schema: T.StructType, old_path: str) -> None:
        """Point a name at a state, or at a folder after it has shown a state."""
        was_view, old_schema = _STATE.fullmatch(old_path) is not None, self.read(name).schema
        state = _STATE.fullmatch(path)
        self._append_paths.pop(name, None)
        if state and was_view:
            self._show_state(name, path, schema)
            return
        old_text = self.sql("SHOW CREATE TABLE IDENTIFIER(:t)", name).first()[0] if was_view else None
        self.sql(f"DROP {'VIEW' if was_view else 'TABLE'} IDENTIFIER(:t)", name)
        try:
            if state:
                self._show_state(name, path, schema)
            else:
                self.spark.catalog.createTable(name.quoted, path=path, source="parquet", schema=schema)
        except Exception:
            if was_view:
                self.spark.sql(old_text)
            else:
                self.spark.catalog.createTable(name.quoted, path=old_path, source="parquet", schema=old_schema)
            raise

    def _show_state(self, name: TableName, path: str, schema: T.StructType) -> None:
        folder, batch = _STATE.fullmatch(path).groups()
        columns = ", ".join(_quote(c) for c in schema.names)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name.quoted} COMMENT '{path}' AS SELECT {columns} "
            f"FROM {self._state_tables[folder].quoted} WHERE {SINCE} <= {batch} AND {UNTIL} > {batch}"
        )

    def _ensure_database(self, name: TableName) -> None:
        if self.spark.catalog.databaseExists(f"{_quote(name.catalog)}.{_quote(name.database)}"):
            return
        if self.root is None:
            raise ValueError(f"database {name.database} does not exist and no root folder is set")
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:d) LOCATION :loc",
            args={"d": f"{_quote(name.catalog)}.{_quote(name.database)}", "loc": f"{self.root}/{name.database}.db"},
        )

    def stage(self, df: DataFrame, label: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` once to a fresh folder and return it read back.

        For an intermediate result that a job uses several times: it is
        computed once, and plans built on it start from files instead of the
        whole lineage.  The folder is under the root, or under the cluster's
        shared folder (``spark.checkpoint.dir``) when the store has no root.
        """
        base = self.root or f"{shared_dir(self.spark)}/tablewright"
        path = f"{base}/_staged/{label}-{uuid.uuid4().hex[:8]}"
        self._stages.setdefault(label, []).append(path)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)  # partitioned results without rows have no files

    def append(self, df: DataFrame, name: TableName) -> None:
        """Add rows to a table (used for logs); creates the table when missing."""
        if not self.exists(name):
            self.create_or_replace(df, name)
            return
        self.check_mutable(name)
        if name not in self._append_paths and self._shows_state(name):
            self.rewrite(self.read(name), name)
        if name not in self._append_paths:
            self._append_paths[name] = self.location(name)
        df.select(*(_quote(c) for c in self.read(name).columns)).write.mode("append").parquet(self._append_paths[name])
        self.spark.catalog.refreshTable(name.quoted)

    def replace_partitioned(self, df: DataFrame, name: TableName, by: str, max_rows_per_file: int = 0) -> None:
        """Store ``df`` partitioned by one column, in place of any external Parquet table of that name.

        The new table is complete under another name before it takes the old one's place.
        """
        exists = self.exists(name)
        info = self.details(name) if exists else {}
        if exists and (info.get("Type", "").upper() != "EXTERNAL" or info.get("Provider", "").lower() != "parquet"):
            raise UnsupportedTable(f"{name} is not an external Parquet table")
        path = self._new_version_dir(name)
        self._versions.setdefault(name, []).append((path, time.time()))
        df.write.partitionBy(by).option("maxRecordsPerFile", max_rows_per_file).parquet(path)
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)
        new = TableName.of(name.catalog, name.database, f"{name.table}_{uuid.uuid4().hex[:8]}")
        self._ensure_database(name)
        self.sql(f"CREATE TABLE IDENTIFIER(:t) ({columns}) USING parquet PARTITIONED BY ({_quote(by)}) LOCATION '{path}'", new)
        self.spark.catalog.recoverPartitions(new.quoted)
        if exists:
            self.sql("DROP TABLE IDENTIFIER(:t)", name)
        self.spark.sql(f"ALTER TABLE {new.quoted} RENAME TO {_quote(name.database)}.{_quote(name.table)}")
        self._checked.discard(name)
        self._append_paths.pop(name, None)

    def replace_parts(self, df: DataFrame, name: TableName, by: str, parts: dict[int, tuple[bool, bool]]) -> None:
        """Give some partitions of a table new contents; the others stay as they are.

        ``parts`` says for each one whether ``df`` has rows for it and whether the table has it.
        """
        path = self._new_version_dir(name)
        df.write.partitionBy(by).parquet(path)
        for part, (filled, there) in parts.items():
            spec = f"PARTITION ({_quote(by)}={int(part)})"
            if not filled:
                change = f"DROP IF EXISTS {spec}"
            else:
                change = f"{spec} SET LOCATION '{path}/{by}={part}'" if there else f"ADD {spec} LOCATION '{path}/{by}={part}'"
            self.sql(f"ALTER TABLE IDENTIFIER(:t) {change}", name)
        self.spark.catalog.refreshTable(name.quoted)

    # -- states of a table that many batches change ---------------------------
    def create_states(self, rows: DataFrame, states: TableName) -> None:
        """Store the first rows of a table that holds many states, with ``SINCE`` and ``UNTIL`` as last columns."""
        folder = self._new_version_dir(states)
        self._state_tables[folder] = states
        rows.write.partitionBy(SINCE, UNTIL).option("path", folder).format("parquet").saveAsTable(states.quoted)

    def add_state(
        self, rows: DataFrame, states: TableName, name: TableName, batch: int,
        before_pointing: Callable[[str], None] | None = None, run: int | None = None,
    ) -> None:
        """Add the rows that ``batch`` brought and point ``name`` at the state after it."""
        folder = next(path for path, table in self._state_tables.items() if table == states)
        path = f"{folder}/{SINCE}={batch}" + ("" if run is None else f"-run{run}")
        rows.write.insertInto(states.quoted)
        if before_pointing:
            before_pointing(path)
        self._point(name, path, self.read(name).schema)
        self._versions.setdefault(name, []).append((path, time.time()))

    def state_of(self, path: str) -> tuple[TableName, int] | None:
        """The table and the batch of a version that is a state."""
        found = _STATE.fullmatch(path)
        return (self._state_tables[found[1]], int(found[2])) if found else None

    def _remove_states(self, gone: list[str], kept: list[str]) -> None:
        """Delete the rows that only states in ``gone`` show."""
        for folder in {_STATE.fullmatch(path)[1] for path in gone}:
            states = self._state_tables[folder]
            shown = [int(found[2]) for found in map(_STATE.fullmatch, kept) if found and found[1] == folder]
            if not shown:
                self.sql("DROP TABLE IDENTIFIER(:t)", states)
                self._remove(folder)
                continue
            parts = [tuple(int(v.split("=")[1]) for v in row[0].split("/")) for row in self.sql("SHOW PARTITIONS IDENTIFIER(:t)", states).collect()]
            unseen = [(since, until) for since, until in parts if not any(since <= batch < until for batch in shown)]
            if unseen:
                specs = ", ".join(f"PARTITION ({SINCE}={since}, {UNTIL}={until})" for since, until in unseen)
                self.sql(f"ALTER TABLE IDENTIFIER(:t) DROP IF EXISTS {specs}", states)
            for since, until in unseen:
                self._remove(f"{folder}/{SINCE}={since}/{UNTIL}={until}")

    # -- versions ----------------------------------------------------------
    def versions(self, name: TableName) -> list[str]:
        """Folders of the table's versions that this object wrote, oldest first, removed ones left out."""
        return [path for path, _ in self._versions.get(name, [])]

    def _file_system(self, path: str):
        """The file system of a path, and the path in its full form."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        system = hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return system, system.makeQualified(hadoop)

    def _remove(self, path: str) -> None:
        system, full = self._file_system(path)
        system.delete(full, True)

    def _folders_in_use(self) -> set[str]:
        """Locations that any name in the session's catalog points at."""
        found = set()
        for database in self.spark.catalog.listDatabases():
            for row in self.spark.sql(f"SHOW TABLE EXTENDED IN {_quote(database.name)} LIKE '*'").collect():
                place = re.search(rf"^(?:Location: |Comment: (?=.+/{SINCE}=))(.+)$", row.information, re.MULTILINE)
                if place:
                    found.add(str(self._file_system(place[1].strip())[1]))
        return found

    def expire_versions(self, name: TableName, keep: int = 5, min_age: dt.timedelta = dt.timedelta(0)) -> list[str]:
        """Delete superseded versions of a table and return their folders.

        The newest ``keep`` stay, and so does every version younger than ``min_age`` or that any
        name in the catalog points at.  Only folders written by this object are removed.
        """
        if keep < 1:
            raise ValueError("the current version has to stay")
        written, in_use = self._versions.get(name, []), self._folders_in_use()
        latest_start = time.time() - min_age.total_seconds()
        gone = [
            (path, at) for path, at in written[:-keep] if at <= latest_start and str(self._file_system(path)[1]) not in in_use
        ]
        self._versions[name] = [version for version in written if version not in gone]
        states = [path for path, _ in gone if _STATE.fullmatch(path)]
        for path, _ in gone:
            if path not in states:
                self._remove(path)
        self._remove_states(states, self.versions(name))
        return [path for path, _ in gone]

    def drop_staged(self, label: str) -> None:
        """Remove what ``stage`` wrote under ``label``; DataFrames that read it can't be used any more."""
        for path in self._stages.pop(label, []):
            self._remove(path)

    # -- schema changes ----------------------------------------------------
    def add_columns(self, name: TableName, columns: list[tuple[str, str]]) -> None:
        """Append nullable columns; existing rows read them as NULL.

        A name that exists already, in any letter case, is an error and the
        table is left unchanged.  No data file is rewritten.
        """
        self.check_mutable(name)
        if self._shows_state(name):
            self.rewrite(self.read(name), name)
        existing = {c.lower() for c in self.read(name).columns}
        seen = set()
        for col, dtype in columns:
            if col.lower() in existing or col.lower() in seen:
                raise ValueError(f"column {col!r} already exists in {name}")
            seen.add(col.lower())
        spec = ", ".join(f"{_quote(col)} {T.DataType.fromDDL(dtype).simpleString()}" for col, dtype in columns)
        self.sql(f"ALTER TABLE IDENTIFIER(:t) ADD COLUMNS ({spec})", name)
        self.spark.catalog.refreshTable(name.quoted)
