"""A folder of versioned Parquet tables, replaced and appended by commit.

Each write goes to a data folder of its own, and a table only changes when
a small commit record naming that folder is added to the store's log.
Readers use committed folders only, so

* a job that stops half-way leaves the previous contents in place, and a
  rerun simply commits a complete new version ("replace" never deletes);
* a write can carry a token (a batch id); a token already applied since the
  table was last reset is skipped, which makes replays exactly-once;
* nothing is ever removed, so a path handed to the store is never emptied.

The log is one folder of tiny JSON records written through Spark, so the
store works on any file system Spark can write to.  Each record is written
with ``errorifexists`` under its version number, so two writers cannot
commit the same version.  Several tables can be committed in one record
(a reset of the whole warehouse is a single commit).
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("table", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("token", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("schema", T.StringType()),
])


@dataclass(frozen=True)
class Commit:
    version: int
    table: str
    mode: str
    folder: str | None
    token: str | None
    rows: int
    schema: str


@dataclass(frozen=True)
class Staged:
    name: str
    folder: str
    path: str
    rows: int
    schema: T.StructType


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """``fresh`` says the root was just made for this store, so no log exists yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        # The log as this store last read or wrote it.  The store is the
        # only writer of its tables within a run; a second writer racing for
        # the same version fails on the commit record instead.
        self._log: list[Commit] | None = [] if fresh else None

    def _log_path(self) -> str:
        return f"{self.root}/_log"

    def log(self, refresh: bool = False) -> list[Commit]:
        """Every commit record of the store, oldest first (one small read)."""
        if self._log is None or refresh:
            try:
                rows = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self._log_path()}/*").collect()
            except AnalysisException:
                rows = []
            self._log = sorted((Commit(**r.asDict()) for r in rows), key=lambda c: c.version)
        return list(self._log)

    def commits(self, name: str) -> list[Commit]:
        return [c for c in self.log() if c.table == name]

    @staticmethod
    def _live(commits: list[Commit]) -> list[Commit]:
        """Commits that make up the current contents: the last overwrite on."""
        start = 0
        for i, c in enumerate(commits):
            if c.mode == "overwrite":
                start = i
        return commits[start:]

    @staticmethod
    def _since_reset(commits: list[Commit]) -> list[Commit]:
        """Commits since the table was last replaced without a token."""
        start = 0
        for i, c in enumerate(commits):
            if c.mode == "overwrite" and c.token is None:
                start = i
        return commits[start:]

    def exists(self, name: str) -> bool:
        return bool(self.commits(name))

    def tokens(self, name: str) -> set[str]:
        """Tokens (batch ids) applied since the table was last reset."""
        return {c.token for c in self._since_reset(self.commits(name)) if c.token is not None}

    def pending(self, name: str) -> int:
        """Appends committed since the table's last overwrite."""
        return len(self._live(self.commits(name))) - 1 if self.exists(name) else 0

    def rows(self, name: str) -> int:
        """Rows in the current contents, from the commit records."""
        return sum(c.rows for c in self._live(self.commits(name)))

    def read(self, name: str) -> DataFrame:
        """The committed contents of a table.

        For a merge-on-read table (one that batches append versions to) this
        is every appended row; its own reader merges them.
        """
        live = self._live(self.commits(name))
        if not live:
            raise KeyError(f"table {name} has no committed contents under {self.root}")
        schema = T.StructType.fromJson(json.loads(live[-1].schema))
        folders = [f"{self.root}/{name}/{c.folder}" for c in live if c.folder and c.rows > 0]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read_with_versions(self, name: str, column: str = "commit_version") -> DataFrame:
        """The committed contents with the version that wrote each row."""
        live = self._live(self.commits(name))
        if not live:
            raise KeyError(f"table {name} has no committed contents under {self.root}")
        schema = T.StructType.fromJson(json.loads(live[-1].schema))
        parts = [
            self.spark.read.schema(schema).parquet(f"{self.root}/{name}/{c.folder}").withColumn(
                column, F.lit(c.version).cast("long")
            )
            for c in live if c.folder and c.rows > 0
        ]
        if not parts:
            return self.spark.createDataFrame([], schema).withColumn(column, F.lit(None).cast("long"))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def stage(self, name: str, df: DataFrame) -> Staged:
        """Write ``df`` into a new, not yet committed folder of the table.

        Readers do not see staged rows until ``commit`` is called, so the
        written files can be checked first without computing ``df`` twice.
        """
        folder = f"data-{uuid.uuid4().hex}"
        observed = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        path = f"{self.root}/{name}/{folder}"
        df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        return Staged(name, folder, path, int(observed.get["rows"]), df.schema)

    def staged_rows(self, staged: Staged) -> DataFrame:
        return self.spark.read.schema(staged.schema).parquet(staged.path)

    def _append_log(self, entries: list[tuple]) -> None:
        log = self.log()
        version = (log[-1].version + 1) if log else 0
        records = [(version, *entry) for entry in entries]
        self.spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").json(
            f"{self._log_path()}/{version:012d}"
        )
        self._log = log + [Commit(*r) for r in records]

    def commit(self, staged: Staged, mode: str = "overwrite", token: str | None = None) -> int:
        """Publish a staged folder as the table's new contents (or an append)."""
        self._append_log([(staged.name, mode, staged.folder, token, staged.rows, staged.schema.json())])
        return staged.rows

    def commit_all(self, staged: list[Staged], mode: str = "overwrite") -> dict[str, int]:
        """Publish several staged tables as their new contents (or appends) in one commit.

        Readers see either all of the new versions or none of them.
        """
        self._append_log([(t.name, mode, t.folder, None, t.rows, t.schema.json()) for t in staged])
        return {t.name: t.rows for t in staged}

    def reset(self, schemas: dict[str, T.StructType]) -> None:
        """Empty several tables at once, in one commit, without writing data."""
        self._append_log([(name, "overwrite", None, None, 0, schema.json()) for name, schema in schemas.items()])

    def overwrite(self, name: str, df: DataFrame, token: str | None = None) -> int:
        """Replace the table's contents with ``df``; returns rows written.

        Without a token this is a reset: earlier tokens are forgotten.  With
        a token (a merge of one batch into the table) the call is skipped
        when that token was already applied since the last reset.
        """
        if token is not None and token in self.tokens(name):
            return 0
        return self.commit(self.stage(name, df), "overwrite", token)

    def append(self, name: str, df: DataFrame, token: str | None = None) -> int:
        """Add ``df`` to the table; an already applied ``token`` is skipped.

        Returns the rows this call wrote (0 when skipped).
        """
        if token is not None and token in self.tokens(name):
            return 0
        return self.commit(self.stage(name, df), "append", token)
