"""Parquet tables with atomic replace and per-partition rewrite.

Plain Parquet has no MERGE and cannot be overwritten while it is being read.
A ``TableStore`` therefore never overwrites anything: every write goes to a
folder of its own, and a one-file append to the table's commit log
publishes it. Readers resolve the latest committed file set from the log, so
they never see a half-written table, and a failed write leaves the previous
version in place. A commit may replace the whole table or only some
partitions (say, order months); the other partitions keep the files they
already have. Commits carry a tag so that a replayed batch can be recognised
and skipped, and an optional note (such as the load cursor a run used), which
is published atomically with the data.

Layout under ``root``::

    _commits/                 one small JSON file per commit
    data/write=ID/<part>=V/   the files of one write; a stopped one is never read
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from salesmart.sources.tally import Tally

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
"""Folder name Spark gives a null partition value."""

COMPRESSION = "zstd"
"""Codec of stored tables, whose files are a third smaller than with Spark's default."""

OPEN_FILES = 64
"""Partitions that a writing task keeps open at once. Only rows of further ones are sorted."""

LOG_SCHEMA = StructType(
    [
        StructField("version", IntegerType(), False),
        StructField("tag", StringType()),
        StructField("replace_all", BooleanType(), False),
        StructField("partition", StringType()),
        StructField("path", StringType()),
        StructField("note", StringType()),
    ]
)


def _partition_text(value) -> str:
    return NULL_PARTITION if value is None else str(value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks write to several partitions at once, where Spark would else sort all their rows, on disk if need be."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@dataclass
class TableStore:
    """A versioned Parquet table at ``root`` with schema ``schema``.

    ``partition_by`` names one column of ``schema`` to partition by, or None.
    The log is read once per object; afterwards the object tracks its own
    commits, so one writer per table is assumed (as with one load at a time).
    """

    spark: SparkSession
    root: str
    schema: StructType
    partition_by: str | None = None
    _state: dict | None = field(default=None, repr=False)
    _version: int = field(default=0, repr=False)
    _tags: set = field(default_factory=set, repr=False)

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    @property
    def _data_path(self) -> str:
        return f"{self.root}/data"

    def _log(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).json(self._log_path)

    def _files(self, path: str) -> tuple:
        """The file system of a path, and the path in its terms."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), path

    def _has_log(self) -> bool:
        files, path = self._files(self._log_path)
        return files.exists(path)

    def _load_state(self) -> None:
        """Read the log once: latest folder per partition since the last full replace, and the version."""
        if self._state is not None:
            return
        self._state, self._version, self._tags = {}, 0, set()
        if not self._has_log():
            return
        log = self._log()
        self._tags = {r[0] for r in log.where(F.col("tag").isNotNull()).select("tag").distinct().collect()}
        last_full = log.where("replace_all").agg(F.max("version").alias("v"))
        live = log.crossJoin(last_full).where(F.col("v").isNull() | (F.col("version") >= F.col("v")))
        latest = live.groupBy("partition").agg(
            F.max_by("path", "version").alias("path"), F.max("version").alias("version")
        )
        for r in latest.collect():
            self._version = max(self._version, int(r["version"]))
            if r["path"] is not None:
                self._state[r["partition"]] = r["path"]

    def _current_entries(self, partitions: list[str] | None = None) -> list[tuple[str, str]]:
        """(partition, folder) of the current files, optionally only for some partitions."""
        self._load_state()
        if partitions is None:
            return sorted(self._state.items())
        return [(p, self._state[p]) for p in partitions if p in self._state]

    def exists(self) -> bool:
        return self._has_log()

    def committed(self, tag: str) -> bool:
        """Whether a commit with this tag has been published."""
        self._load_state()
        return tag in self._tags

    def tags(self) -> set[str]:
        """The tags of all commits."""
        self._load_state()
        return self._tags

    def version(self) -> int:
        """Number of the latest commit (0 when nothing was committed)."""
        self._load_state()
        return self._version

    def _file_schema(self) -> StructType:
        fields = [f for f in self.schema.fields if f.name != self.partition_by]
        fields.append(StructField("write", StringType()))
        if self.partition_by:
            fields.append(self.schema[self.partition_by])
        return StructType(fields)

    def read(self, partitions: list | None = None) -> DataFrame:
        """The current table, or only the given partition values (no other files are listed)."""
        wanted = None if partitions is None else [_partition_text(p) for p in partitions]
        entries = self._current_entries(wanted)
        if not entries:
            return self.spark.createDataFrame([], self.schema)
        df = (
            self.spark.read.schema(self._file_schema())
            .option("basePath", self._data_path)
            .parquet(*[path for _, path in entries])
        )
        return df.select(self.schema.fieldNames())

    def partitions(self) -> list[str]:
        """Folder values of the current partitions (null shown as Spark's null folder name)."""
        return [p for p, _ in self._current_entries()]

    def _write(self, df: DataFrame, tally: Tally | None = None, in_order: bool = False) -> dict[str, str]:
        """Write ``df`` to a new folder; returns partition text -> folder written.

        Rows are range-partitioned first, so that a partition's rows lie in one
        task or a few, and each partition gets few files. Rows that are read ``in_order``
        of the partition column lie so already.
        """
        target = f"{self._data_path}/write={uuid4().hex}"
        rows = df.select(self.schema.fieldNames())
        if self.partition_by and not in_order:
            others = [name for name in self.schema.fieldNames() if name != self.partition_by]
            rows = rows.repartitionByRange(self.partition_by, others[0])
        if tally:
            rows = tally.watch(rows)
        if not self.partition_by:
            rows.write.parquet(target, compression=COMPRESSION)
            return {"": target}
        with unsorted_writes(rows.sparkSession):
            rows.write.partitionBy(self.partition_by).parquet(target, compression=COMPRESSION)
        files, path = self._files(target)
        folders = [f.getPath().getName() for f in files.listStatus(path) if f.isDirectory()]
        return {_unescape(name.split("=", 1)[1]): f"{target}/{name}" for name in folders if "=" in name}

    def _publish(
        self, version: int, tag: str | None, replace_all: bool, entries: list[tuple], note: str | None = None
    ) -> None:
        rows = [(version, tag, replace_all, p, path, note) for p, path in entries]
        if not rows:
            rows = [(version, tag, replace_all, None, None, note)]
        text = "".join(json.dumps(dict(zip(LOG_SCHEMA.names, row, strict=True))) + "\n" for row in rows)
        files, draft = self._files(f"{self._log_path}/.{uuid4().hex}")
        out = files.create(draft)
        out.write(text.encode())
        out.close()
        # Renaming publishes the file whole.
        final = self._files(f"{self._log_path}/{version:08d}.json")[1]
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"version {version} of {self.root} was published by another writer")
        self._load_state()
        if replace_all:
            self._state = {}
        for p, path in entries:
            if path is None:
                self._state.pop(p, None)
            else:
                self._state[p] = path
        self._version = version
        if tag is not None:
            self._tags.add(tag)

    def replace(
        self,
        df: DataFrame,
        tag: str | None = None,
        note: str | None = None,
        tally: Tally | None = None,
        in_order: bool = False,
    ) -> int:
        """Publish ``df`` as the whole table; returns the new version.

        ``tally`` counts the rows on their way. ``in_order`` tells that each task reads few partition values.
        """
        version = self.version() + 1
        written = self._write(df, tally, in_order)
        self._publish(version, tag, True, sorted(written.items(), key=lambda kv: kv[0]), note)
        return version

    def rewrite_partitions(
        self, df: DataFrame, partitions: list, tag: str | None = None, note: str | None = None
    ) -> int:
        """Replace the listed partitions with the rows of ``df`` (which must lie in them).

        A listed partition that receives no rows becomes empty; partitions not
        listed keep their files.
        """
        if not self.partition_by:
            raise ValueError("table is not partitioned")
        version = self.version() + 1
        wanted = {_partition_text(p) for p in partitions}
        written = self._write(df)
        extra = set(written) - wanted
        if extra:
            raise ValueError(f"rows outside the listed partitions: {sorted(extra)[:5]}")
        entries = [(p, written.get(p)) for p in sorted(wanted)]
        self._publish(version, tag, False, entries, note)
        return version

    def add_partition(self, df: DataFrame, value: str, tag: str | None = None, note: str | None = None) -> int:
        """Publish ``df`` as one partition of a text column, in files of a good size."""
        version = self.version() + 1
        path = f"{self._data_path}/write={uuid4().hex}/{self.partition_by}={value}"
        df.select([name for name in self.schema.names if name != self.partition_by]).hint("rebalance").write.parquet(
            path, compression=COMPRESSION
        )
        self._publish(version, tag, False, [(_partition_text(value), path)], note)
        return version

    def commits(self) -> DataFrame:
        """One row per published commit: version, tag and the note stored with it."""
        if not self._has_log():
            return self.spark.createDataFrame([], LOG_SCHEMA).select("version", "tag", "note")
        return self._log().groupBy("version").agg(
            F.first("tag").alias("tag"), F.first("note").alias("note")
        )


def _unescape(value: str) -> str:
    """Undo Spark's escaping of partition folder names (only '%xx' sequences)."""
    if "%" not in value:
        return value
    return unquote(value)
