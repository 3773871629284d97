"""Where jobs write their intermediate and result data.

Iterative operators cut lineage with ``DataFrame.checkpoint()``, which writes
to the session's ``spark.checkpoint.dir`` - a folder shared by the whole
cluster. Jobs that need their own output folder take it as an argument; the
``run_folder`` helper makes a fresh one under the checkpoint folder for
callers that have none.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder of this session.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    When neither is set, a local session uses its warehouse folder; on a cluster
    that may be a folder of one machine, so an error asks for the setting.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder for one run of ``job`` under the checkpoint root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/repolens-runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system as Hadoop objects, which reach every storage that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    where, fs = hadoop_path(spark, path)
    return fs.exists(where)


def is_file(spark: SparkSession, path: str) -> bool:
    where, fs = hadoop_path(spark, path)
    return fs.exists(where) and fs.getFileStatus(where).isFile()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    where, fs = hadoop_path(spark, path)
    return fs.getContentSummary(where).getLength()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Give the setting ``name`` another value for the queries that start inside the block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


_SCOPE: ContextVar[list | None] = ContextVar("intermediate_tables", default=None)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove the intermediate tables of all jobs started inside the block when it ends.

    Reports are lazy, so write or collect their results inside the block. Results
    that jobs keep on purpose, such as stores and exports, stay.
    """
    made: list[RoundTables] = []
    token = _SCOPE.set(made)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for tables in made:
            tables.close()


class RoundTables:
    """Cut lineage in iterative jobs by writing each round as a parquet table and reading it back.

    Tables go under one fresh folder below the checkpoint root. Unlike
    ``DataFrame.checkpoint()``, a table read back carries no trace of the
    plan that produced it, so iterations whose rounds join their own state
    keep a constant planning cost. ``release`` removes a table this object
    wrote once a later round has replaced it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self._n = 0
        self._mine: set[str] = set()
        if (scope := _SCOPE.get()) is not None:
            scope.append(self)

    def keep(self, df, name: str = "round"):
        self._n += 1
        path = f"{self.folder}/{name}-{self._n:05d}"
        df.write.parquet(path)
        self._mine.add(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def release(self, path: str | None) -> None:
        if path is None or path not in self._mine:
            return
        where, fs = hadoop_path(self.spark, path)
        fs.delete(where, True)
        self._mine.discard(path)

    def close(self) -> None:
        """Remove all tables that this object wrote and still has, once nothing reads them any more."""
        for path in list(self._mine):
            self.release(path)
