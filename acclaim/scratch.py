"""Paths and lifecycle management for the library's intermediate tables in the shared checkpoint directory.

A table belongs to the innermost `scratch_scope` that is active when it is written, and is deleted when that scope
exits. Tables written outside any scope are retained, as a lazy result may still depend on them. Only paths passed to
`register_staged_table` are ever deleted, and each is a new, uniquely named directory written by this process.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from acclaim.sources import files

_SETUP_LOCK = threading.Lock()
_STAGED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_CURRENT_SCOPE: ContextVar["Scope | None"] = ContextVar("scratch scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="acclaim-"))
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate results under this application's scratch directory."""
    return f"{get_checkpoint_dir(spark)}/acclaim/scratch/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


class Scope:
    """Tracks the directories to delete when a `scratch_scope` exits, and the enclosing `outer` scope, if any."""

    def __init__(self, outer: "Scope | None"):
        self.outer = outer
        self.folders: dict[str, SparkSession] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Transfer ownership of a table staged in this scope to the outer scope, if any, so it outlives this one."""
        path = _STAGED_PATHS[df]
        spark = self.folders.pop(path)
        if self.outer:
            self.outer.folders[path] = spark
        return df


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Delete the tables staged by a block or decorated function when it exits, even on failure.

    Any result needed afterwards must be published, collected, or staged and passed to `Scope.keep`.
    """
    scope = Scope(_CURRENT_SCOPE.get())
    token = _CURRENT_SCOPE.set(scope)
    try:
        yield scope
    finally:
        _CURRENT_SCOPE.reset(token)
        for path, spark in scope.folders.items():
            files.remove(spark, path)


@contextmanager
def lasting() -> Iterator[None]:
    """Exempt a block or decorated function from all active scopes, so its staged tables can be cached for later jobs."""
    token = _CURRENT_SCOPE.set(None)
    try:
        yield
    finally:
        _CURRENT_SCOPE.reset(token)


def register_staged_table(df: DataFrame, path: str) -> DataFrame:
    """Register a table's newly written directory for cleanup by the innermost scope, if any."""
    _STAGED_PATHS[df] = path
    if scope := _CURRENT_SCOPE.get():
        scope.folders[path] = df.sparkSession
    return df


def delete_staged_tables(*dfs: DataFrame) -> None:
    """Delete staged tables immediately, for use once downstream results are materialized. Other tables are ignored."""
    for df in dfs:
        if path := _STAGED_PATHS.pop(df, None):
            files.remove(df.sparkSession, path)
