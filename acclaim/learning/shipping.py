"""Code distribution and memory management for the Python workers that run the learners' NumPy code."""

import gc
import io
import threading
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from acclaim.scratch import new_scratch_path
from acclaim.sources import files

_LOCK = threading.Lock()
_SHIPPED_CONTEXTS = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application. Does nothing if it was submitted via `--py-files`."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _LOCK:
        if sc in _SHIPPED_CONTEXTS or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        zip_path = f"{new_scratch_path(spark, 'sources')}.zip"
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        files.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, zip_path))
        _SHIPPED_CONTEXTS.add(sc)


@cache
def settle_worker() -> None:
    """Exclude a worker's imported modules from garbage collection. Called by tasks; only the first call has any effect.

    Spark runs garbage collection on the worker after every task, and traversing all of pandas and Arrow takes longer
    than a short task itself.
    """
    gc.freeze()


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release a task's freed memory to the OS. Workers outlive their tasks and would otherwise idle at peak usage.

    Arrow is switched to the system allocator that NumPy uses, so that each can reuse memory the other has freed.
    """
    settle_worker()
    pa.set_memory_pool(pa.system_memory_pool())
    yield
    pa.default_memory_pool().release_unused()
