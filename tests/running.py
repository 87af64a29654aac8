"""Helpers to count Spark jobs and run independent jobs concurrently, since small jobs spend most of their time waiting."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark.sql import SparkSession

from acclaim.cli import discover_jobs
from acclaim.plans.dataset import Dataset


@contextmanager
def results_of(
    names: Iterable[str], data: Dataset
) -> Iterator[Callable[[str], pa.Table]]:
    """Submit the named jobs and yield a function that returns a job's result. Requested jobs skip the queue."""

    def run_job(name: str) -> pa.Table:
        return discover_jobs()[name](data.spark, data).toArrow()

    pool = ThreadPoolExecutor(3)
    futures = {name: pool.submit(run_job, name) for name in names}
    try:
        yield cache(
            lambda name: (
                run_job(name) if futures[name].cancel() else futures[name].result()
            )
        )
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that counts the Spark jobs started in the `with` block. Call it after the block exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
