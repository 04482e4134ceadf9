"""Fault injection helpers that fail a job at a chosen write or simulate executor loss while it runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from pyspark.sql import SparkSession

from procurelens.sources.store import TableStore
from procurelens.sources.tables import Table


class Interrupted(Exception):
    pass


class FailingStore(TableStore):
    """A store over the same folder as `store` whose upserts to one table fail from a given batch onwards."""

    def __init__(self, store: TableStore, table: Table, from_batch: int = 0):
        super().__init__(store.spark, store.folder, store.fold_every)
        self.failing_table = table
        self.from_batch = from_batch

    def upsert(self, table, patch, number=None):
        if table == self.failing_table and (number or 0) >= self.from_batch:
            raise Interrupted(table.name)
        super().upsert(table, patch, number)


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly discarding all shuffle output, with backoff so that jobs can finish.

    On exit, assert that at least one stage was retried.
    """
    context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    host = context.env().blockManager().blockManagerId().host()
    tracker = spark.sparkContext.statusTracker()

    def inject_worker_loss() -> None:
        interval_seconds = 0.5
        while not stop_event.wait(interval_seconds):
            context.dagScheduler().workerRemoved("worker", host, "lost for a test")
            interval_seconds *= 1.1

    first_job_id = context.dagScheduler().numTotalJobs()
    fault_thread = Thread(target=inject_worker_loss)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()
    jobs = filter(
        None,
        map(
            tracker.getJobInfo,
            range(first_job_id, context.dagScheduler().numTotalJobs()),
        ),
    )
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert any(
        stage.currentAttemptId > 0 for stage in stages
    ), "no loss hit a running job"
