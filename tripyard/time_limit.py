"""Run Spark work with a timeout."""

import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, wait
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark import InheritableThread, SparkContext
from pyspark.sql import SparkSession

# Grace period and polling interval used while waiting for cancelled work to stop.
GRACE_SEC = 60.0
POLL_SEC = 0.05


class TimeLimitExceeded(TimeoutError):
    """Raised when work is cancelled for exceeding its timeout."""


@dataclass
class _CommitPermit:
    revoked: bool = False
    lock: threading.RLock = field(default_factory=threading.RLock)


_commit_permit: ContextVar[_CommitPermit | None] = ContextVar("permit", default=None)


@contextmanager
def publishing() -> Iterator[None]:
    """Guard a commit: reject it if already cancelled, otherwise block cancellation until done."""
    permit = _commit_permit.get() or _CommitPermit()
    with permit.lock:
        if permit.revoked:
            raise TimeLimitExceeded("Cancelled work may not publish")
        yield


def run_with_timeout[T](
    spark: SparkSession, seconds: float | None, name: str, work: Callable[[], T]
) -> T:
    """Return the result of `work`. On timeout, cancel its Spark jobs and raise `TimeLimitExceeded`.

    Work blocked outside Spark is abandoned after `GRACE_SEC`: its thread keeps running but
    cannot commit.
    """
    if seconds is None:
        return work()
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    permit = _CommitPermit()
    future = Future()

    def run_in_job_group() -> None:
        _commit_permit.set(permit)
        try:
            sc.setJobGroup(job_group_id, name, interruptOnCancel=True)
            future.set_result(work())
        except BaseException as error:
            future.set_exception(error)

    InheritableThread(copy_context().run, args=[run_in_job_group], daemon=True).start()
    try:
        finished_in_time = bool(wait([future], seconds).done)
    finally:
        with permit.lock:
            permit.revoked = True
        if not future.done():
            _cancel_jobs_and_wait(sc, job_group_id, future)
    # Work that succeeds after its permit is revoked has already committed, so return its result.
    if finished_in_time or (future.done() and not future.exception()):
        return future.result()
    raise TimeLimitExceeded(f"{name} took more than {seconds:g} s")


def _cancel_jobs_and_wait(sc: SparkContext, job_group_id: str, future: Future) -> None:
    """Cancel the job group and wait up to `GRACE_SEC` for the future and active tasks to finish.

    Cancellation is repeated on every poll to catch newly submitted jobs.
    """
    tracker = sc.statusTracker()
    deadline = time.monotonic() + GRACE_SEC

    def has_running_tasks() -> bool:
        jobs = filter(
            None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        )
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return any(stage and stage.numActiveTasks for stage in stages)

    while (not future.done() or has_running_tasks()) and time.monotonic() < deadline:
        sc.cancelJobGroup(job_group_id)
        time.sleep(POLL_SEC)
