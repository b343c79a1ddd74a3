"""Resumable multi-step jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame

from prorrata.sources.store import Store, Tables

log = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """Raised when a step fails without publishing. Earlier steps remain committed."""


class ResumableRun:
    """A job run whose progress is tracked through its commits to a store.

    Resumes the job's last run if it is unfinished and had the same parameters. Otherwise starts a
    new run and publishes `initial_tables`. Each step's commit records the run id, so commits with
    the same label from other jobs or earlier runs never mark that step as complete.
    """

    def __init__(
        self,
        store: Store,
        job: str,
        parameters: object,
        initial_tables: Tables | None = None,
    ) -> None:
        self._store, self._job = store, job
        last_run = store.note(job)
        if last_run is None or last_run["parameters"] != repr(parameters):
            start_label = f"{job}: started"
            store.note_with(
                start_label, job, {"id": uuid4().hex, "parameters": repr(parameters)}
            )
            store.publish(start_label, replace=initial_tables)
        self._id = store.note(job)["id"]

    def has_done(self, label: str) -> bool:
        """Return whether the current run has published the step."""
        return self._store.note(f"{self._job}: {label}") == self._id

    def step(self, label: str, action: Callable[[], object]) -> None:
        """Run an action that publishes under `label`, unless this run has already done so."""
        step_key = f"{self._job}: {label}"
        if self.has_done(label):
            log.info("%s: %s is already complete", self._job, label)
            return
        self._store.note_with(label, step_key, self._id)
        try:
            action()
        except Exception as error:
            self._store.note_with(label, step_key, None)
            raise StepFailed(
                f"{self._job} stopped at {label}; run it again to resume"
            ) from error
        log.info("%s: completed %s", self._job, label)

    def finish(self, summary: DataFrame) -> DataFrame:
        """Publish the summary and close the run, so the job's next invocation starts a new one."""
        summary_table = f"{self._job}_summary"
        finish_label = f"{self._job}: finished"
        self._store.note_with(finish_label, self._job, None)
        self._store.publish(finish_label, replace={summary_table: summary})
        return self._store.read(summary_table)
