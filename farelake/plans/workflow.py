"""Sequential task runner that lets any process resume an interrupted run.

Task state is stored as marker files in the run directory. Every task fully overwrites its output, so resuming needs
no cleanup: completed tasks are skipped and the interrupted task is rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from farelake.sources import files

log = logging.getLogger(__name__)

Tasks = Mapping[str, Callable[[], object]]


@dataclass(frozen=True)
class Run:
    """A single workflow run, which may span multiple attempts."""

    spark: SparkSession
    folder: str

    def state(self, task_name: str) -> str:
        """Return the task state: 'succeeded', 'not_started', or 'failed' if it started but has not completed."""
        if files.exists(self.spark, f"{self.folder}/{task_name}.succeeded"):
            return "succeeded"
        return (
            "failed"
            if files.exists(self.spark, f"{self.folder}/{task_name}.started")
            else "not_started"
        )

    def attempt(self, tasks: Tasks) -> dict[str, str]:
        """Run incomplete tasks in order and return each task's status for this attempt: 'succeeded' or 'skipped'.

        An exception raised by a task propagates and prevents subsequent tasks from starting.
        """
        statuses = {}
        for name, task in tasks.items():
            if self.state(name) == "succeeded":
                statuses[name] = "skipped"
            else:
                files.touch(self.spark, f"{self.folder}/{name}.started")
                task()
                files.touch(self.spark, f"{self.folder}/{name}.succeeded")
                statuses[name] = "succeeded"
            log.info("Task %s %s.", name, statuses[name])
        return statuses
