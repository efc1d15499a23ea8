"""Audit log of each load's steps, persisted in the warehouse."""

from __future__ import annotations

import json
import logging
import uuid
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from starcheck.errors import GateFailed, LoadFailed, LoadRejectedError
from starcheck.frames import create_local_df
from starcheck.sources.warehouse import Warehouse

SUCCEEDED = "Succeeded"
FAILED = "Failed"
SKIPPED = "Skipped"
SCHEMA = (
    "run_id string, load_name string, step_no int, step string, status string, message string,"
    " logged_at timestamp"
)

logger = logging.getLogger(__name__)


class Step(NamedTuple):
    step: str
    status: str
    message: str


class StepLog:
    """Context manager that logs a single load run, whose steps are declared up front.

        with StepLog(warehouse, "dim_customer", ["Copy", "Check"]) as log:
            ...
            log.succeeded("Copy", "120 rows")

    An exception in the block marks the current step as failed and the remaining steps as skipped,
    and is re-raised as `LoadFailed`. A load therefore never continues after a failed step.
    """

    def __init__(self, warehouse: Warehouse, load_name: str, planned_steps: list[str]):
        self.steps: list[Step] = []
        self._warehouse = warehouse
        self._load_name = load_name
        self._pending = list(planned_steps)
        self._run_id = uuid.uuid4().hex

    def succeeded(self, step: str, message: str) -> None:
        self.record(step, SUCCEEDED, message)

    def skip_rest(self, reason: str) -> None:
        for step in list(self._pending):
            self.record(step, SKIPPED, reason)

    def record(self, step: str, status: str, message: str) -> None:
        entry = Step(step, status, message)
        step_no = len(self.steps) + 1
        log_record = {
            "run_id": self._run_id,
            "load_name": self._load_name,
            "step_no": step_no,
            **entry._asdict(),
            "logged_at": datetime.now(UTC).isoformat(),
        }
        logger.info("%s: %s %s (%s)", self._load_name, *entry)
        path = f"{_log_folder(self._warehouse)}/{self._run_id}-{step_no}.json"
        self._warehouse.files.create_text(path, json.dumps(log_record))
        self._pending.remove(step)
        self.steps.append(entry)

    def __enter__(self) -> StepLog:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if not isinstance(error, Exception) or not self._pending:
            return
        failed_step = self._pending[0]
        self.record(failed_step, FAILED, str(error))
        self.skip_rest(f"{failed_step} failed")
        load_error_cls = (
            LoadRejectedError
            if isinstance(error, GateFailed | LoadRejectedError)
            else LoadFailed
        )
        raise load_error_cls(
            f"{self._load_name} stopped at {failed_step}: {error}", self.steps
        ) from error


def read_step_log(warehouse: Warehouse) -> DataFrame:
    """Read the logged steps of all loads in this warehouse."""
    if not warehouse.files.exists(_log_folder(warehouse)):
        return create_local_df(warehouse.spark, [], SCHEMA)
    return warehouse.spark.read.schema(SCHEMA).json(_log_folder(warehouse))


def _log_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/_log/steps"
