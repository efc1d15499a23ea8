"""Fault injection that simulates a process being killed at a chosen point in a job."""

from contextlib import contextmanager
from unittest.mock import patch

from starcheck.sources.warehouse import Table


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_at_publish(table_name, published=False):
    """Raise `SimulatedCrash` before rows are published to `table_name`, or after if `published`."""
    original_publish = Table.publish

    def publish_with_crash(table, draft, keep=()):
        should_crash = table.name == table_name and draft.folders
        if published or not should_crash:
            original_publish(table, draft, keep)
        if should_crash:
            raise SimulatedCrash(f"stopped at {table_name}")

    with patch.object(Table, "publish", publish_with_crash):
        yield
