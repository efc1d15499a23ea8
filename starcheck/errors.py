"""Exceptions that a scheduler or calling job is expected to handle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence


class GateFailed(Exception):
    """A data quality gate rejected its input. `counts` holds the metrics behind the failure."""

    def __init__(self, message: str, counts: Mapping[str, int]):
        self.counts = dict(counts)
        super().__init__(f"{message}: {format_counts(counts)}")


class LoadFailed(Exception):
    """A load failed at one of its steps. `steps` is its complete step log."""

    def __init__(self, message: str, steps: Sequence):
        self.steps = list(steps)
        super().__init__(message)


class LoadRejectedError(LoadFailed):
    """A quality gate rejected the load. Unlike other failures, not retryable with the same data."""


class NoSuchTable(LookupError):
    """A required warehouse table has not been published yet."""


def format_counts(counts: Mapping[str, int]) -> str:
    return ", ".join(f"{name}={value}" for name, value in counts.items())
