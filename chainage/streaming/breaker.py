"""Circuit breaker that distinguishes outages from bad requests before a failed batch is bisected.

One run processes many requests. If a bad request causes the failure, bisecting the batch isolates it. If
storage is down, bisecting causes a retry storm. The exception alone cannot distinguish the two cases:
an unmounted folder looks like a missing table, and a single corrupt file looks like a disk failure.
"""

import logging
from collections.abc import Callable, Iterable
from enum import IntEnum, auto
from typing import TypeVar

from pyspark.errors import AnalysisException, ArithmeticException

from chainage.errors import (
    CoefficientError,
    MissingColumnError,
    OutageError,
    SurveyError,
)

log = logging.getLogger(__name__)

Result = TypeVar("Result")
Action = Callable[[], object]

# High enough to isolate an unexplained failure among a million requests by bisection.
MAX_UNEXPLAINED_FAILURES = 24


class FailureCause(IntEnum):
    """Failure categories, ordered from most to least specific."""

    # A schema or lookup configuration error, independent of the requested routes. Not retryable.
    SET_UP = auto()
    # Invalid data in some of the requested rows. Not retryable.
    DATA = auto()
    UNEXPLAINED = auto()
    OUTAGE = auto()

    @property
    def may_pass(self) -> bool:
        return self >= FailureCause.UNEXPLAINED


def cause_of(error: BaseException) -> FailureCause:
    """Classify ``error`` by failure cause."""
    error = leading_error(error)
    if isinstance(error, OutageError):
        return FailureCause.OUTAGE
    if isinstance(error, AnalysisException | MissingColumnError | CoefficientError):
        return FailureCause.SET_UP
    return (
        FailureCause.DATA
        if isinstance(error, SurveyError | ArithmeticException)
        else FailureCause.UNEXPLAINED
    )


def leading_error(error: BaseException) -> BaseException:
    """Return the highest-priority error in an exception group, so a run is retried if any error is retryable."""
    return (
        max(map(leading_error, error.exceptions), key=cause_of)
        if isinstance(error, ExceptionGroup)
        else error
    )


class CircuitBreaker:
    """Circuit breaker for the runs of one batch. Once open, all further calls fail fast with the same ``outage``.

    It opens when the storage ``probe`` fails, when single requests also fail after an unexplained failure and no
    run has succeeded, or after ``max_unexplained`` such failures. This bounds the runs spent on an outage regardless
    of batch size. The message retry backoff acts as the cooldown period, and the next batch probes again.
    """

    def __init__(self, probe: Action, max_unexplained: int = MAX_UNEXPLAINED_FAILURES):
        self.outage: OutageError | None = None
        self._probe = probe
        self._unexplained_left = max_unexplained
        self._has_succeeded = False

    def call(
        self,
        action: Callable[[], Result],
        controls: Callable[[], Iterable[Action]] = tuple,
    ) -> Result:
        """Return the result of ``action``. Re-raise errors that may be request-specific; else raise ``OutageError``.

        After an unexplained failure, ``controls`` supplies actions that each run one of the requests in isolation.
        The failure is considered request-specific only if one of them succeeds or none are supplied.
        """
        self._require_closed()
        try:
            return self._run(action)
        except Exception as error:
            self._require_closed()
            if cause_of(
                error
            ) is not FailureCause.UNEXPLAINED or self._depends_on_request(
                list(controls())
            ):
                raise
            outage = OutageError(f"single requests fail too: {error!r}")
            if not self._has_succeeded:
                self._open(outage)
            raise outage from error

    def _run(self, action: Callable[[], Result]) -> Result:
        try:
            result = action()
        except Exception as error:
            self._unexplained_left -= cause_of(error).may_pass
            if self._unexplained_left <= 0:
                self._open(
                    OutageError(f"too many runs have failed, the last with {error!r}")
                )
            raise
        self._has_succeeded = True
        return result

    def _depends_on_request(self, controls: list[Action]) -> bool:
        for control in controls:
            try:
                self.call(control)
            except OutageError:
                raise
            except Exception as error:
                log.warning("a single request fails as well: %s", error)
            else:
                return True
        return not controls

    def _require_closed(self) -> None:
        if not self.outage:
            try:
                self._probe()
            except Exception as error:
                self._open(
                    OutageError(
                        f"storage cannot be reached: {' '.join(str(error).splitlines()[:2])}"
                    )
                )
        if self.outage:
            raise self.outage

    def _open(self, outage: OutageError) -> None:
        log.error("the rest of the batch will be retried, as %s", outage)
        self.outage = outage
