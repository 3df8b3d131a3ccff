"""Exception types raised and handled by the jobs."""


class OutageError(ConnectionError):
    """A transient failure that affects all runs regardless of input, so the request can be retried."""


class SurveyError(ValueError):
    """A non-retryable failure: the input data is invalid or insufficient for the request."""


class MissingPeriodError(SurveyError):
    """A survey has no rows for the requested period."""


class MissingColumnError(SurveyError):
    """A table is missing a required column."""


class StationUnitError(SurveyError):
    """A period's station unit (kilometres or decametres) cannot be inferred."""


class CoefficientError(SurveyError):
    """A lookup table has conflicting values for the same key."""


class ConvergenceError(SurveyError):
    """A model fit did not converge."""
