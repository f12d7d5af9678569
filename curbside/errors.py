"""Custom exceptions raised by the jobs."""


class SchemaError(ValueError):
    """Input has columns that the jobs cannot use without losing data."""


class ReconciliationError(RuntimeError):
    """The written output does not reconcile with the source data."""


class StepFailed(RuntimeError):
    """A step of the nightly run failed; the original error is chained as the cause."""

    def __init__(self, step: str, error: BaseException | str):
        super().__init__(f"step '{step}' failed: {error}")
        self.step = step


class StepIncomplete(StepFailed):
    """A step of the nightly run only partially completed, leaving a table stale."""
