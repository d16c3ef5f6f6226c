"""Exceptions that signal a scheduler not to run downstream jobs."""


class DataRefused(Exception):
    """The data failed a validation required for loading or publishing."""


class EmptyDeliveryError(DataRefused):
    """The delivery for a run date contains no rows."""


class QualityCheckError(DataRefused):
    """A quality gate reported at least one failed check."""


class ReconciliationError(DataRefused):
    """A job's outputs do not reconcile with its input."""
