"""Exceptions raised by jobs to prevent incorrect data from being used."""


class VerificationError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""


class MissingProgressError(RuntimeError):
    """Raised when output from a previous run exists but its checkpoint is missing."""
