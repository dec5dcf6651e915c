"""Exceptions raised by the library."""


class RefusedError(RuntimeError):
    """Raised when the data does not yet meet a job's preconditions, e.g. the requested day has no book."""
