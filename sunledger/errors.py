"""Exceptions caused by invalid data rather than by Spark."""


class DataError(ValueError):
    """Raised when the input violates a rule the job was asked to enforce."""
