"""Exceptions that abort a job and leave the store unchanged."""


class CarrydeskError(Exception):
    """Base class for this library's exceptions."""


class SchemaMismatch(CarrydeskError):
    """An input has a missing column, a column of the wrong type, or a disallowed column."""


class RuleViolation(CarrydeskError):
    """The rows to be written violate a table constraint."""


class ConcurrentCommit(CarrydeskError):
    """Another writer committed to the store while this job was running."""
