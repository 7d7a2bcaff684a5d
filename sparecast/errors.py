"""Exceptions that fail a job on invalid input before it publishes incorrect results."""


class SparecastError(Exception):
    """Base class for all sparecast errors."""


class ConfigurationError(SparecastError, ValueError):
    """A setting is missing or out of range."""


class SchemaError(SparecastError, ValueError):
    """A table is missing required columns."""


class KeyViolationError(SparecastError, ValueError):
    """A unique key has duplicate or null values."""


class NotStoredError(SparecastError, LookupError):
    """The requested table or run date has no committed output."""


class ConvergenceError(SparecastError, RuntimeError):
    """An iterative fit did not converge within its iteration limit."""
