"""Exceptions that jobs report to the operator."""


class FarelakeError(Exception):
    """Base class for errors raised by this library."""


class ConfigurationError(FarelakeError):
    """A required setting is missing or invalid."""


class SourceError(FarelakeError):
    """A table cannot be read, or does not have its declared columns."""


class CommitError(FarelakeError):
    """A write was rejected, leaving the stored table unchanged."""
