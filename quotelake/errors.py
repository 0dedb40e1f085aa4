"""Exceptions for data and environment errors in jobs. Invalid arguments raise ``ValueError``."""


class QuoteLakeError(RuntimeError):
    """Base class for errors that abort a job."""


class SchemaError(QuoteLakeError):
    """Raised when columns are missing, ambiguous or unreadable."""


class NoDataError(QuoteLakeError):
    """Raised when a job that must produce output has no input rows."""
