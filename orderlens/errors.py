"""Exceptions that fail a job."""


class OrderLensError(Exception):
    """Base class for exceptions raised by this library."""


class ConfigurationError(OrderLensError):
    """Raised when a required setting is missing."""


class DataQualityError(OrderLensError):
    """Raised when the data fails a mandatory quality check."""
