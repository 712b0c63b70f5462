"""Exceptions raised by jobs. Each message identifies the offending column, row or directory."""


class PricewrightError(Exception):
    """Base class for all errors raised explicitly by this library."""


class SchemaError(PricewrightError):
    """A required column is missing or its type is incompatible with its role."""


class ColumnValuesError(PricewrightError):
    """A numeric training column is empty or has no valid values."""


class RejectedRowError(PricewrightError):
    """A row is invalid, and the reject policy is to fail instead of quarantining it."""


class SettingsError(PricewrightError):
    """A regressor, one of its parameters or a session setting is missing or invalid."""


class NotConvergedError(PricewrightError):
    """A fit reached its iteration limit, and the caller did not allow unconverged models."""


class InputError(PricewrightError):
    """An input directory contains unreadable files."""


class StateError(PricewrightError):
    """Persisted state is missing, incomplete or was modified by a concurrent writer."""
