"""Custom exceptions raised by the jobs."""


class TripmillError(Exception):
    """Base class for tripmill exceptions."""


class ConfigurationError(TripmillError):
    """A required setting is missing or invalid."""


class MissingInputError(TripmillError):
    """A required month or column is missing from the input."""


class VerificationError(TripmillError):
    """The stored data does not match the expected data."""


class ConcurrentRunError(TripmillError):
    """Another run holds the lock or has modified the table concurrently."""


class ConvergenceError(TripmillError):
    """An iterative job reached its iteration limit without converging."""
