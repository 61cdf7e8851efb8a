"""Exceptions for expected job failures."""


class InputError(ValueError):
    """Raised when the input tables are invalid: a schema mismatch, a key violation or too few rows."""


class TooFewRowsError(InputError):
    """Raised when there are too few valid rows to train a model."""
