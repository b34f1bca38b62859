"""Exception types and argument validation helpers."""


class MalformedInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


class CorruptFileError(ValueError):
    """Raised when a compressed input file cannot be fully decoded."""


class ListTooLongError(ValueError):
    """Raised when a list requested as a single value would not fit in executor memory."""


class InvalidStoreError(ValueError):
    """Raised when a persisted result is incomplete or not of the type the reader expects."""


class BatchConflictError(ValueError):
    """Raised when an already applied batch is resubmitted with different rows."""


def require_positive(name: str, value: int) -> None:
    """Raise `ValueError` unless `value` is a positive integer."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a whole number of at least 1, not {value!r}")
