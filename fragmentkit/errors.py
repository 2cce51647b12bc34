"""Shared exceptions and argument validation."""


class IntegrityError(RuntimeError):
    """Written data failed validation against the source, so the change was not committed."""


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the warehouse first, so this change was not committed."""


def require_positive_int(value: object, name: str) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a positive integer, got {value!r}")
