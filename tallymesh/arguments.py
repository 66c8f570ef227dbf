"""Argument validation, so invalid calls fail before any Spark job runs."""

from collections.abc import Collection
from numbers import Integral

INT_MAX = 2**31 - 1
LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


def require_integer(**values: object) -> None:
    """Raise ``ValueError`` unless every value is an integer that fits in 64 bits."""
    for name, value in values.items():
        if isinstance(value, bool) or not isinstance(value, Integral):
            raise ValueError(f"{name} must be an integer, got {value!r}")
        if not LONG_MIN <= value <= LONG_MAX:
            raise ValueError(f"{name} must fit in 64 bits, got {value}")


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` unless every value is a positive integer."""
    require_integer(**values)
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be positive, got {value}")


def require_non_negative(**values: int) -> None:
    """Raise ``ValueError`` unless every value is a non-negative integer."""
    require_integer(**values)
    for name, value in values.items():
        if value < 0:
            raise ValueError(f"{name} must not be negative, got {value}")


def require_at_most(limit: int, **values: int) -> None:
    """Raise ``ValueError`` if any value exceeds ``limit``."""
    for name, value in values.items():
        if value > limit:
            raise ValueError(f"{name} must be at most {limit}, got {value}")


def require_range(left: int, right: int) -> None:
    """Raise ``ValueError`` unless ``[left, right]`` is a non-empty integer range."""
    require_integer(left=left, right=right)
    if left > right:
        raise ValueError(f"left must not be above right, got [{left}, {right}]")


def require_choice(choices: Collection[object], **values: object) -> None:
    """Raise ``ValueError`` unless every value is one of ``choices``."""
    for name, value in values.items():
        if value not in choices:
            raise ValueError(f"{name} must be one of {list(choices)}, got {value!r}")
