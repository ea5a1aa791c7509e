"""What a Python worker keeps from one task to the next.

Workers serve the tasks of later stages too, so only one thing is kept at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

import pyarrow as pa

_KEPT: dict[Hashable, object] = {}


def keep(key: Hashable, make: Callable[[], object]) -> object:
    """The value of ``key``, made at its first use in this process; drops all others."""
    if key not in _KEPT:
        forget()
        _KEPT[key] = make()
    return _KEPT[key]


def forget() -> None:
    """Frees what earlier tasks have kept."""
    _KEPT.clear()
    pa.default_memory_pool().release_unused()
