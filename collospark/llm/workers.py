"""Objects that Python workers build once and keep between tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any


def kept(key: tuple, build: Callable[[], Any]) -> Any:
    """The object made by ``build``, made once per worker process and ``key``.

    Functions shipped by value get fresh globals in every task; the
    interpreter's module table outlives tasks, so tokenizers and word tables
    are kept there.
    """
    store = sys.modules.setdefault("_collospark_worker", ModuleType("_collospark_worker"))
    if getattr(store, "key", None) != key:
        store.key, store.value = key, build()
    return store.value
