"""Helpers for comparing result sets."""

from __future__ import annotations

import collections
import math
from datetime import datetime


def normalize(v, digits: int = 6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return normalize(tuple(v), digits)
    return v


def multiset(rows, digits: int = 6) -> collections.Counter:
    return collections.Counter(tuple(normalize(x, digits) for x in r) for r in rows)
