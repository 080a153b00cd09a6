"""Map-column helpers for registry tags.

Spark cannot compare maps with '=' and ``map_concat`` fails on a repeated
key, so tag merging and tag audits are written with ``map_zip_with``,
``map_keys`` and ``try_element_at`` instead. NULL maps count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_string_map() -> Column:
    return F.create_map().cast("map<string,string>")


def or_empty(m: str | Column) -> Column:
    """The map, or an empty string map when it is NULL."""
    return F.coalesce(_col(m), empty_string_map())


def overlay(base: str | Column, updates: str | Column) -> Column:
    """Keys of ``updates`` added to or replacing those of ``base``."""
    return F.map_zip_with(
        or_empty(base), or_empty(updates), lambda _k, old, new: F.coalesce(new, old)
    )


def missing_keys(actual: str | Column, required: str | Column) -> Column:
    """Sorted keys of ``required`` that ``actual`` lacks."""
    return F.array_sort(
        F.array_except(F.map_keys(or_empty(required)), F.map_keys(or_empty(actual)))
    )


def extra_keys(actual: str | Column, required: str | Column) -> Column:
    """Sorted keys of ``actual`` that ``required`` does not name."""
    return F.array_sort(
        F.array_except(F.map_keys(or_empty(actual)), F.map_keys(or_empty(required)))
    )


def wrong_keys(actual: str | Column, required: str | Column) -> Column:
    """Sorted keys present in both maps whose values differ."""
    a = or_empty(actual)
    r = or_empty(required)
    return F.array_sort(
        F.filter(
            F.map_keys(r),
            lambda k: F.array_contains(F.map_keys(a), k)
            & ~F.try_element_at(a, k).eqNullSafe(F.try_element_at(r, k)),
        )
    )
