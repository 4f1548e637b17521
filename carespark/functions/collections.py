"""Collection semantics on array columns.

A FHIR path over repeating elements yields a collection in which absent
values drop out.  On Spark arrays that means compacting before taking items;
``get`` is used instead of ``[i]`` so that an empty array yields NULL rather
than an index error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_present(values: Column) -> Column:
    """First non-null item of an array, or NULL (``coll.first()``)."""
    return F.get(F.array_compact(values), 0)


def item_at(values: Column, index: int) -> Column:
    """Item at a zero-based position, NULL when the array is shorter or NULL."""
    return F.get(values, index)


def traverse(values: Column) -> Column:
    """Flatten one level of a repeating path, dropping absent inner lists.

    ``address.line`` over several addresses becomes one flat collection;
    NULL inner arrays are dropped first because ``flatten`` returns NULL if
    any inner array is NULL.
    """
    return F.flatten(F.array_compact(values))


def any_match(values: Column, predicate) -> Column:
    """True when some item satisfies ``predicate``; never NULL (empty is false)."""
    return F.coalesce(F.exists(values, predicate), F.lit(False))


def any_true(flags: Column) -> Column:
    """True when some boolean of a collection is true; empty or NULL gives false."""
    return F.coalesce(F.exists(flags, lambda f: f), F.lit(False))


def where_items(values: Column, predicate) -> Column:
    """Items of a collection that satisfy ``predicate`` (``coll.where(p)``)."""
    return F.filter(values, predicate)
