"""Upsert by id: replace matching rows whole, insert new ones, delete nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame


def merge_by_id(current: DataFrame | None, updates: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``current`` whose key is not in ``updates``, plus all updates.

    Both sides are shuffled once on the key (an anti-join, then a union that
    keeps the partitioning); columns follow ``current``'s order.
    """
    if current is None:
        return updates
    kept = current.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def changed_rows(current: DataFrame | None, updates: DataFrame, key: str = "id") -> DataFrame:
    """Updates that differ from the current row with the same key.

    Only current rows whose keys are updated take part in the comparison.
    """
    if current is None:
        return updates
    touched = current.join(updates.select(key), key, "left_semi")
    return updates.select(*current.columns).exceptAll(touched.select(*current.columns))
