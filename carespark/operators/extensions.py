"""FHIR extensions: URL-tagged values on resources, elements and extensions.

Two ways to read them:

* Path style: select a collection's extensions by URL, then read a typed
  value (``extension(url).valueDecimal``); nested extensions repeat the step.
* Map style: :func:`with_extension_map` gives the resource and each address
  and extension an element id ``_fid`` and adds a row-level ``_extension``
  map from element id to that element's extensions, so SQL can look
  extensions up by owner (``_extension[address[0]._fid]``).

Both stay inside the row (higher-order functions), so neither shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.functions.collections import first_present, traverse

# Element id of the resource itself in the extension map.
RESOURCE_FID = "resource"


def extensions_with_url(extensions: Column, url: str) -> Column:
    """Extensions of one collection whose url equals ``url`` exactly."""
    return F.filter(extensions, lambda e: e.url == F.lit(url))


def extension_value(extensions: Column, url: str, field: str) -> Column:
    """First non-null ``field`` among the extensions with ``url``."""
    values = extensions_with_url(extensions, url).getField(field)
    return first_present(values)


def nested_extensions(elements: Column, url: str) -> Column:
    """Sub-extensions of the ``url`` extensions across a repeating element.

    ``elements`` is an array of structs carrying ``extension`` (addresses,
    or extensions themselves); the result is one flat collection.
    """
    owned = traverse(elements.getField("extension"))
    return traverse(extensions_with_url(owned, url).getField("extension"))


def _entry(e: Column, fid: Column) -> Column:
    return F.struct(
        e.url.alias("url"),
        e.valueString.alias("valueString"),
        e.valueDecimal.alias("valueDecimal"),
        e.valueAddress.alias("valueAddress"),
        fid.alias("_fid"),
    )


def with_extension_map(df: DataFrame) -> DataFrame:
    """Add ``_fid`` to the resource, its addresses, and a ``_extension`` map.

    Element ids are positions (``resource``, ``address.0``,
    ``extension.1``, ``address.0.extension.2``), unique within a row.  The
    map holds, for each owner, its extensions (each with its own ``_fid``).
    """

    def ext_list(exts: Column, owner: Column) -> Column:
        return F.transform(exts, lambda e, j: _entry(e, F.concat(owner, F.lit(".extension."), j.cast("string"))))

    def sub_entries(exts: Column, owner: Column) -> Column:
        return F.transform(
            F.coalesce(exts, F.array()),
            lambda e, j: F.struct(
                F.concat(owner, F.lit(".extension."), j.cast("string")).alias("key"),
                ext_list(e.extension, F.concat(owner, F.lit(".extension."), j.cast("string"))).alias("value"),
            ),
        )

    resource_owner = F.lit(RESOURCE_FID)
    top_key = F.lit("extension")
    resource_entry = F.array(
        F.struct(
            resource_owner.alias("key"),
            F.transform(
                F.col("extension"), lambda e, j: _entry(e, F.concat(top_key, F.lit("."), j.cast("string")))
            ).alias("value"),
        )
    )
    top_subs = F.transform(
        F.coalesce(F.col("extension"), F.array()),
        lambda e, j: F.struct(
            F.concat(top_key, F.lit("."), j.cast("string")).alias("key"),
            ext_list(e.extension, F.concat(top_key, F.lit("."), j.cast("string"))).alias("value"),
        ),
    )
    address_entries = F.transform(
        F.coalesce(F.col("address"), F.array()),
        lambda a, i: F.struct(
            F.concat(F.lit("address."), i.cast("string")).alias("key"),
            ext_list(a.extension, F.concat(F.lit("address."), i.cast("string"))).alias("value"),
        ),
    )
    address_subs = F.flatten(
        F.transform(
            F.coalesce(F.col("address"), F.array()),
            lambda a, i: sub_entries(a.extension, F.concat(F.lit("address."), i.cast("string"))),
        )
    )
    entries = F.concat(resource_entry, top_subs, address_entries, address_subs)
    addresses = F.transform(
        F.col("address"), lambda a, i: a.withField("_fid", F.concat(F.lit("address."), i.cast("string")))
    )
    return df.withColumns(
        {
            "_fid": resource_owner,
            "address": addresses,
            "_extension": F.map_from_entries(entries),
        }
    )
