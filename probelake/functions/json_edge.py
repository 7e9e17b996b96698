"""JSON text at the table edge: region lists and failure breakdowns.

Inside the library these are native ``array<string>`` and
``map<string, array<string>>`` columns; tables and messages that carry them
as JSON text are read tolerantly (blank, the text null or invalid JSON give
an empty value) and written canonically (regions sorted).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regions_from_json(text: Column) -> Column:
    """Sorted region list from JSON text; blank, 'null' or invalid -> []."""
    parsed = F.try_variant_get(F.try_parse_json(text), "$", "array<string>")
    return F.array_sort(F.coalesce(F.filter(parsed, lambda x: x.isNotNull()), F.array().cast("array<string>")))


def breakdown_from_json(text: Column) -> Column:
    """Category -> sorted regions from JSON text; blank, 'null' or invalid -> {}."""
    parsed = F.try_variant_get(F.try_parse_json(text), "$", "map<string,array<string>>")
    cleaned = F.transform_values(parsed, lambda k, v: F.array_sort(F.coalesce(v, F.array().cast("array<string>"))))
    return F.coalesce(cleaned, F.create_map().cast("map<string,array<string>>"))


def regions_to_json(regions: Column) -> Column:
    """JSON text of a region list, sorted; NULL -> '[]'."""
    return F.to_json(F.array_sort(F.coalesce(regions, F.array().cast("array<string>"))))


def breakdown_to_json(breakdown: Column) -> Column:
    """JSON text of a breakdown map; NULL -> '{}'."""
    return F.coalesce(F.to_json(breakdown), F.lit("{}"))
