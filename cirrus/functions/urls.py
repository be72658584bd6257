"""Request URLs for the current-weather endpoint.

No credential ever enters a column or a plan: the fetch step adds the key on the executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BASE_URL = "https://api.weather.invalid/data/2.5/weather?q="


def request_url(query: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """Base URL followed by the query, form-encoded in UTF-8 (space as '+', other bytes %XX)."""
    return F.concat(F.lit(base_url), F.url_encode(query))


def normalise_query(query_name: Column) -> Column:
    """Trimmed, inner white-space runs collapsed to one space, lower-cased (Unicode aware)."""
    collapsed = F.regexp_replace(query_name, r"(?U)\s+", " ")
    return F.lower(F.trim(collapsed))
