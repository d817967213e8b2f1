"""Report cache keys: namespace ':' sha256 of the sorted-key JSON payload.

The payload text is built with concat so that it matches Python's
json.dumps(payload, sort_keys=True, ensure_ascii=False) byte for byte: keys
in sorted order, ', ' between items and ': ' after keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_NAMESPACE = "api:v1"
ROSTER = "roster_partido"
HISTORY = "historial_partidos"


def cache_key(namespace: str, payload_json: Column) -> Column:
    return F.concat(F.lit(namespace + ":"), F.sha2(payload_json, 256))


def roster_payload(match_id: Column) -> Column:
    """{"nk_partido_id": N}"""
    return F.concat(F.lit('{"nk_partido_id": '), match_id.cast("string"), F.lit("}"))


def history_payload() -> Column:
    """{"desde": null, "hasta": null}: the unfiltered match history."""
    return F.lit('{"desde": null, "hasta": null}')
