"""Serialise columns to JSON payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import struct, to_json

_TIMES_IN_UTC = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}


def json_payload(*fields: Column | str, keep_nulls: bool = True) -> Column:
    """Serialise ``fields`` to a JSON object, with ISO-8601 UTC timestamps truncated to milliseconds."""
    options = {"ignoreNullFields": str(not keep_nulls).lower(), **_TIMES_IN_UTC}
    return to_json(struct(*fields), options)
