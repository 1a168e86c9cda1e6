"""Deterministic ids derived from row content, stable across reruns and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(namespace: str, *parts: Column) -> Column:
    """Hash non-null parts into a UUID-formatted string. The namespace keeps id types distinct.

    Each part is length-prefixed, so a delimiter inside a value cannot be mistaken for a boundary.
    """
    string_parts = [part.cast("string") for part in parts]
    length_prefixed = [item for text in string_parts for item in (F.length(text), text)]
    digest = F.md5(F.concat_ws(":", F.lit(namespace), *length_prefixed))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
