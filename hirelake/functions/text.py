"""String expression helpers. Case folding is ASCII-only, so it is locale-independent."""

import json
import string
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    col,
    crc32,
    from_json,
    lit,
    nullif,
    transform,
    translate,
    trim,
)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace, including newlines."""
    return btrim(text, lit(string.whitespace))


def name_key(name: Column | str) -> Column:
    """Normalize a name for comparison by trimming and lowercasing it. Blank names become null."""
    return nullif(ascii_lower(trim(name)), lit(""))


def join_with_pipes(names: Column | str) -> Column:
    """Join an array of names into a pipe-delimited string, for outputs without array support."""
    return array_join(names, "|")


def collection_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Encode a list or dict as a single literal, avoiding one expression node per element."""
    return from_json(lit(json.dumps(value)), data_type)


def map_lookup(
    key: Column | str, mapping: Mapping[str, object], value_type: str
) -> Column:
    """Return the value for a key, or null. Uses hash buckets because Spark scans maps linearly."""
    key = col(key) if isinstance(key, str) else key
    buckets = [{} for _ in range(len(mapping) + 1)]
    for map_key, value in mapping.items():
        buckets[zlib.crc32(map_key.encode()) % len(buckets)][map_key] = value
    return collection_literal(buckets, f"array<map<string, {value_type}>>")[
        crc32(key) % len(buckets)
    ][key]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it.

    Spark's subexpression elimination does not apply inside array functions or pushed-down filters.
    """
    return transform(array(value), func)[0]
