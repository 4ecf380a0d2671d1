"""Spark expressions that extract URL components without failing on malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    when,
)

# An optional scheme and userinfo, then the host (group 1), an optional port and the path (group 2).
_URL = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#\s]*)"
)
_IP_ADDRESS = r"^(\[.*|[0-9.]+)$"


def host_of(url: str) -> Column:
    """Extract the lowercase host without port, trailing dot or leading ``*.``; empty if missing."""
    host = lower(regexp_extract(coalesce(url, lit("")), _URL, 1))
    return btrim(host, lit("*."))


def path_of(url: str) -> Column:
    """Extract the path without query, fragment, repeated or trailing slashes; empty for root."""
    path = regexp_extract(coalesce(url, lit("")), _URL, 2)
    return regexp_replace(path, r"/(?=/|$)", "")


def host_labels(host: Column) -> Column:
    """Split a host into its dot-separated labels, treating an IP address as a single label."""
    return when(host.rlike(_IP_ADDRESS), array(host)).otherwise(split(host, r"\."))


def sort_key(url: str) -> Column:
    """Build a SURT-style sort key, such as ``org,example)/a?b=1``, with whitespace escaped."""
    host = array_join(
        reverse(host_labels(regexp_replace(host_of(url), r"^www\.", ""))), ","
    )
    path = coalesce(nullif(path_of(url), lit("")), lit("/"))
    query = regexp_extract(coalesce(url, lit("")), r"^[^?#]*(\?[^#]*)", 1)
    return regexp_replace(lower(concat(host, lit(")"), path, query)), r"\s", "%20")
