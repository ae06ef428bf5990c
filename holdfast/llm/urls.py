"""Spark expressions for parsing URLs that tolerate malformed input."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_MAX_KEY_CHARS = 512


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A to Z."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``. Like the host, it is empty for null or no ``://``."""
    return _extract_url_part(url, 2)


def surt_key(url: Column) -> Column:
    """Build a SURT key, e.g. ``org,example,blog)/post?id=1``, so a domain's pages sort together.

    The scheme, user info, default port, leading ``www`` and fragment are dropped. Long keys are
    truncated and suffixed with a hash of the full key, which bounds the size of an index directory.
    """
    host = F.regexp_replace(extract_host(url), r"^(?:.*@)?(?:www\.)?|:(?:80|443)$", "")
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    key = F.concat(
        reversed_host,
        F.lit(")/"),
        F.substr(extract_path(url), F.lit(2)),
        _extract_url_part(url, 3),
    )
    truncated_key = F.concat(F.left(key, F.lit(_MAX_KEY_CHARS)), F.sha2(key, 256))
    return F.when(F.length(key) > _MAX_KEY_CHARS, truncated_key).otherwise(key)


def domain_prefixes(domain: str) -> tuple[str, str]:
    """Return the :func:`surt_key` prefixes for a domain's own URLs and for its subdomains' URLs."""
    host = domain.encode().lower().decode().removeprefix("www.")
    reversed_host = ",".join(reversed(host.split(".")))
    return f"{reversed_host})", f"{reversed_host},"


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
