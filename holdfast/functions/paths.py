"""Column expressions for slash-separated paths and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme and host are optional, and the path ends at the query or fragment (RFC 3986, appendix B).
_URL_PATH_PATTERN = r"^(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#]*)"


def join_path(first: Column | str, *rest: Column | str) -> Column:
    """Join path segments with slashes. Unlike ``concat_ws``, return null if any segment is null."""
    return F.concat(
        first, *(part for segment in rest for part in (F.lit("/"), segment))
    )


def split_path(path: Column | str) -> Column:
    """Split a path into segments. Sorting by the result puts ``a/b.csv`` before ``a.csv``."""
    return F.split(path, "/")


def base_name(path: Column | str) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def ancestor_paths(path: Column | str) -> Column:
    """Return all ancestor directories of a path, e.g. ``a`` and ``a/b`` for ``a/b/c``.

    Exploding the result turns a path-prefix match into an equi-join.
    """
    prefixes = F.transform(
        split_path(path),
        lambda _, depth: F.array_join(F.slice(split_path(path), 1, depth), "/"),
    )
    return F.slice(prefixes, 2, F.size(split_path(path)))


def is_zip_name(path: Column | str) -> Column:
    """Check whether a path ends in ``.zip`` (case-insensitive) and is routed to the ZIP reader."""
    return F.rlike(path, F.lit(r"(?i)\.zip\z"))


def is_csv_name(path: Column | str) -> Column:
    """Check whether a path ends in ``.csv`` (case-sensitive)."""
    return F.endswith(path, F.lit(".csv"))


def url_file_name(url: Column | str, default: str) -> Column:
    """Return the last non-empty URL path segment, not decoded, or ``default`` if there is none."""
    segments = F.array_remove(
        split_path(F.regexp_extract(url, _URL_PATH_PATTERN, 1)), ""
    )
    return F.try_element_at(F.array_prepend(segments, default), F.lit(-1))
