"""Extract URL components with string operations so that malformed URLs never fail a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ORIGIN_PATTERN = r"\A[^:/?#]+://([^/?#]*)"


def url_origin(url: Column) -> Column:
    """Scheme and host, as in ``https://feeds.example``."""
    return F.regexp_extract(url, _ORIGIN_PATTERN, 0)


def url_host(url: Column) -> Column:
    """Extract the host, returning null if the URL has none."""
    return F.nullif(F.regexp_extract(url, _ORIGIN_PATTERN, 1), F.lit(""))


def segment_from_end(url: Column, position: int) -> Column:
    """Return the slash-separated segment at ``position`` from the end, where 1 is the last segment."""
    return F.split_part(url, F.lit("/"), F.lit(-position))
