"""URL decoding and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtide.functions.text import unicode_lower

FETCH_TIMEOUT_MS = 10_000
MAX_REDIRECTS = 20

_URL_TRIM_CHARS = "".join(map(chr, range(0x21)))


def decode_url(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing malformed sequences with U+FFFD, and trim control characters and spaces."""
    return F.btrim(F.make_valid_utf8(payload.cast("string")), F.lit(_URL_TRIM_CHARS))


def is_web_url(url: Column) -> Column:
    """Check whether the URL has an http or https scheme and a non-empty host. Return false for null."""
    return F.coalesce(url.rlike(r"(?i)\Ahttps?://[^/:?#]"), F.lit(False))


def extract_host(url: Column) -> Column:
    """Return the lowercased text between the first `://` and the port, path, query or fragment; null if no `://`."""
    return F.when(
        url.contains("://"), unicode_lower(F.regexp_extract(url, "://([^/:?#]*)", 1))
    )
