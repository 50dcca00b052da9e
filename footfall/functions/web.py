"""Extraction of paths and hosts from HTTP requests and referers."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

DIRECT = "(direct)"
OTHER = "(other)"


def request_path(request: Column) -> Column:
    """Return the request path (`/arts/` for `GET /arts/?via=x HTTP/1.1`), or an empty string if there is none."""
    return F.coalesce(
        F.substring_index(F.get(F.split(request, " ", 3), 1), "?", 1), F.lit("")
    )


def extract_site_path(url: Column, site: str) -> Column:
    """Return the path of a URL on `site` (such as `https://news.example`), or null for any other URL."""
    origin = site.rstrip("/")
    path = F.substring_index(F.substr(url, F.lit(len(origin) + 1)), "?", 1)
    return F.when(url.startswith(origin + "/"), path)


def has_no_referer(referer: Column) -> Column:
    return referer.isin("", "-")


def referrer_host(referer: Column) -> Column:
    """Return the lowercase host of an HTTP(S) referer, `(direct)` for no referer, or `(other)` for anything else."""
    host = F.regexp_extract(referer, r"^(?i:https?)://([^/:?#]*)", 1)
    # Lowercase ASCII letters only. `lower` is much faster than `translate` and equivalent for ASCII text.
    lowercase_host = F.when(
        F.length(host) == F.octet_length(host), F.lower(host)
    ).otherwise(F.translate(host, string.ascii_uppercase, string.ascii_lowercase))
    return (
        F.when(host != "", lowercase_host)
        .when(has_no_referer(referer), DIRECT)
        .otherwise(OTHER)
    )
