"""Taking URLs apart and normalising them with built-in functions. No input makes these fail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtally.llm.words import lower_ascii

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Query parameters that say where a visitor came from, not which page is meant.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


def extract_url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A to Z lower-cased; else empty."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty if there is no host."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """One spelling for all forms of a web address; null for anything but HTTP and HTTPS.

    Both schemes become `http`. User info, the default port, a closing dot of the host, dot
    segments, the fragment and tracking parameters go, and the other parameters are sorted.
    """
    scheme = F.lower(F.regexp_extract(url, r"(?i)^(https?)://[^/?#]", 1))
    extras = F.when(scheme == "https", r"^.*@|\.?(:443|:)?$").otherwise(
        r"^.*@|\.?(:80|:)?$"
    )
    host = F.regexp_replace(F.lower(_extract_url_part(url, 1)), extras, F.lit(""))
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.regexp_replace(F.array_join(F.sort_array(parameters), "&"), "^(?=.)", "?")
    path = _remove_dot_segments(extract_url_path(url))
    return F.when(scheme != "", F.concat(F.lit("http://"), host, path, query))


def resolve_url(base: Column, link: Column) -> Column:
    """The address that a link on the page at `base` leads to."""

    def after(kept_of_base: str) -> Column:
        return F.concat(F.regexp_extract(base, kept_of_base, 0), link)

    folder = F.regexp_extract(base, r"^[^:]*://[^/?#]*([^?#]*(?=/))?", 0)
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), after(r"^[^:]*:"))
        .when(link.startswith("/"), after(r"^[^:]*://[^/?#]*"))
        .when(link.startswith("?"), after(r"^[^?#]*"))
        .when(link.startswith("#") | (link == ""), after(r"^[^#]*"))
        .otherwise(F.concat(folder, F.lit("/"), link))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _remove_dot_segments(path: Column) -> Column:
    def step(kept: Column, segment: Column) -> Column:
        parent = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
        longer = F.array_append(kept, segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", kept).otherwise(longer)
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    walked = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), step), "/"
    )
    return F.when(path == "", "/").when(path.contains("/."), walked).otherwise(path)
