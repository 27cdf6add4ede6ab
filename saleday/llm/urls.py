"""Taking URLs apart with built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    when,
)

from saleday.llm.text import ascii_lower, let

_PARTS = "://([^/?#]*)([^?#]*)([^#]*)"


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A to Z lower-cased; else empty."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty for a null URL or one without `://`."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Host, path and query: the URL without what never tells two pages apart."""
    return concat(lit("://"), url_host(url), url_path(url), _extract_url_part(url, 3))


def resolve_link(base: Column, link: Column) -> Column:
    """The address that a link on the page at `base` leads to."""
    path = url_path(base)
    folder = concat(regexp_replace(path, "/[^/]*$", ""), lit("/"))
    site = concat(lit("://"), url_host(base))
    absolute = (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit(":"), link))
        .when(link.startswith("/"), concat(site, link))
        .when(link.startswith("?"), concat(site, path, link))
        .when(link.startswith("#") | (link == ""), base)
        .otherwise(concat(site, folder, link))
    )
    return let(
        absolute,
        lambda url: concat(
            lit("://"),
            url_host(url),
            _remove_dot_segments(url_path(url)),
            _extract_url_part(url, 3),
        ),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _PARTS, group)


def _remove_dot_segments(path: Column) -> Column:
    """The path without `.` and `..` segments."""

    def follow(kept: Column, segment: Column) -> Column:
        parent = F.slice(kept, 1, greatest(size(kept) - 1, lit(1)))
        step = when(segment == "..", parent).when(segment == ".", kept)
        return step.otherwise(array_append(kept, segment))

    segments = split(regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return array_join(aggregate(segments, array().cast("array<string>"), follow), "/")
