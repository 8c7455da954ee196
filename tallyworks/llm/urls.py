"""Column expressions for parsing and normalizing URLs and for extracting canonical and redirect links from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Tracking query parameters, which identify the traffic source and do not affect which page is served.
_TRACKING_PARAM_PATTERN = r"^(?:utm_[a-z]+|fbclid|gclid|msclkid)(?:=|$)"

# Comments and scripts are matched only so that tags inside them are skipped.
_LINK_OR_META_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^\s"']+)"""
_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^\s"']+)"""


def host_of(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty without ``://``."""
    return lower_ascii(_extract_url_part(url, 1))


def path_of(url: Column) -> Column:
    """Extract the raw path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def address_of(url: Column) -> Column:
    """Normalize a URL by removing its scheme, fragment and tracking parameters. Returns null if it has no host."""
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    host_and_path = F.concat(
        host_of(url), F.when(path_of(url) == "", "/").otherwise(path_of(url))
    )
    return F.when(
        host_of(url) != "",
        F.concat_ws(
            "?", host_and_path, F.nullif(F.array_join(query_params, "&"), F.lit(""))
        ),
    )


def extract_alias_links(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        raw_target = F.concat(
            F.regexp_extract(tag, _CANONICAL_PATTERN, 1),
            F.regexp_extract(tag, _REFRESH_PATTERN, 1),
        )
        return F.replace(raw_target, F.lit("&amp;"), F.lit("&"))

    return F.array_remove(
        F.transform(
            F.regexp_extract_all(html, F.lit(_LINK_OR_META_PATTERN), 1), extract_target
        ),
        "",
    )


def resolve_url(link: Column, base_url: Column) -> Column:
    """Resolve ``link`` against ``base_url``. Returns null for empty, fragment-only and non-web (e.g. mailto) links."""
    origin = F.concat(F.lit("http://"), host_of(base_url))
    path = path_of(base_url)
    base_dir = F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))
    merged_path = F.concat(
        F.when(link.startswith("/"), "").otherwise(base_dir),
        F.regexp_extract(link, "^[^?#]*", 0),
    )
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike(r"^(?:[A-Za-z][A-Za-z0-9+.-]*:|#|\z)"), None)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("?"), F.concat(origin, path, link))
        .otherwise(
            F.concat(
                origin,
                _remove_dot_segments(merged_path),
                F.regexp_extract(link, "(?s)[?#].*", 0),
            )
        )
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    # A path ending in a dot segment refers to a directory, so add a trailing slash.
    segments = F.split(
        F.regexp_replace(F.regexp_replace(path, r"(^|/)(\.\.?)\z", "$1$2/"), "^/", ""),
        "/",
    )
    return F.concat(
        F.lit("/"),
        F.array_join(
            F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
        ),
    )
