"""Column expressions for parsing URLs and extracting the aliases that a page declares."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    struct,
    substr,
    transform,
    translate,
    url_decode,
    when,
)

from spokeflow.llm.expressions import bind

_URL_PARTS_PATTERN = r"(?s)^(.*?)://([^/?#]*)([^?#]*)([^#]*)"
_SCHEME, _HOST, _PATH, _QUERY = range(1, 5)

# Comments and scripts are matched too, so that tags inside them are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)

# Hex codes of letters, digits and "-._~", which are safe to percent-decode (RFC 3986, 2.3).
_UNRESERVED_HEX_PATTERN = "(?i:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"

# Query parameters that track the traffic source and do not affect content.
_TRACKING_PARAM_PATTERN = r"^(?:utm_[^=]*+|fbclid|gclid|msclkid)(?:=|\z)"


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return _ascii_lower(_extract_url_part(url, _HOST))


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, _PATH)


def address(url: Column) -> Column:
    """Return the URL with a lowercase origin and no fragment, or null if it has no host."""
    request_url = concat(
        _extract_origin(url), path(url), _extract_url_part(url, _QUERY)
    )
    return when(host(url) != "", request_url)


def normalize_url(url: Column) -> Column:
    """Normalize ``url`` to the form that servers typically redirect to; null if it has no host.

    Removes user info, default ports, a trailing dot in the host, unnecessary percent-encoding and
    dot segments (RFC 3986, section 6), as well as a leading ``www.``, index file names and tracking
    parameters. ``http`` becomes ``https``, and a last segment without a dot gets a trailing slash.
    """
    normalized = concat(
        _normalize_origin(url),
        _normalize_path(path(url)),
        _normalize_query(_extract_url_part(url, _QUERY)),
    )
    return when(host(url) != "", normalized)


def extract_declared_aliases(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""
    tags = array_remove(regexp_extract_all(html, lit(_HTML_TAG_PATTERN), 1), "")
    return F.filter(transform(tags, _extract_tag_target), lambda target: target != "")


def resolve(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL (RFC 3986, section 5.2)."""
    link_path = regexp_extract(link, "^[^?#]*", 0)
    base_dir = concat(lit("/"), regexp_extract(path(base), "(?s)^/(.*/)?", 1))
    merged_path = (
        when(link_path == "", path(base))
        .when(link_path.startswith("/"), link_path)
        .otherwise(concat(base_dir, link_path))
    )
    suffix = substr(link, length(link_path) + 1)
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(
            link.startswith("//"),
            concat(_extract_url_part(base, _SCHEME), lit(":"), link),
        )
        .otherwise(
            concat(_extract_origin(base), _remove_dot_segments(merged_path), suffix)
        )
    )


def _normalize_origin(url: Column) -> Column:
    strip_pattern = r"(?s)^(?:.*@)?(?:www\.(?=[^.]++\.[^:]))?|\.(?=(?::[0-9]*+)?\z)"
    authority = regexp_replace(host(url), strip_pattern, "")
    origin = concat(
        _ascii_lower(_extract_url_part(url, _SCHEME)), lit("://"), authority
    )
    default_port_pattern = (
        r"^(?:http://([^:]*+)(?::80|:)?|https://([^:]*+)(?::443|:)?)\z"
    )
    return regexp_replace(origin, default_port_pattern, "https://$1$2")


def _normalize_path(url_path: Column) -> Column:
    def resolve_dots(decoded_path: Column) -> Column:
        return when(
            decoded_path.contains("/."), _remove_dot_segments(decoded_path)
        ).otherwise(decoded_path)

    # Double-encode any escape that must be preserved, so that decoding restores it.
    escaped = regexp_replace(url_path, f"%(?!{_UNRESERVED_HEX_PATTERN})", "%25")
    decoded = url_decode(replace(escaped, lit("+"), lit("%2B")))
    directory_end_pattern = r"(?:/index\.(?:html?|php)|(/[^/.]++)|\A)\z"
    return regexp_replace(bind(decoded, resolve_dots), directory_end_pattern, "$1/")


def _normalize_query(query: Column) -> Column:
    params = regexp_extract_all(substr(query, lit(2)), lit("[^&]+"), 0)
    content_params = F.filter(
        params, lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    return regexp_replace(array_join(content_params, "&"), r"(?s)^(?=.)", "?")


def _remove_dot_segments(url_path: Column) -> Column:
    """Remove dot segments right to left, so each ``..`` skips a segment without backtracking."""

    def make_state(n_up: Column, tail: Column) -> Column:
        return struct(n_up.alias("n_up"), tail.alias("tail"))

    def merge_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", make_state(acc.n_up + 1, acc.tail))
            .when(acc.n_up > 0, make_state(acc.n_up - 1, acc.tail))
            .otherwise(make_state(acc.n_up, concat(segment, acc.tail)))
        )

    padded_path = regexp_replace(url_path, r"(/\.\.?)\z", "$1/")
    segments = reverse(regexp_extract_all(padded_path, lit("/[^/]*"), 0))
    return aggregate(segments, make_state(lit(0), lit("")), merge_segment).tail


def _extract_tag_target(tag: Column) -> Column:
    def get_attribute(name: str) -> Column:
        raw_value = regexp_extract(
            tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)""", 1
        )
        return regexp_replace(raw_value, r"""(?s)^(["'])(.*)\1\z""", "$2")

    is_canonical = tag.rlike("(?i)^link") & get_attribute("rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = tag.rlike("(?i)^meta") & (
        lower(get_attribute("http-equiv")) == "refresh"
    )
    refresh_url_pattern = r"""(?i)^[\s0-9.]*+[;,]\s*+(?:url\s*=\s*)?["']?([^"']*)"""
    target = when(is_canonical, get_attribute("href")).when(
        is_refresh, regexp_extract(get_attribute("content"), refresh_url_pattern, 1)
    )
    return replace(btrim(target, lit(" \t\r\n")), lit("&amp;"), lit("&"))


def _extract_origin(url: Column) -> Column:
    return concat(_ascii_lower(_extract_url_part(url, _SCHEME)), lit("://"), host(url))


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
