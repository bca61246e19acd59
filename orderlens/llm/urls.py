"""Column expressions for parsing URLs and extracting text and metadata from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substr,
    substring_index,
    translate,
    when,
)

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_HIDDEN_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
_BOILERPLATE = r"(?is)<(nav|header|footer|aside)\b.*?(?:</\1\s*>|\z)"
_TAG_OR_ENTITY = r"<[^<>]*+>|&#?\w++;"


def _url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS, group), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host(url: Column) -> Column:
    """Extract the lowercased host, between the first ``://`` and the next ``/``, ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return lower_ascii(_url_part(url, 1))


def path(url: Column) -> Column:
    """Extract the path without query or fragment, or an empty string if the URL is null or has no ``://``."""
    return _url_part(url, 2)


def address(url: Column) -> Column:
    """Normalize a URL to its host, path and query, ignoring scheme, fragment and host case."""
    return concat(host(url), path(url), _url_part(url, 3))


def resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url``, returning null for an empty or fragment-only link."""
    scheme = concat(substring_index(base_url, "://", 1), lit(":"))
    origin = concat(scheme, lit("//"), host(base_url))
    base_dir = regexp_extract(path(base_url), r"(?s)^(.*)/", 1)
    link_path, query_and_fragment = (
        regexp_extract(link, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    absolute_path = when(link.startswith("/"), link_path).otherwise(
        concat(base_dir, lit("/"), link_path)
    )
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(scheme, link))
        .when(link.startswith("?"), concat(origin, path(base_url), link))
        .when(
            link_path != "",
            concat(origin, _remove_dot_segments(absolute_path), query_and_fragment),
        )
    )


def _remove_dot_segments(absolute_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat_ws("/", acc, segment))
        )

    terminated_path = regexp_replace(absolute_path, r"(/\.\.?)\z", "$1/")
    return aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )


def strip_hidden_markup(html: Column) -> Column:
    """Remove comments, scripts and styles from HTML."""
    return regexp_replace(html, _HIDDEN_MARKUP, " ")


def extract_main_text(html: Column) -> Column:
    """Extract visible text, excluding ``nav``, ``header``, ``footer`` and ``aside`` boilerplate."""
    return regexp_replace(
        regexp_replace(strip_hidden_markup(html), _BOILERPLATE, " "),
        _TAG_OR_ENTITY,
        " ",
    )


def _extract_tag(markup: Column, name: str, attribute: str, value: str) -> Column:
    return regexp_extract(
        markup, rf"""(?i)<{name}\b[^<>]*?\s{attribute}\s*=\s*["']?{value}\b[^<>]*>""", 0
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", 1
    )
    return replace(btrim(raw_value, lit("\"' ")), lit("&amp;"), lit("&"))


def canonical_link(markup: Column) -> Column:
    """Return the unresolved target of the first ``<link rel="canonical">``, or an empty string."""
    return _extract_attribute(_extract_tag(markup, "link", "rel", "canonical"), "href")


def refresh_target(markup: Column) -> Column:
    """Return the unresolved target of the first ``<meta http-equiv="refresh">``, or an empty string."""
    content = _extract_attribute(
        _extract_tag(markup, "meta", "http-equiv", "refresh"), "content"
    )
    return regexp_extract(content, r"""(?i)url\s*=\s*["']?([^\s"']+)""", 1)


def declared_language(html: Column) -> Column:
    """Return the primary language subtag from ``<html lang>``, then the content-language ``<meta>``, or null."""
    declarations = (
        _extract_attribute(
            regexp_extract(html, r"(?i)<html\b[^<>]*>", 0), "(?:xml:)?lang"
        ),
        _extract_attribute(
            _extract_tag(html, "meta", "http-equiv", "content-language"), "content"
        ),
    )
    return lower(
        coalesce(*(regexp_substr(value, lit("^[A-Za-z]+")) for value in declarations))
    )
