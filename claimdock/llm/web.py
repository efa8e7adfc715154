"""Column expressions for parsing URLs and extracting visible text from HTML."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    translate,
    when,
)

# Common two-label public suffixes. For any other host, the suffix is the last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

# HTML elements that start a new line.
_BLOCK_TAGS = (
    "article|br|div|footer|h[1-6]|header|li|nav|ol|p|section|table|title|tr|ul"
)
# The most common HTML entities. The ampersand comes last to avoid double decoding.
_ENTITIES = {
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&quot;": '"',
    "&#39;": "'",
    "&lt;": "<",
    "&gt;": ">",
    "&amp;": "&",
}


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``.

    ASCII letters are lower-cased. Returns an empty string if the URL has no ``://``.
    """
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def _last_labels(
    host: Column, extra_labels: int, compound_suffixes: Sequence[str]
) -> Column:
    hostname = regexp_replace(host, r"^.*@|\.?(:[0-9]*)?\z", "")
    is_compound = substring_index(hostname, ".", -2).isin(*compound_suffixes)
    return (
        when(
            hostname.rlike(r"^([0-9.]+|\[.*\])\z"),
            hostname if extra_labels else lit(""),
        )
        .when(is_compound, substring_index(hostname, ".", -2 - extra_labels))
        .otherwise(substring_index(hostname, ".", -1 - extra_labels))
    )


def public_suffix(
    host: Column, compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> Column:
    """Return the public suffix, e.g. ``com`` or ``co.uk``, or an empty string for an IP address."""
    return _last_labels(host, 0, compound_suffixes)


def registered_domain(
    host: Column, compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> Column:
    """Return the public suffix plus one label, or the IP address, without user info or port."""
    return _last_labels(host, 1, compound_suffixes)


def visible_text(html: Column) -> Column:
    """Extract page text with one line per block element, stripping scripts, styles and comments."""
    hidden_pattern = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))"
    text = regexp_replace(html, hidden_pattern, "")
    text = regexp_replace(text, rf"(?i)</?(?:{_BLOCK_TAGS})\b[^<>]*+>", "\n")
    text = regexp_replace(text, "<[!/a-zA-Z][^<>]*+>", "")
    text = btrim(regexp_replace(text, r"\n\s+", "\n"), lit(" \n"))
    for entity, character in _ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text
