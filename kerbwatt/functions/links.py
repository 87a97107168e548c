"""Extract links from HTML and parse release ids from them."""

from __future__ import annotations

import html.entities
import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    conv,
    decode,
    from_json,
    get,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

# Quantifiers are possessive and constructs may terminate at the end of the input, so matching
# takes linear time and constant stack space even on very large or malformed pages.
_VALUE = r"""(?:\s*+=\s*+(?>"[^"]*+"?|'[^']*+'?|[^\s>]*+))?+"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+{_VALUE}"
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_HREF = r"href(?=[\s/>=])"
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))"
_SCRIPT = rf"<(script|style)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?=[\s/>])|\z)"
_ANCHOR = (
    rf"<a(?=[\s/])(?:[\s/]++|(?!{_HREF}){_ATTRIBUTE})*+({_HREF}{_VALUE}){_ATTRIBUTES}>"
)
_OTHER_TAG = rf"</?[a-z][^\s/>]*+{_ATTRIBUTES}|<[!?][^>]*+"
# Also match comments, scripts and other tags, so that anchor-like text inside them is skipped.
_MARKUP = rf"(?is)(?=<)(?:{_COMMENT}|{_SCRIPT}|{_ANCHOR}|{_OTHER_TAG})"
_HREF_GROUP = 2
_HREF_VALUE = r"""(?is)\Ahref(?:\s*+=\s*+(?:"(.*)"|'(.*)'|(.*)))?\z"""

_ESCAPE_OR_TEXT = r"&#[0-9]++;?|&#[xX]\p{XDigit}++;?|&\p{Alnum}++[;=]?|&|[^&]++"
_REPLACEMENT_CHARACTER = 0xFFFD
# HTML interprets code points 128 to 159 as Windows-1252.
_CONTROL_CODES = range(0x80, 0xA0)


def _decode_numeric_entity(entity: Column) -> Column:
    hexadecimal = conv(
        regexp_extract(entity, r"\A&#[xX]0*(\p{XDigit}{1,6});?\z", 1), 16, 10
    )
    decimal = regexp_extract(entity, r"\A&#0*([0-9]{1,7});?\z", 1)
    code_point = coalesce(hexadecimal, decimal).try_cast("int")
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    code_point = when(is_valid, code_point).otherwise(_REPLACEMENT_CHARACTER)
    return translate(
        decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32"),
        "".join(map(chr, _CONTROL_CODES)),
        "".join(html.unescape(f"&#{control_code};") for control_code in _CONTROL_CODES),
    )


def unescape(text: Column) -> Column:
    """Decode HTML entities (``&amp;``, ``&#233;``) as a browser does in an attribute value."""
    entities = {
        f"&{name}": character for name, character in html.entities.html5.items()
    }
    entity_map = from_json(lit(json.dumps(entities)), "map<string,string>")

    def decode_token(token: Column) -> Column:
        return (
            when(~token.startswith("&"), token)
            .when(token.startswith("&#"), _decode_numeric_entity(token))
            .otherwise(coalesce(entity_map[token], token))
        )

    tokens = regexp_extract_all(text, lit(_ESCAPE_OR_TEXT), 0)
    return when(
        text.contains("&"), array_join(transform(tokens, decode_token), "")
    ).otherwise(text)


def extract_hrefs(page: Column | str) -> Column:
    """Return the decoded ``href`` of every anchor in an HTML page, in document order."""
    attributes = array_remove(regexp_extract_all(page, lit(_MARKUP), _HREF_GROUP), "")
    values = transform(
        attributes, lambda href: regexp_replace(href, _HREF_VALUE, "$1$2$3")
    )
    return transform(values, unescape)


def first_containing(links: Column | str, substring: Column | str) -> Column:
    """Return the first link that contains ``substring``, or null if there is no match."""
    return get(F.filter(links, lambda link: link.contains(substring)), 0)


def release_id(link: Column | str) -> Column:
    """Return the second-to-last segment of a link or path, or null if it has no slash."""
    return try_element_at(split(link, "/"), lit(-2))


def strip_query(link: Column | str) -> Column:
    """Remove the query string and fragment from a link."""
    return regexp_replace(link, r"(?s)[?#].*", "")


def file_path(link: Column | str) -> Column:
    """Return a link's ``<release id>/<name>`` storage path, without the query string."""
    return substring_index(strip_query(link), "/", -2)
