"""Lenient HTML parser that extracts text, title, meta tags and links in a single linear-time pass."""

import re
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|template|title)(?=[\s/>])[^>]*+>?(.*?)(?:</\1[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# Python rejects integer strings with thousands of digits, and no valid code point is that long.
_OVERSIZED_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")

# Elements that introduce a line break in the extracted text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption dd div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th tr ul""".split()
)

# Maps each link element to the attribute that holds its URL.
_LINK_ATTRIBUTES = dict.fromkeys(("a", "area", "base", "link"), "href") | {
    "form": "action",
    "iframe": "src",
    "img": "src",
}


class ParsedPage(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_html(html: str) -> ParsedPage:
    """Parse a page. The text is the title, then one line per block, with whitespace collapsed. URLs are not resolved."""
    parts = _MARKUP_PATTERN.split(html)
    lines = [[parts[0]]]
    title = None
    metas = []
    links = []
    anchors: list[tuple[dict[str, str], list[str]]] = []
    in_anchor = False
    for raw_tag, raw_content, closing, tag, attributes, tail_text in zip(
        *[iter(parts[1:])] * 6
    ):
        if tag:
            tag = tag.lower()
            in_anchor &= tag != "a"
            if tag in _BLOCK_TAGS:
                lines.append([])
            elif tag == "meta" and not closing:
                metas.append(_parse_attributes(attributes))
            elif (
                tag in _LINK_ATTRIBUTES
                and not closing
                and (url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag]))
            ):
                links.append(
                    {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                )
                if tag == "a":
                    anchors.append((links[-1], []))
                    in_anchor = True
        elif raw_tag and title is None and raw_tag.lower() == "title":
            title = _normalize_text([raw_content])
        if tail_text:
            lines[-1].append(tail_text)
            if in_anchor:
                anchors[-1][1].append(tail_text)
    for link, anchor_text in anchors:
        link["text"] = _normalize_text(anchor_text)
    return ParsedPage(
        "\n".join(filter(None, [title, *map(_normalize_text, filter(None, lines))])),
        title,
        metas,
        links,
    )


def _normalize_text(pieces: list[str]) -> str:
    return " ".join(_unescape_entities(pieces).split())


def _unescape_entities(pieces: list[str]) -> str:
    source = "".join(pieces)
    return (
        unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", source))
        if "&" in source
        else source
    )


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_entities(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(source)
    }
