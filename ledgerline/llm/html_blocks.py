"""Cutting a web page into its blocks of text, each with the path of tags that leads to it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

_INLINE = set("a abbr b bdi bdo big cite code del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Opening one of these ends an open one of the same group, as browsers do.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<skip>script|style|noscript|template|title)\b.*?(?:</(?P=skip)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?][^>]*+>""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_NAME_PART = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    path: str
    link_chars: int


def blocks(page: str) -> list[Block]:
    """Text blocks in page order. Character references are decoded, white space inside a block is
    one space; scripts, styles, comments and empty blocks are left out. The path holds the names of
    the open tags and the words of their classes, ids and roles."""
    found: list[Block] = []
    stack: list[tuple[str, str]] = []
    pieces: list[str] = []
    in_link = links = done = 0

    def flush() -> None:
        nonlocal links
        if pieces:
            text = "".join(pieces)
            if text := " ".join((html.unescape(text) if "&" in text else text).split()):
                found.append(Block(text, " ".join(dict.fromkeys(p for _, p in stack)), links))
            pieces.clear()
        links = 0

    for m in _MARKUP.finditer(page):
        if m.start() > done:
            pieces.append(page[done : m.start()])
            links += (m.start() - done) * (in_link > 0)
        done = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag in _INLINE:
            if tag == "a":
                in_link = 0 if m["end"] else 1
            continue
        flush()
        if m["end"]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in _VOID:
            if stack and stack[-1][0] in _CLOSES.get(tag, ()):
                stack.pop()
            named = " ".join(_NAME_PART.findall(" ".join("".join(n) for n in _NAMES.findall(m["attributes"])).lower())) if m["attributes"] else ""
            stack.append((tag, f"<{tag}> {named}".rstrip()))
    pieces.append(page[done:])
    flush()
    return found
