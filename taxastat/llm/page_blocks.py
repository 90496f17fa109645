"""Leaf text blocks of HTML pages, with features of their place in the page and of their text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
MARK = re.compile(r"(?:^|\s)data-main(?:[\s=]|$)")
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not text of the page, or never shown.
RAW = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg", "math", "object", "select", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that continue the text around them; all others begin a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
#: An element that a new one of the same group closes, up to the element that holds them.
CLOSES = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",), "option": ("select",)}


@dataclass
class Block:
    """Text between two block borders; ``features`` name its place and look, ``main`` is a label."""

    text: str
    features: list[str]
    main: bool


@dataclass
class Element:
    """An open element. All but its tag holds for what is inside, elements around it included."""

    tag: str = ""
    features: frozenset[str] = frozenset()
    main: bool = False
    linked: bool = False
    block_tag: str = ""


def _place(tag: str, attributes: str) -> set[str]:
    """Features of everything inside an element."""
    found = {f"<{tag}"}
    if attributes:
        for value in NAMES.findall(attributes):
            found.update(f".{part.lower()}" for part in PARTS.findall(value))
    return found


def _look(text: str, linked: int, tag: str) -> list[str]:
    """Features of a block's text."""
    words = text.count(" ") + 1
    size = 0 if words < 3 else 1 if words < 8 else 2 if words < 20 else 3 if words < 50 else 4
    links = min(3, 4 * linked // max(1, len(text)))
    out = [f"size{size}", f"links{links}", f"size{size}links{links}", f"in{tag}"]
    if text[-1] in ".!?\"”»…":
        out.append(f"ends{size}")
    if "©" in text or "all rights" in text.lower():
        out.append("copyright")
    if sum(c.isdigit() for c in text[:200]) * 4 > min(len(text), 200):
        out.append("digits")
    return out


def page_blocks(html: str | None) -> list[Block]:
    """The non-empty leaf blocks of a page in order, character references decoded.

    White space inside a block is one space. Unclosed and stray tags are tolerated.
    """
    blocks: list[Block] = []
    pieces: list[str] = []
    linked, html = 0, html or ""
    stack, opened = [Element()], Counter()
    landmark = False

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            inside = stack[-1]
            blocks.append(Block(text, [*inside.features, *_look(text, linked, inside.block_tag)], inside.main))
        pieces.clear()
        linked = 0

    def close(tag: str, upto: tuple[str, ...] = ()) -> None:
        for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
            if stack[depth].tag in upto:
                return
            if stack[depth].tag == tag:
                opened.subtract(e.tag for e in stack[depth:])
                del stack[depth:]
                return

    at = 0
    while at < len(html):
        found = TOKEN.search(html, at)
        stop = found.start() if found else len(html)
        if stop > at:
            pieces.append(html[at:stop])
            if stack[-1].linked:
                linked += stop - at
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag, closing, attributes = found[2].lower(), found[1], found[3]
        if tag in RAW and not closing:
            raw_end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = raw_end.end() if raw_end else len(html)
            continue
        if tag == "br":
            pieces.append(" ")
        if tag not in INLINE:
            end_block()
        if closing:
            close(tag)
        elif tag not in VOID:
            if tag not in INLINE:
                close("p", ("article", "div", "section", "td", "li", "blockquote", "main", "body"))
            if tag in CLOSES:
                close(tag, CLOSES[tag])
            landmark |= tag in ("article", "main")
            around, place = stack[-1], _place(tag, attributes)
            # Elements that add nothing share one set, so deep nesting costs no more than flat pages.
            features = around.features if place <= around.features else around.features | place
            stack.append(Element(tag, features, around.main or bool(MARK.search(attributes)), around.linked or tag == "a",
                                 around.block_tag if tag in INLINE else tag))
            opened[tag] += 1
    end_block()
    for k, block in enumerate(blocks):
        if landmark:
            block.features.append("inside" if "<article" in block.features or "<main" in block.features else "outside")
        block.features.append("first" if k == 0 else "last" if k == len(blocks) - 1 else "middle")
    return blocks


def labelled(pages: list[str]) -> Iterator[list[Block]]:
    """Blocks of pages in which elements with the attribute ``data-main`` hold the main text."""
    return (blocks for blocks in map(page_blocks, pages) if blocks)
