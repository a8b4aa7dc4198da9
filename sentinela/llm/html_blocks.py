"""Web pages as sequences of text blocks, each with the path of tags above it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# Comments, declarations and tags, as browsers read them: a comment may also end at once or by --!>, quotes
# only count at the beginning of a value, and a tag that the page breaks off has no text.
PIECES = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/[^a-zA-Z>])[^>]*>|</>
    |<(?P<end>/)?(?P<tag>[a-zA-Z][^\s/>]*)(?P<more>(?:=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)|[^>])*+)(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[a-z]+")
# Elements that never hold text of the page and end at nothing but their end tag: without one, at the end of the page.
RAW = frozenset("script style textarea title".split())
# Others without text of the page. Left open, they hide nothing.
SILENT = frozenset("noscript template svg iframe object select datalist".split())
# Elements within a line of text; all others begin and end blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter "
    "output progress q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new one of these ends an open one that was left unclosed.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
WHITE_SPACE = re.compile(r"\s+")


@dataclass
class Block:
    """A run of text without block elements inside."""

    text: str
    path: tuple[str, ...]
    linked: int


def closed(html: str, tag: str) -> dict[int, int]:
    """Start and end of every element of a kind that has an end tag of its own, nested ones too."""
    empty = r"(?![^<>]*/>)" if tag == "svg" else ""
    found, begun = {}, []
    for piece in re.finditer(rf"<{tag}(?=[\s/>]){empty}|(?P<end></{tag}\s*>)", html, re.IGNORECASE):
        if not piece["end"]:
            begun.append(piece.start())
        elif begun:
            found[begun.pop()] = piece.end()
    return found


def option_end(html: str, at: int) -> int:
    """End of an option whose content begins at ``at``.

    An option holds words and inline elements. It needs no end tag: the next
    option, any other block and the end of its parent end it too.
    """
    depth = 0
    while piece := PIECES.search(html, at):
        tag = (piece["tag"] or "").lower()
        if tag == "option" and piece["end"]:
            return piece.end()
        if tag and tag not in VOID & INLINE:
            depth += -1 if piece["end"] else 1
            if tag not in INLINE or depth < 0:
                return piece.start()
        at = piece.end()
    return len(html)


def blocks(html: str) -> list[Block]:
    """Text blocks of a page in order, references decoded and white space made single spaces.

    Tolerates unclosed and stray tags. The path has the tags that hold the
    block, outermost first, each followed by the words of its class, id and role.
    """
    found: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    silent: dict[str, dict[int, int]] = {}
    linked = links = at = 0

    def finish() -> None:
        nonlocal linked
        text = WHITE_SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            found.append(Block(text, tuple(n for _, names in open_tags for n in names), min(linked, len(text))))
        parts.clear()
        linked = 0

    while piece := PIECES.search(html, at):
        text = html[at : piece.start()]
        parts.append(text)
        linked += len(text) if links else 0
        at = piece.end()
        if not piece["tag"]:
            continue
        tag = piece["tag"].lower()
        if tag in SILENT and not piece["end"]:
            if tag not in silent:
                silent[tag] = closed(html, tag)
            at = silent[tag].get(piece.start(), at)
        elif tag == "option" and not piece["end"]:
            at = option_end(html, at)
        elif tag in RAW and not piece["end"]:
            close = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.IGNORECASE).search(html, at)
            at = close.end() if close else len(html)
        elif tag in INLINE:
            links += {"a": 1}.get(tag, 0) * (-1 if piece["end"] else 1)
            links = max(0, links)
            if tag == "br":
                parts.append(" ")
        elif piece["end"]:
            finish()
            depth = next((n for n in reversed(range(len(open_tags))) if open_tags[n][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
                links = 0
        else:
            finish()
            while open_tags and open_tags[-1][0] in SELF_CLOSING.get(tag, ()):
                open_tags.pop()
            if tag not in VOID:
                values = " ".join("".join(v) for v in NAMES.findall(piece["more"])).lower()
                open_tags.append((tag, (tag, *("." + n for n in NAME_PARTS.findall(values)))))
    parts.append(html[at:])
    finish()
    return found
