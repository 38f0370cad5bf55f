"""Text blocks of HTML pages, with the tags they stand in."""

from __future__ import annotations

from dataclasses import dataclass
from html.parser import HTMLParser

# Elements inside a line of text; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
SILENT = frozenset("script style template noscript svg iframe object canvas math".split())
# An element that such a start tag closes if it is still open.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
HOLDS = frozenset("ul ol dl table select div section article main body".split())
# Tags of deeper nesting than this aren't told apart, but for silent ones.
MOST_TAGS = 512


@dataclass
class Block:
    """One block: its words, the names of the tags around it with their classes
    and ids, and how many of its characters stand in links."""

    text: str
    path: tuple[str, ...]
    linked: int


@dataclass
class _Open:
    tag: str
    names: tuple[str, ...]


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0
        self.path: tuple[str, ...] = ()
        # How many open elements are silent, and how many are links.
        self.silent = self.links = 0

    def finish_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.path, self.linked))
        self.parts, self.linked = [], 0

    def close_to(self, depth: int) -> None:
        if any(e.tag not in INLINE for e in self.open[depth:]):
            self.finish_block()
        self.silent -= sum(e.tag in SILENT for e in self.open[depth:])
        self.links -= sum(e.tag == "a" for e in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.finish_block()
            closes = CLOSES.get(tag, {"p"})
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth].tag in closes:
                    self.close_to(depth)
                    break
                if self.open[depth].tag in HOLDS:
                    break
        elif tag in ("br", "wbr", "img"):
            self.parts.append(" " if tag != "wbr" else "")
        if tag in VOID or (len(self.open) >= MOST_TAGS and tag not in SILENT):
            return
        self.silent += tag in SILENT
        self.links += tag == "a"
        named = [(k[0], v) for k, v in attrs if k in ("class", "id", "role") and v]
        self.open.append(_Open(tag, (tag, *(f"{k}={w}" for k, v in named for w in v.lower().replace("_", "-").split()))))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag == tag:
                self.close_to(depth)
                return
            if tag in INLINE and self.open[depth].tag not in INLINE:
                return
        if tag not in INLINE:
            self.finish_block()

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        if not self.parts:
            self.path = tuple(name for e in self.open if e.tag not in INLINE for name in e.names)
        self.parts.append(data)
        if self.links:
            self.linked += len(data)


def blocks(html: str) -> list[Block]:
    """All text blocks of a page in order; markup errors are tolerated."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.finish_block()
    return parser.blocks
