"""A forgiving reader of HTML that keeps just what text extraction needs: text blocks in their tree."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements without content, elements whose content is not markup, and inline elements, which don't end a block.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template svg xmp".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Start tags that end an open element of the same kind.
ENDS_ITSELF = frozenset("p li dt dd tr td th option thead tbody tfoot".split())
#: Elements, and whole classes, ids and roles, that mark what surrounds an article.
SURROUNDING = frozenset("nav header footer aside form button select menu dialog".split())
SURROUNDING_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus disclaimer footer form header menu masthead nav navbar "
    "navigation newsletter notice notices pagination popup promo promoted recommended related share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "comment-list comments-area cookie-banner cookie-consent cookie-notice main-nav related-posts share-buttons site-footer site-header site-nav social-share".split()
)


@dataclass
class Node:
    """An element, or with tag ``#`` a block of text. ``path`` names the elements from the root down.

    ``marks`` counts the elements around it whose names mark them as surrounding. Inside an article
    or main element it counts those within that element, and ``outer`` those around it.
    """

    tag: str
    path: str
    aside: bool = False
    main: bool = False
    marks: int = 0
    outer: int = 0
    text: str = ""
    linked: int = 0
    children: list[Node] = field(default_factory=list)

    def blocks(self) -> list[Node]:
        """The text blocks below, in page order."""
        out, rest = [], [self]
        while rest:
            node = rest.pop()
            if node.tag == "#":
                out.append(node)
            rest.extend(reversed(node.children))
        return out


def parse(page: str) -> Node:
    """The tree of a page. Character references are decoded, white space within a block is one space."""
    root = Node("", "")
    stack, inline = [root], []
    text: list[str] = []
    linked, at = 0, 0

    def close_block() -> None:
        nonlocal linked
        words = " ".join("".join(text).split())
        if words:
            top = stack[-1]
            top.children.append(Node("#", top.path, top.aside, top.main, top.marks, top.outer, words, linked))
        text.clear()
        linked = 0

    while at < len(page):
        token = _TOKEN.search(page, at)
        piece = page[at : token.start() if token else len(page)]
        if piece:
            text.append(html.unescape(piece))
            linked += len(piece) * ("a" in inline)
        if not token:
            break
        at = token.end()
        end, tag, attributes = token[1], (token[2] or "").lower(), token[3] or ""
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif not end:
                inline.append(tag)
            elif tag in inline:
                inline.remove(tag)
            continue
        if tag in RAW:
            if not end and not attributes.endswith("/"):
                closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                at = closing.end() if closing else len(page)
            continue
        close_block()
        inline.clear()
        if end:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
            continue
        if tag in VOID:
            continue
        if stack[-1].tag == "p" or (tag in ENDS_ITSELF and stack[-1].tag == tag):
            stack.pop()  # a paragraph ends where any other block begins
        names = " ".join(x for m in _NAMES.findall(attributes) for x in m if x).lower()
        above = stack[-1]
        title = above.main and re.fullmatch("h[1-6]", tag) and "header" in above.path.rpartition("/")[2].split(".")
        aside = tag in SURROUNDING or (above.aside and not (title and above.tag == "header"))
        marks, outer = above.marks, above.outer
        if title and above.tag != "header":
            marks = max(marks - 1, 0)
        elif tag in ("article", "main"):
            if not above.main:
                marks, outer = 0, marks
        elif tag not in ("html", "body") and not SURROUNDING_NAMES.isdisjoint(names.split()):
            marks += 1
        main = above.main or tag in ("article", "main")
        node = Node(tag, f"{above.path}/{tag}.{'.'.join(sorted(names.split()))}" if names else f"{above.path}/{tag}", aside, main, marks, outer)
        above.children.append(node)
        stack.append(node)
    close_block()
    return root
