"""Text blocks of HTML, each marked by what the markup says about its place on the page."""

from __future__ import annotations

import re
from html import unescape

#: A comment, a declaration, or a tag with its slash, name and attributes.
MARKUP = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/><]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/><]*)([^<>]*)>?""",
    re.S,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
#: Elements whose content is no text of the page, up to their end tag.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "title", "svg", "object", "math", "xmp"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that don't start a new block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr", "img", "br",
}
#: Elements that hold menus, footers, side matter and forms.
CHROME = {"nav", "footer", "aside", "menu", "dialog", "button", "select"}
#: Words in the class, id or role of such parts where the element itself is neutral.
CHROME_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "consent",
    "contentinfo", "cookie", "cookies", "disclaimer", "footer", "login", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promotion", "related", "search",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: The same for what readers write below an article.
COMMENT_WORDS = {"comment", "comments", "commentlist", "disqus", "replies", "respond"}
ARTICLE_WORDS = {"articlebody", "main"}
SPLIT = re.compile(r"[^A-Za-z]+")

#: What a block is: unmarked text, article, or to be left out: by words or a form around it,
#: by its element, or as readers' comments.
OTHER, ARTICLE, BY_WORDS, BY_ELEMENT, COMMENTS = range(5)


def zone_of(tag: str, attributes: str, around: int) -> int:
    """The zone that an element opens inside the zone ``around``."""
    if around == COMMENTS:
        return COMMENTS
    words = set()
    if "=" in attributes:
        for value in NAMES.findall(attributes):
            words.update(SPLIT.split(value.lower()))
    if tag not in ("body", "html", "main") and words & COMMENT_WORDS:
        return COMMENTS
    if tag == "main" or (around != BY_ELEMENT and (tag == "article" or words & ARTICLE_WORDS)):
        # Wrappers such as <div class="has-sidebar"> may hold the article; an <aside> holds teasers.
        return ARTICLE
    if around == BY_ELEMENT or tag in CHROME or (tag == "header" and around != ARTICLE):
        return BY_ELEMENT
    if tag == "form" or (tag not in ("body", "html") and words & CHROME_WORDS):
        return BY_WORDS
    return BY_WORDS if HIDDEN.search(attributes) else around


def text_blocks(html: str | None) -> list[tuple[int, str]]:
    """All non-empty blocks of a page in order, as (zone, text).

    Character references are decoded and white space becomes single spaces. Unclosed
    and wrongly nested elements end where an enclosing one ends.
    """
    html = html or ""
    blocks: list[tuple[int, str]] = []
    pieces: list[str] = []
    open_tags: list[tuple[str, int]] = []
    zone, at, size = OTHER, 0, len(html)

    def close_block() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((zone, text))

    while at < size:
        start = html.find("<", at)
        if start < 0:
            pieces.append(html[at:])
            break
        if start > at:
            pieces.append(html[at:start])
        m = MARKUP.match(html, start)
        if m is None:
            pieces.append("<")
            at = start + 1
            continue
        at = m.end()
        name = m[2] or m[5]
        if name is None:
            continue
        tag, closing, attributes = name.lower(), m[1] or m[4], m[3] or m[6] or ""
        if tag in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(f"</{tag}[^>]*>?", re.I).search(html, at)
                at = end.end() if end else size
            continue
        if tag == "br" or tag in VOID and tag in INLINE:
            pieces.append(" ")
            continue
        if tag not in INLINE:
            close_block()
        if tag in VOID:
            continue
        if closing:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == tag:
                    if open_tags[k][1] != zone:
                        close_block()
                    zone = open_tags[k][1]
                    del open_tags[k:]
                    break
        elif tag != "p":
            inner = zone_of(tag, attributes, zone)
            if inner != zone:
                close_block()
            if tag not in INLINE or inner != zone:
                open_tags.append((tag, zone))
            zone = inner
    close_block()
    return blocks
