"""The main text of web pages, by scoring the page's element tree.

Paragraphs earn points for their length and their commas and pass them to their
ancestors, less the farther up; an element's score is discounted by the share of
its text that stands in links.  The best-scored container holds the article and
is kept whole.  Beside it and the elements around it stay paragraphs, headings,
lists and tables, and containers with a fifth of its score or more, but no groups
of links.  Menus, headers, footers, sidebars, notices, adverts, forms and
reader comments are left out before that, known by their element or by words in
their class, id or role.

A null or empty page has an empty text.  Unclosed and misplaced tags are
tolerated as browsers do: an end tag closes the nearest open element of its name,
quotes count only where they begin an attribute's value, a tag that never ends
takes the rest of the page, and elements nest 512 deep at most.  The time a page
takes grows in proportion to its length.
"""

from __future__ import annotations

import re
from html import unescape

from pyspark.sql import DataFrame

from rescon.llm.texts import with_text_columns

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.DOTALL
)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")

#: Elements whose content is never page text, up to their end tag.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object", "canvas", "select"}
#: Elements that hold no main text.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "dialog", "menu", "fieldset"} | RAW
#: Raw elements of which an opening tag without an end tag takes the rest of the page.
ENDLESS = {"script", "style", "textarea", "title", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand within a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "ruby", "rb", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that an opening tag of the same row ends.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "a": {"a"},
}
#: Words of a class, id or role that mark what is not the article.
UNWANTED = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs captcha comment comments commentlist "
    "complementary contentinfo consent cookie cookies copyright disclaimer disqus footer gdpr header login masthead menu "
    "modal nav navbar navigation newsletter notice notification outbrain pager pagination popup promo promoted promotion "
    "recommended related replies respond search share sharing shoutbox sidebar signup skip social sponsor sponsored "
    "subscribe subscription taboola toolbar widget".split()
)
#: Words that make a name tell of a page's layout or state: no-sidebar, has-sidebar, menu-open.
STATE = set("no not non has have with without hide show open closed enabled disabled layout".split())
#: Words that make a header that of the article, with its title.
TITLED = set("article content entry post section story".split())
_WORDS = re.compile(r"[a-z]+")
#: Containers that a page's author marks as the article; their names are never held against them.
ARTICLE = {"html", "body", "article", "main"}
#: Parts of an article that never stand for the whole.  A table's cell may: some pages are laid out as a table.
PARTS = {"p", "blockquote", "pre", "figure", "ul", "ol", "li", "dl", "dt", "dd", "table", "thead", "tbody", "tfoot", "tr"}
#: Elements that stay beside the article whatever their score.
BESIDE = PARTS | {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup", "header"}
DEEPEST = 512
#: A container beside the article belongs to it from this share of its score on.
SIBLING_SHARE = 0.2


class Element:
    __slots__ = ("name", "parent", "gone", "depth", "score", "length", "linked", "links", "children", "kept")

    def __init__(self, name: str, parent: Element | None, gone: bool = False):
        self.name, self.parent, self.gone, self.kept = name, parent, gone, False
        self.depth = parent.depth + 1 if parent else 0
        self.score = self.length = self.linked = self.links = 0.0
        self.children: list[Element] = []


def _marks(name: str) -> bool:
    """Whether a single class, id or role says that an element is not the article."""
    words = set(_WORDS.findall(name))
    found = words & UNWANTED
    return bool(found) and words.isdisjoint(STATE) and not (found == {"header"} and words & TITLED)


def _unwanted(name: str, attributes: str, parent: Element) -> bool:
    if name in ASIDE:
        return True
    if name == "header":  # an article's own header holds its title
        above = parent
        while above and above.name not in ("article", "main"):
            above = above.parent
        return above is None
    if not attributes or name in ARTICLE:
        return False
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values).lower()
        if key in ("class", "id", "role") and any(map(_marks, value.split())):
            return True
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and re.search(r"display\s*:\s*none", value):
            return True
    return False


def _parse(html: str) -> tuple[Element, list[tuple[Element, str]]]:
    """The element tree, and the page's blocks of text with the block element that holds each."""
    root = here = block = Element("#page", None)
    blocks: list[tuple[Element, str]] = []
    pieces: list[str] = []
    linked = links = at = 0

    def end_block() -> None:
        nonlocal linked, links
        if pieces and (text := " ".join(unescape("".join(pieces)).split())):
            blocks.append((block, text))
            block.length += len(text)
            block.linked += min(linked, len(text))
            block.links += links
        pieces.clear()
        linked = links = 0

    def move(to: Element) -> None:
        """Go on in another element; text goes to the nearest one that is not within a line."""
        nonlocal here, block
        here = holder = to
        while holder.name in INLINE:
            holder = holder.parent
        if holder is not block:
            end_block()
            block = holder

    in_link, unended = False, set()
    while at < len(html):
        tag = _MARKUP.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text and not here.gone:
            pieces.append(text)
            linked += len(text) if in_link else 0
        if not tag:
            break
        at = tag.end()
        close, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if name == "a":
            in_link = not close
            links += in_link
        if name in VOID:
            if name == "br":
                pieces.append(" ")
            elif name == "hr":
                end_block()
            continue
        if name in INLINE:  # only those left out, and what they hold, are elements of the tree
            if close:
                found = here
                while found.gone and found.name != name:
                    found = found.parent
                if found.gone:
                    move(found.parent)
            else:
                while here.name in ENDED_BY.get(name, ()):
                    here = here.parent
                if here.gone or attributes and _unwanted(name, attributes, here):
                    here = Element(name, here if here.depth < DEEPEST else here.parent, True)
            continue
        if not close and name in RAW:
            if name in ("svg", "math") and attributes.endswith("/"):
                continue
            end = None if name in unended else re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
            if not end:
                unended.add(name)
            if end or name in ENDLESS:
                at = end.end() if end else len(html)
            continue
        end_block()
        if close:
            found = here
            while found.parent and found.name != name:
                found = found.parent
            move(found.parent or here)
        else:
            while block.name == "p" or block.name in ENDED_BY.get(name, ()):
                move(block.parent)
            if here.depth >= DEEPEST:
                here = here.parent
            new = Element(name, here, here.gone or _unwanted(name, attributes, here))
            here.children.append(new)
            move(new)
    end_block()
    return root, blocks


def _total(element: Element) -> list[Element]:
    """Add up text lengths and links from the leaves to the root; returns all elements, parents first."""
    order = [element]
    for x in order:
        order.extend(x.children)
    for x in reversed(order):
        if x.parent:
            x.parent.length += x.length
            x.parent.linked += x.linked
            x.parent.links += x.links
    return order


def _worth(element: Element) -> float:
    return element.score * (1 - element.linked / element.length if element.length else 1)


def _is_menu(element: Element) -> bool:
    return element.links >= 3 and element.linked > element.length * 2 / 3


def main_text(html: str) -> str:
    """The page's main text: white space within a block is one space, blocks are joined by line ends."""
    root, blocks = _parse(html)
    if not blocks:
        return ""
    elements = _total(root)
    scored: dict[int, Element] = {}
    for element, text in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        above, share = element if element.name in ("div", "section", "#page", *ARTICLE) else element.parent or element, 1.0
        while above and share > 0.1:
            above.score += points * share
            scored[id(above)] = above
            above, share = above.parent, share / 2
    best = max(scored.values(), key=_worth)
    while best.name in PARTS:
        best = best.parent
    above = best
    while above := above.parent:  # an article's part stands for the whole article
        if above.name in ("article", "main"):
            best = above
    around, above = set(), best.parent
    while above:
        around.add(id(above))
        above = above.parent
    least = SIBLING_SHARE * _worth(best)
    for x in elements:
        if id(x) in around or x is best:
            x.kept = True
        elif not _is_menu(x):
            x.kept = x.parent.kept and (id(x.parent) not in around or x.name in BESIDE or _worth(x) >= least)
    return "\n".join(text for element, text in blocks if element.kept)


def page_texts(pages: DataFrame, html: str = "html") -> DataFrame:
    """The pages with their main ``text`` in place of the markup."""
    return with_text_columns(pages, "text string", lambda raw: [[main_text(x.decode("utf-8", "replace")) for x in raw]], html, keep_text=False)
