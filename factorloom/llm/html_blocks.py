"""Split an HTML page into text blocks, each annotated with its tag path."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Layout elements. Without a class, they can only be distinguished by position.
LAYOUT_TAGS = frozenset("article div main section table td".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LAYOUT_TAGS
    | frozenset(
        """address aside blockquote body caption center dd details dialog dl dt fieldset figcaption figure footer
    form header hgroup hr html legend li menu nav ol p pre summary tbody tfoot th thead tr ul""".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose text is never rendered as part of the page's prose.
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply responses share sharing sidebar signup social sponsor
    sponsored subscribe teasers toolbar trending""".split()
)

# Words that only describe position or structure, so a boilerplate keyword next to them remains unambiguous.
QUALIFIER_WORDS = frozenset(
    """a area article articles bar block body bottom box buttons col column container entry form global icons inner
    item items leave left links list main module page panel post posts primary reader right secondary section site
    slot stories thread top unit user widget wrap wrapper""".split()
)

# Path score multipliers for definite boilerplate markers and for ambiguous ones, such as related-work or comments-open.
BOILERPLATE_MARK_WEIGHT = 0.01
BOILERPLATE_HINT_WEIGHT = 0.6

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Class names such as has-sidebar or tag-social describe an element without marking it as boilerplate.
_DESCRIPTIVE_NAME = re.compile(
    r"\b(?:category|has|no|tag|with)[-_]\S*|\b(?:article|entry|post)[-_]+header"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class TagPath:
    """A path of block elements from the root, each identified by tag and class. Multiple elements may share a path.

    ``weight`` is below 1 if the last element on the path is marked as boilerplate.
    """

    parent: "TagPath | None" = field(default=None, repr=False)
    tag: str = ""
    weight: float = 1.0
    in_main: bool = False
    in_article: bool = False
    n_elements: int = 0


@dataclass(frozen=True)
class Block:
    """The whitespace-normalized text between two block tags, and the length of its link text."""

    path: TagPath
    text: str
    link_length: int


@dataclass
class _Element:
    tag: str
    path: TagPath
    is_unread: bool = False
    is_link: bool = False
    n_children: int = 0


def parse_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return a page's blocks in document order and all its tag paths, parents first. Tolerates malformed HTML."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, whereas HTMLParser raises on unrecognized ones.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks, list(parser.paths.values())


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.paths: dict[tuple, TagPath] = {(): TagPath(n_elements=1)}
        self._open = [_Element("", self.paths[()])]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_length = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._in_unread_inline():
            self.end_block()
            while (
                enclosing_tag := self._open[-1].path.tag
            ) == "p" or enclosing_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(enclosing_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._open.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("br", "p"):
                self.handle_data(" ")
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in BLOCK_TAGS and not self._in_unread_inline():
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unread:
            self._parts.append(data)
            self._link_length += len(data.strip()) if element.is_link else 0

    def end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.blocks.append(
                Block(self._open[-1].path, text, min(self._link_length, len(text)))
            )
        self._parts, self._link_length = [], 0

    def _in_unread_inline(self) -> bool:
        return self._open[-1].is_unread and any(
            self._open_tags[tag] for tag in SKIPPED_TAGS
        )

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        parent.n_children += 1
        is_skipped = parent.is_unread or tag in SKIPPED_TAGS or _is_hidden(attributes)
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        if tag not in BLOCK_TAGS:
            return _Element(tag, parent.path, is_skipped, is_link)

        parent_path = parent.path
        is_main = tag == "main" or attributes.get("role") == "main"
        # Sections that are not direct children of the body belong to the same text, so they share a path.
        is_region = tag in LAYOUT_TAGS and (
            tag != "section" or parent_path.tag == "body"
        )
        name = attributes.get("class") or (
            parent.n_children if is_region and not parent_path.in_article else ""
        )
        weight = (
            1.0
            if is_main or tag in ("body", "html")
            else _element_weight(tag, attributes, parent_path)
        )
        key = (parent_path, tag, name, weight, is_main)
        if key not in self.paths:
            in_main = parent_path.in_main or is_main
            in_article = parent_path.in_article or tag == "article"
            self.paths[key] = TagPath(parent_path, tag, weight, in_main, in_article)
        self.paths[key].n_elements += 1
        return _Element(tag, self.paths[key], is_skipped, is_link)


def name_weight(name: str) -> float:
    """Return the score multiplier for a class name, id or heading, based on its boilerplate keywords."""
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    if words.isdisjoint(BOILERPLATE_WORDS):
        return 1.0
    return (
        BOILERPLATE_HINT_WEIGHT
        if words - BOILERPLATE_WORDS - QUALIFIER_WORDS
        else BOILERPLATE_MARK_WEIGHT
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _element_weight(
    tag: str, attributes: dict[str, str], parent_path: TagPath
) -> float:
    """Return the minimum weight of an element's tag, role, classes and id. An article's header counts as content."""
    in_content = parent_path.in_article or parent_path.in_main
    if tag == "header" and in_content:
        return 1.0
    if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return BOILERPLATE_MARK_WEIGHT
    # Ignore heading ids, which are usually generated from the heading text.
    names = f"{attributes.get('class', '')} {'' if tag in HEADING_TAGS else attributes.get('id', '')}"
    names = _DESCRIPTIVE_NAME.sub(
        "", names.replace("header", "") if in_content else names
    )
    return min(map(name_weight, names.split()), default=1.0)
