"""Parse a web page into a flat list of visible text blocks, with features derived from the surrounding markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# Inline elements do not end a block, void elements have no content, and hidden elements never contain body text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture q rb rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Elements whose end tag may be omitted before another element with the same tag.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
_PROSE_TAGS = frozenset("blockquote dd dt figcaption li p pre".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags and class, id or role keywords that indicate boilerplate. A layout element (frame) may also wrap the article;
# an aside never does.
_LAYOUT_TAGS = frozenset("form header".split())
_ASIDE_TAGS = frozenset("aside dialog footer menu nav".split())
_LAYOUT_NAMES = frozenset(
    "banner header masthead menu nav navbar navigation sidebar toolbar topbar widget".split()
)
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement alert breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright dialog disclaimer footer modal newsletter notice pagination popup promo recommended "
    "related replies reply share sharing signup social sponsor sponsored subscribe".split()
)
# Neutral words that may accompany a keyword. A name with any unrecognized word, such as comments-open, is ignored.
_GENERIC_NAMES = frozenset(
    "area article articles bar block body bottom box buttons container content entry form inner item items left links "
    "list main page post posts right section site slot stories text thread top unit wrap wrapper".split()
)
_RECOGNIZED_NAMES = _LAYOUT_NAMES | _ASIDE_NAMES | _GENERIC_NAMES
_ARTICLE_NAME = re.compile(
    r"main|article|story|post|(?:article|entry|main|post|story)[-_]?(?:body|content|text)"
)


class Block(NamedTuple):
    """A visible text block. ``in_wordiest`` is true within the range of sibling blocks with the most non-link words."""

    text: str
    words: int
    link_density: float
    in_article: bool
    in_frame: bool
    in_aside: bool
    is_heading: bool
    is_prose: bool
    in_wordiest: bool = False


class _Context(NamedTuple):
    tag: str = ""
    # `box` is the (tag, element ID) of the innermost block-level element; `parent` is the ID of its block-level parent.
    box: tuple[str, int] = ("", 0)
    parent: int = 0
    unseen: bool = False
    link: bool = False
    article: bool = False
    frame: bool = False
    aside: bool = False
    heading: bool = False
    prose: bool = False


def extract_text_blocks(html: str) -> list[Block]:
    """Return the text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    words_by_parent = Counter()
    for block, parent in zip(parser.blocks, parser.parents):
        words_by_parent[parent] += (
            0 if block.in_aside else block.words * (1 - block.link_density)
        )
    best_parent = max(words_by_parent, key=words_by_parent.get, default=None)
    indices = [i for i, parent in enumerate(parser.parents) if parent == best_parent]
    return [
        block._replace(in_wordiest=indices[0] <= i <= indices[-1])
        for i, block in enumerate(parser.blocks)
    ]


class _BlockParser(HTMLParser):
    """Collect text blocks. Like a browser, close unclosed elements with their parent and ignore unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.parents: list[int] = []
        self._open = [_Context()]
        self._open_tags = Counter()
        self._numbers = count(1)
        self._pieces = []
        self._linked = 0
        self._context = None
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if self._open[-1].box[0] == "p" and self._ends_block(tag):
            self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        if tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "br" or self._ends_block(tag):
            self.end_block()
        if tag not in _VOID_TAGS:
            self._open.append(
                _build_child_context(
                    self._open[-1], tag, dict(attrs), next(self._numbers)
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if self._ends_block(tag):
            self.end_block()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data):
        context = self._open[-1]
        if context.unseen:
            return
        self._pieces.append(data)
        if data.strip():
            self._context, self._after_break = self._context or context, False
            self._linked += len(data.split()) if context.link else 0

    def parse_marked_section(self, i, report=1):
        """Parse ``<![`` as a comment ending at the next ``>``, since HTML has no marked sections."""
        return self.parse_bogus_comment(i, report)

    def end_block(self):
        if context := self._context:
            words = "".join(self._pieces).split()
            flags = (
                context.article,
                context.frame,
                context.aside,
                context.heading,
                context.prose,
            )
            self.blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    min(self._linked / len(words), 1.0),
                    *flags,
                )
            )
            self.parents.append(context.parent)
        self._pieces, self._linked, self._context, self._after_break = (
            [],
            0,
            None,
            False,
        )

    def _ends_block(self, tag: str) -> bool:
        return (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._open[-1].unseen
        )


def _build_child_context(
    parent_ctx: _Context, tag: str, attrs: dict, element_id: int
) -> _Context:
    has_article_name = False
    hints = set()
    is_hidden = False
    if attrs and tag not in ("html", "body"):
        names = (
            " ".join(
                attrs.get(key) or "" for key in ("class", "id", "role", "itemprop")
            )
            .lower()
            .split()
        )
        has_article_name = any(map(_ARTICLE_NAME.fullmatch, names))
        if not (has_article_name or tag in _INLINE_TAGS or tag in _HEADING_TAGS):
            hints = hints.union(
                *filter(
                    _RECOGNIZED_NAMES.issuperset,
                    (re.findall("[a-z]+", name) for name in names),
                )
            )
        is_hidden = (
            "hidden" in attrs
            or "display:none" in (attrs.get("style") or "").replace(" ", "").lower()
        )
    opens_article = tag in ("article", "main") or has_article_name
    return _Context(
        tag,
        box=parent_ctx.box if tag in _INLINE_TAGS else (tag, element_id),
        parent=parent_ctx.parent if tag in _INLINE_TAGS else parent_ctx.box[1],
        unseen=parent_ctx.unseen or is_hidden or tag in _HIDDEN_TAGS,
        link=parent_ctx.link or (tag == "a" and "href" in attrs),
        article=parent_ctx.article or opens_article,
        frame=not opens_article
        and (
            parent_ctx.frame
            or tag in _LAYOUT_TAGS
            or not hints.isdisjoint(_LAYOUT_NAMES)
        ),
        aside=tag != "main"
        and (
            parent_ctx.aside or tag in _ASIDE_TAGS or not hints.isdisjoint(_ASIDE_NAMES)
        ),
        heading=tag in _HEADING_TAGS or (parent_ctx.heading and tag in _INLINE_TAGS),
        prose=tag in _PROSE_TAGS or (parent_ctx.prose and tag in _INLINE_TAGS),
    )
