"""Parse an HTML page into text blocks, each with the normalized DOM path of its enclosing elements.

A path segment is a tag plus its first class, or else its id, with every number replaced by 0: ``div.post-0``. A
container with neither is identified by its position among such siblings, so pages built from the same template share
their paths. Elements explicitly marked as boilerplate produce no blocks. Forms and elements whose class or id indicates
boilerplate are *suspected* boilerplate: they produce no blocks either, unless they turn out to wrap the page's article.
A partial name match, like ``related-work``, drops nothing. No block is ever dropped for its length or link count.
"""

import dataclasses
import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash

# Elements whose content is not markup and is never shown as text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that hold one block of text, and elements that group blocks.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "p pre figcaption caption summary address dt".split()
)
_GROUPING_TAGS = frozenset(
    "blockquote dd details dl figure hgroup hr li ol table tbody tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset("article center div main section td".split())
# Tags, ARIA roles and words in class names that mark boilerplate.
_BOILERPLATE_BLOCK_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS | frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    header masthead menu nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sidebar social sponsor sponsored subscribe toolbar topbar""".split()
)
# Boilerplate with these names contains the site title, unless it is inside an article.
_HEADER_WORDS = frozenset("banner header masthead topbar".split())
# Words that describe position or presentation. They are ignored when matching a name against the boilerplate words.
_LAYOUT_WORDS = frozenset(
    """area bar block bottom box btn button buttons column container form global icon icons inline inner item items
    layout left link links list main mobile module outer page panel posts primary reader right secondary section signup
    site slot stories sticky thread tools top unit user widget wrap wrapper""".split()
)
# Anchor text that indicates site navigation rather than links to sources.
_NAVIGATION_WORDS = frozenset(
    "back first home index last newer next older page prev previous to top up".split()
)
# Classes on table parts and code describe their content, so they are not boilerplate signals.
_CONTENT_TAGS = frozenset("caption code pre tbody tfoot th thead tr".split())
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dd"},
    "dd": {"dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS | _GROUPING_TAGS | _CONTAINER_TAGS | _BOILERPLATE_BLOCK_TAGS
)

_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)|({_RAW_TEXT_TAGS})(?=[\s>]).*?(?:</\1\s*>|\Z)|[!?][^>]*+>?"""
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_CHAR_REFERENCE = re.compile("&#([0-9]{8,})")


@dataclasses.dataclass(slots=True)
class Element:
    """An HTML element with its DOM path hash and text statistics.

    ``is_furniture`` marks boilerplate. ``is_certain`` is also set unless the boilerplate is only suspected, in which
    case its text length is counted in ``withheld``. ``suspect_at`` is the source offset of a suspected element's start
    tag. ``is_doubtful`` means that the class or id of the element or an ancestor contains a boilerplate word.
    """

    tag: str
    path: int
    parent: "Element | None"
    is_furniture: bool
    first_block: int
    is_certain: bool = False
    suspect_at: int | None = None
    withheld: int = 0
    stop_block: int = 0
    characters: int = 0
    is_doubtful: bool = False
    only_navigates: bool = True
    score: float = 0.0
    has_title: bool = False
    nameless_children: int = 0


class Page(NamedTuple):
    """A parsed page: blocks in document order, non-empty containers (innermost first) and paths of empty containers.

    ``titles`` holds the indices of ``h1`` blocks, and ``links`` the indices of link-only blocks.
    """

    blocks: list[str]
    containers: list[Element]
    empty_paths: set[int]
    titles: list[int]
    links: set[int]

    def lead_of(self, container: Element) -> list[str]:
        """Return the title and lead text, if any, that precede a generic container with no title of its own."""
        ancestor = container
        while (
            ancestor.parent
            and ancestor.first_block == container.first_block
            and ancestor.tag not in ("article", "main")
        ):
            ancestor = ancestor.parent
        title_idx = max(
            (
                i
                for i in self.titles
                if ancestor.first_block <= i < container.stop_block
            ),
            default=None,
        )
        if title_idx is None:
            return []
        return [
            self.blocks[i]
            for i in range(title_idx, container.first_block)
            if i == title_idx or i not in self.links
        ]


def _unescape(text: str) -> str:
    """Decode character references, including those that exceed Python's integer conversion limit.

    Long references are truncated to eight significant digits, which is already outside the Unicode range.
    """
    return html.unescape(
        _LONG_CHAR_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


class _TagInfo(NamedTuple):
    step: str
    is_certain: bool = False
    is_suspect: bool = False
    is_doubtful: bool = False


def _classify_tag(
    tag: str, raw_attributes: str, in_article: bool, in_code: bool
) -> _TagInfo:
    """Derive a start tag's path segment and boilerplate flags from its attributes."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    names = f"{attributes.get('class', '')} {attributes.get('id', '') if tag not in _PARAGRAPH_TAGS else ''}".split()
    all_matches, strong_matches = set(), set()
    for name in () if in_code or tag in _CONTENT_TAGS else names:
        words = (
            set(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", name))) - _LAYOUT_WORDS
        )
        if in_article or tag in _HEADING_TAGS:
            words.discard("header")
        all_matches |= words & _BOILERPLATE_WORDS
        strong_matches |= words if words <= _BOILERPLATE_WORDS else set()
    is_certain = (
        not strong_matches.isdisjoint(_HEADER_WORDS)
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
    )
    segment = f"{tag}.{re.sub('[0-9]+', '0', names[0].lower())}" if names else tag
    return _TagInfo(segment, is_certain, bool(strong_matches), bool(all_matches))


class _PageParser:
    """Tracks the open elements of one page, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self, decay: float, wrapper_offsets: frozenset[int] = frozenset()):
        self.page = Page([], [], set(), [], set())
        self._decay = decay
        self._wrappers = wrapper_offsets
        self._title, self._title_in_article = None, False
        self._top = Element("body", 0, None, False, 0)
        self._open = Counter()
        self._pieces = []
        self._linked = 0
        self._has_plain_words = False
        self._has_certain_text = False

    def read(self, source: str) -> Page:
        offset = 0
        for markup in _MARKUP.finditer(source):
            if markup.start() > offset:
                self._text(source[offset : markup.start()])
            offset = markup.end()
            _, is_end, tag, raw_attributes = markup.groups()
            if tag and is_end:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attributes, markup.start())
        self._text(source[offset:])
        while self._top:
            self._pop()
        return self.page

    def wrappers(self) -> frozenset[int]:
        """Return the source offsets of suspected boilerplate elements that actually wrap the article.

        These are ancestors of the title with more text than was extracted, on a page with no article outside them.
        A title whose direct parent is suspected is treated as a form or notice heading, unless the page has nothing
        else.
        """
        if not self._title or any(
            container.has_title or container.tag in ("article", "main")
            for container in self.page.containers
        ):
            return frozenset()
        has_other_text = self.page.blocks or self._has_certain_text
        if (
            self._title.parent.suspect_at is not None
            and has_other_text
            and not self._title_in_article
        ):
            return frozenset()
        candidates, element = [], self._title
        while element:
            if element.suspect_at is not None:
                candidates.append(element)
            element = element.parent
        extracted_chars = sum(map(len, self.page.blocks))
        return frozenset(
            candidate.suspect_at
            for candidate in candidates
            if candidate.withheld > extracted_chars
        )

    def _text(self, fragment: str) -> None:
        if not self._top.is_furniture:
            self._pieces.append(text := _unescape(fragment))
            if self._open["a"]:
                self._linked += len(text.strip())
            else:
                self._has_plain_words = self._has_plain_words or any(
                    map(str.isalnum, text)
                )
        elif self._top.is_certain:
            self._has_certain_text |= not (self._open["form"] or fragment.isspace())
        elif not self._open["a"]:
            self._top.withheld += len(fragment.strip())

    def _start(self, tag: str, raw_attributes: str, offset: int) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._end_implied(tag)
        if tag == "br":
            self._text(" ")
        is_self_closing = tag not in _BLOCK_TAGS and raw_attributes[-2:] in (
            "/",
            '"/',
            " /",
        )
        if is_self_closing or tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        in_article = self._open["article"] or self._open["main"]
        in_code = self._open["pre"] or self._open["code"]
        tag_info = (
            _classify_tag(tag, raw_attributes, in_article, in_code)
            if raw_attributes
            else _TagInfo(tag)
        )
        segment, is_certain, is_suspect, has_boilerplate_hint = tag_info
        is_article_header = tag == "header" and in_article
        is_certain |= (
            tag in _BOILERPLATE_TAGS and tag != "form" and not is_article_header
        )
        is_suspect = (is_suspect or tag == "form") and offset not in self._wrappers
        parent = self._top
        if segment in _CONTAINER_TAGS:
            parent.nameless_children += 1
            segment = f"{tag}[{parent.nameless_children}]"
        path_hash = (
            xxhash.xxh3_64_intdigest(segment.encode(), parent.path) >> 1
            if tag in _BLOCK_TAGS
            else parent.path
        )
        # The main element is always content, even if it is wrapped in a form or an element with a boilerplate class.
        is_certain = tag != "main" and (is_certain or parent.is_certain)
        is_boilerplate = tag != "main" and (
            is_certain or is_suspect or parent.is_furniture
        )
        self._top = element = Element(
            tag, path_hash, parent, is_boilerplate, len(self.page.blocks), is_certain
        )
        element.suspect_at = offset if is_suspect else None
        element.is_doubtful = tag != "main" and (
            has_boilerplate_hint or parent.is_doubtful
        )
        self._open[tag] += 1
        if (
            tag == "h1"
            and not (is_certain or self._title_in_article)
            and (self._open["article"] or not self._title)
        ):
            self._title, self._title_in_article = element, self._open["article"] > 0

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open[tag]:
            while self._pop().tag != tag:
                pass

    def _end_implied(self, tag: str) -> None:
        if self._open["p"]:
            self._end("p")
        while (
            self._top.tag in _IMPLIED_END_TAGS.get(tag, ())
            or self._top.tag in _PARAGRAPH_TAGS
        ):
            self._pop()

    def _end_block(self) -> None:
        if self._pieces:
            if block := " ".join("".join(self._pieces).split()):
                is_link_only = self._linked > 0 and not self._has_plain_words
                if is_link_only:
                    self.page.links.add(len(self.page.blocks))
                if self._open["h1"]:
                    self.page.titles.append(len(self.page.blocks))
                self.page.blocks.append(block)
                self._top.characters += len(block)
                self._top.only_navigates &= (
                    is_link_only
                    and _NAVIGATION_WORDS.issuperset(re.findall(r"\w+", block.lower()))
                )
                self._top.score += len(block) - self._linked
            self._pieces, self._linked, self._has_plain_words = [], 0, False

    def _discard(self, menu: Element) -> None:
        page = self.page
        page.links.difference_update(range(menu.first_block, len(page.blocks)))
        del page.blocks[menu.first_block :]
        while page.titles and page.titles[-1] >= menu.first_block:
            page.titles.pop()
        while page.containers and page.containers[-1].first_block >= menu.first_block:
            page.containers.pop()

    def _pop(self) -> Element:
        element = self._top
        is_container = element.tag in _CONTAINER_TAGS or not element.parent
        if is_container or element.tag in _BLOCK_TAGS:
            self._end_block()
        self._top = parent = element.parent
        self._open[element.tag] -= 1
        if (
            element.characters
            and element.only_navigates
            and element.tag in ("ul", "ol", "div")
        ):
            self._discard(element)
            return element
        element.stop_block = len(self.page.blocks)
        if is_container and element.characters:
            self.page.containers.append(element)
        elif is_container and not element.is_furniture:
            self.page.empty_paths.add(element.path)
        if parent:
            parent.withheld += element.withheld
            parent.characters += element.characters
            parent.only_navigates &= element.only_navigates
            is_title = element.tag == "h1" and element.characters > 0
            parent.has_title |= is_title or (element.has_title and not is_container)
            should_decay = is_container and (
                element.tag == "article" or not self._open["article"]
            )
            parent.score += element.score * (self._decay if should_decay else 1)
        return element


def parse_page(source: str, decay: float) -> Page:
    """Split a page into blocks and score its containers.

    A container's score is its non-link character count, weighted by ``decay`` for each level of container nesting. No
    decay applies within an ``article``. A page whose article is inside suspected boilerplate is parsed a second time.
    """
    parser = _PageParser(decay)
    page = parser.read(source)
    wrapper_offsets = parser.wrappers()
    return _PageParser(decay, wrapper_offsets).read(source) if wrapper_offsets else page
