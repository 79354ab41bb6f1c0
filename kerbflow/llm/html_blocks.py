"""Parse an HTML page into blocks of visible text, each linked to its node in the element tree.

Malformed markup is handled as in browsers: unclosed elements end with their parent, and unmatched
end tags are ignored. Tags are tokenized with a single regex because the standard library parser
fails on some declarations and takes quadratic time on unterminated tags.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML void elements, elements that are never rendered as text, and inline elements.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)

_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, roles and class or id tokens that identify boilerplate sections of a page.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_NAMES = set(
    """alert alertdialog aside banner complementary consent contentinfo copyright dialog disclaimer
    discussion disqus foot gdpr header login masthead modal navbar navigation notice pager
    pagination popup recommended related replies reply respond responses search share sharing side
    signup social subscribe toolbar topbar widget""".split()
)
# Tokens that also appear in compound names such as "adslot", "commentlist" and "submenu".
_ADVERT_NAME_PATTERN = re.compile(
    r"ads?(?:box|bygoogle|slot|unit)?|advert.*|sponsor.*|promo(?:box)?"
)
_COMPOUND_BOILERPLATE_PATTERN = re.compile(
    r"(?:breadcrumb|comment(?!ary)|cookie|footer|menu|newsletter|sidebar).*"
    r"|.*(?:comments?|footer|menu|nav|sidebar)"
)
_CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<slash>/?) (?P<tag>[A-Za-z][^\s/>]*+) (?P<rest>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+) >?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
# Raw text elements: everything up to the matching end tag is text rather than markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Decimal character references with too many digits for a code point or for Python's int().
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S*|\S*[-_](?:open|closed|enabled|free)(?!\S))"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``number`` is its index in document order, with the root at 0."""

    tag: str
    parent: "Element | None"
    number: int
    is_aside: bool = False
    is_landmark: bool = False
    is_named_content: bool = False
    has_button: bool = False
    # Tokens of a section's id, set only if nothing else marks the section as boilerplate.
    id_words: tuple[str, ...] = ()


@dataclass(slots=True)
class Block:
    """Text between two block-level tags. ``link_share`` is the fraction of it inside links."""

    text: str
    link_share: float
    element: Element
    has_breaks: bool

    @property
    def heading_level(self) -> int:
        """The heading level from 1 to 6, or 0 if the block is not a heading."""
        return _HEADING_LEVELS.get(self.element.tag, 0)

    @property
    def ends_sentence(self) -> bool:
        """Whether the text ends with terminal punctuation or a closing quotation mark."""
        return self.text[-1] in '.!?…。"”'

    @property
    def container(self) -> Element:
        """The element containing this paragraph and its siblings.

        For ``<br>``-separated text in a div, section or td, this is the block's own element.
        """
        is_own_container = self.has_breaks and self.element.tag in (
            "div",
            "section",
            "td",
        )
        return self.element if is_own_container else self.element.parent or self.element


def parse_page_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Parse a page into its text blocks and elements, both in document order."""
    builder = _PageBuilder()
    position = 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["slash"]:
            builder.end_tag(tag)
        elif tag and not (tag in _IGNORED_TAGS and markup["rest"].endswith("/")):
            builder.start_tag(tag, _parse_attributes(markup["rest"]))
            if tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    builder.add_text(html[position:])
    builder.end_block()
    return builder.blocks, builder.elements


@dataclass(slots=True)
class _OpenTag:
    """An entry on the stack of open tags, with the state that applies to the text inside it."""

    tag: str
    element: Element
    is_unseen: bool = False
    is_link: bool = False
    in_article: bool = False


class _PageBuilder:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("", None, 0)]
        self._open = [_OpenTag("", self.elements[0])]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._has_breaks = False

    def start_tag(self, tag: str, attrs: dict[str, str]) -> None:
        is_block_level = tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS
        if tag in _VOID_TAGS:
            if tag == "hr":
                self.end_block()
            elif tag == "br":
                self.add_text(" ")
                self._has_breaks = True
            return
        if is_block_level and not self._open[-1].is_unseen:
            self.end_block()
            while (
                current_tag := self._open[-1].element.tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end_tag(current_tag)

        parent = self._open[-1]
        parent.element.has_button |= tag == "button"
        open_tag = _OpenTag(
            tag, parent.element, parent.is_unseen, parent.is_link, parent.in_article
        )
        open_tag.is_unseen |= tag in _IGNORED_TAGS or _is_hidden(attrs)
        open_tag.is_unseen |= tag in _INLINE_TAGS and _is_advert(attrs.get("class", ""))
        open_tag.is_link |= tag == "a" and "href" in attrs
        if is_block_level and not open_tag.is_unseen:
            open_tag.element = self._element(tag, attrs, parent)
            open_tag.in_article |= (
                open_tag.element.is_landmark or open_tag.element.is_named_content
            )
        self._open.append(open_tag)
        self._open_counts[tag] += 1

    def end_tag(self, tag: str) -> None:
        if not self._open_counts[tag]:
            return
        while True:
            if self._open[-1].element is not self._open[-2].element:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].is_unseen:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
            self._pieces.append(text)
            self._link_chars += len(text.strip()) * self._open[-1].is_link

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_density = min(1.0, self._link_chars / len(text))
            block = Block(text, link_density, self._open[-1].element, self._has_breaks)
            self.blocks.append(block)
            # An id like "binary-search" that matches its heading is an anchor, not boilerplate.
            section = block.element.parent
            if block.heading_level and len(section.id_words) > 1:
                section.is_aside &= section.id_words != _words(text)
        self._pieces, self._link_chars, self._has_breaks = [], 0, False

    def _element(self, tag: str, attrs: dict[str, str], parent: _OpenTag) -> Element:
        id_words, class_words = _tokenize_element_names(tag, attrs)
        names = {*id_words, *class_words}
        boilerplate_markers = set(filter(_is_boilerplate_name, names)) | (
            {tag} & _BOILERPLATE_TAGS
        )
        is_named_content = bool(names & _CONTENT_NAMES)
        if parent.in_article or names & (_CONTENT_NAMES - {"main"}):
            # An article's header contains its headline, so it is not boilerplate.
            boilerplate_markers.discard("header")
        is_landmark = tag in ("article", "main") or attrs.get("role") == "main"
        is_landmark |= attrs.get("itemprop") == "articleBody"
        index = len(self.elements)
        element = Element(
            tag,
            parent.element,
            index,
            bool(boilerplate_markers),
            is_landmark,
            is_named_content,
        )
        if (
            tag == "section"
            and parent.in_article
            and boilerplate_markers.isdisjoint(class_words)
        ):
            element.id_words = id_words
        self.elements.append(element)
        return element


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(
        "style" in attrs and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
    )


def _tokenize_element_names(
    tag: str, attrs: dict[str, str]
) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Return an element's id tokens and its combined class and role tokens.

    Modifier classes are skipped, since "has-sidebar" does not identify a sidebar. Heading ids are
    skipped because they are derived from the heading text.
    """
    if not attrs or tag in ("html", "body"):
        return (), ()
    classes = _MODIFIER_CLASS_PATTERN.sub(
        "", f"{attrs.get('class', '')} {attrs.get('role', '')}"
    )
    return _words("" if tag in _HEADING_LEVELS else attrs.get("id", "")), _words(
        classes
    )


def _words(text: str) -> tuple[str, ...]:
    return tuple(map(str.lower, _NAME_WORD_PATTERN.findall(text)))


def _is_advert(classes: str) -> bool:
    return any(
        map(
            _ADVERT_NAME_PATTERN.fullmatch,
            _words(_MODIFIER_CLASS_PATTERN.sub("", classes)),
        )
    )


def _is_boilerplate_name(word: str) -> bool:
    is_compound = _ADVERT_NAME_PATTERN.fullmatch(
        word
    ) or _COMPOUND_BOILERPLATE_PATTERN.fullmatch(word)
    return word in _BOILERPLATE_NAMES or bool(is_compound)
