"""Parse an HTML page into text blocks with features derived from the markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML tags grouped by role.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(["td", "th"], {"td", "th", "tr"})
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords that commonly mark boilerplate in a class, id or ARIA role.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disclaimer footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Classes such as "has-sidebar" or "tag-cookies" describe an element but don't indicate its role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![^\s_-])(?:has|with|without|no|tag|category)[_-]\S*"
)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Unterminated markup matches to the end of the page, which keeps matching linear-time.
_MARKUP = re.compile(
    r"""<(?: !-- .*? (?:-->|\Z)
           | (?P<raw>script|style|textarea|title) (?=[\s/>]) .*? (?:</(?P=raw)[^>]*>?|\Z)
           | (?P<closes>/?) (?P<tag>[a-z][^\s/>]*)
             (?P<attributes>(?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*+) >?
           | [!?/] [^>]* >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# References this long are not valid code points and can exceed Python's int conversion limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{99,};?")


class Block(NamedTuple):
    """The text between two block-level tags, with entities decoded and whitespace collapsed."""

    text: str
    link_density: float
    furniture: int
    """The id of the innermost enclosing boilerplate element (menu, ad, form, etc.); 0 if none."""
    centrality: int
    """2 within an article element, otherwise 1 within the page's main element, otherwise 0."""
    tag: str
    depth: int
    """The nesting depth of the enclosing block-level element, whose name is ``tag``."""
    kinship: int
    """The number of ancestor elements shared with the previous block."""


class _Element(NamedTuple):
    tag: str = ""
    block_tag: str = ""
    block_depth: int = 0
    is_unread: bool = False
    is_link: bool = False
    furniture: int = 0
    centrality: int = 0


def parse_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in document order, tolerating unclosed and unmatched tags."""
    parser, offset = _BlockParser(), 0
    for markup in _MARKUP.finditer(html):
        parser.add_text(html[offset : markup.start()])
        if markup["closes"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
        offset = markup.end()
    parser.add_text(html[offset:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._path, self._open = [_Element()], Counter()
        self._parts: list[str] = []
        self._linked = self._kinship = self._n_elements = 0
        self._after_line_break = False

    def open(self, tag: str, raw_attrs: str) -> None:
        """Handle a start tag. One ``<br>`` becomes a space, and two in a row end the block."""
        while tag in _IMPLICITLY_CLOSED_BY.get(self._path[-1].block_tag, ()):
            self.close(self._path[-1].block_tag)
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_line_break):
            self.end_block()
        if tag == "br":
            self.add_text(" ")
            self._after_line_break = True
        if tag not in _VOID_TAGS and not (tag == "svg" and raw_attrs.endswith("/")):
            attrs = {
                key.lower(): text.strip("\"'")
                for key, text in _ATTRIBUTE.findall(raw_attrs)
            }
            self._n_elements += 1
            self._path.append(
                _make_child_element(
                    self._path[-1], self._n_elements, len(self._path), tag, attrs
                )
            )
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, and its unclosed descendants."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_count = self._open[tag] - 1
        while self._open[tag] > target_count >= 0:
            if self._path[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._open[self._path.pop().tag] -= 1
        self._kinship = min(self._kinship, len(self._path))

    def add_text(self, raw_text: str) -> None:
        """Decode and buffer the text between two tags, unless its element is skipped."""
        if raw_text and not self._path[-1].is_unread:
            text = unescape(
                _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            )
            self._parts.append(text)
            self._linked += len(" ".join(text.split())) if self._path[-1].is_link else 0
            self._after_line_break &= text.isspace()

    def end_block(self) -> None:
        """Flush the buffered text into a new block, unless it is blank."""
        if text := " ".join("".join(self._parts).split()):
            element = self._path[-1]
            link_density = self._linked / len(text)
            features = (
                element.centrality,
                element.block_tag,
                element.block_depth,
                self._kinship,
            )
            self.blocks.append(Block(text, link_density, element.furniture, *features))
            self._kinship = len(self._path)
        self._parts, self._linked = [], 0


def _make_child_element(
    parent: _Element, element_id: int, depth: int, tag: str, attrs: dict[str, str]
) -> _Element:
    role = attrs.get("role")
    is_article = "article" in (tag, role) or attrs.get("itemprop") == "articleBody"
    centrality = 2 if is_article else int("main" in (tag, role))
    markers = {tag} & _BOILERPLATE_TAGS
    if attrs and tag not in ("html", "body", "main"):
        labels = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        words = map(str.lower, _NAME.findall(_DESCRIPTIVE_CLASS.sub("", labels)))
        markers |= _BOILERPLATE_NAMES.intersection(words)
    if parent.centrality == 2:
        # A header inside an article contains the headline, so it is not boilerplate.
        markers.discard("header")
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
    is_block = tag in _BLOCK_TAGS
    boilerplate_id = element_id if markers and is_block else parent.furniture
    return _Element(
        tag,
        tag if is_block else parent.block_tag,
        depth if is_block else parent.block_depth,
        parent.is_unread
        or tag in _SKIPPED_TAGS
        or bool(is_hidden or (markers and not is_block)),
        parent.is_link or (tag == "a" and "href" in attrs),
        0 if centrality == 1 else boilerplate_id,
        max(parent.centrality, centrality),
    )
