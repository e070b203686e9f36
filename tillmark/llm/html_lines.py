"""Extract one text line per HTML block and classify each line from its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
        | [!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none")
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")

# HTML tags grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote dd dl dt li ol p pre table tbody td th thead tr ul".split()
)
_BOILERPLATE_TAGS = set("aside button dialog footer header menu nav select svg".split())
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address article aside body br caption center details dialog div fieldset figcaption figure "
    "footer form header hr html main menu nav section summary".split()
)
_CLOSED_BY_SIBLING = {"dd", "dt", "li", "td", "th", "tr"}

# Vocabularies for class, id and role values: words that indicate boilerplate, neutral words that
# only describe position or container type, and full names that identify the main content.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
_LAYOUT_WORDS = set(
    "area article articles author bar block body bottom box button buttons column container "
    "content form gdpr global icons inline inner item items js leaderboard left legal link links "
    "list main media mobile outer overlay page panel post posts primary privacy reader right "
    "secondary section side signup site slot sticky stories text thread title top unit user wrap "
    "wrapper".split()
)
_CONTENT_NAMES = set(
    "article article-body article-content articlebody content entry entry-content main "
    "main-content post post-body post-content story".split()
)
_MAX_LINK_DENSITY = 0.8

# Content bit flags: the element is inside ``main``, ``article`` or a container with a content name.
_MAIN, _ARTICLE, _NAMED = 1, 2, 4
_CONTENT_FLAGS = {"main": _MAIN, "article": _ARTICLE}


@dataclass(slots=True)
class Line:
    """The text of one block, and whether its markup identifies it as boilerplate or prose."""

    text: str
    is_furniture: bool = True
    is_prose: bool = False
    block: str = ""
    marks: int = 0


@dataclass(slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: str = ""
    in_link: bool = False
    is_prose: bool = False
    marks: int = 0
    is_furniture: bool = False
    seems_furniture: bool = False
    holds_content: bool = False


def extract_page_lines(html: str) -> list[Line]:
    """Return the page's non-empty blocks in order, with entities decoded and whitespace collapsed.

    Scripts, styles, comments and the title are skipped, and ``<br>`` ends a line. Unclosed and
    unmatched tags are tolerated. A line is boilerplate (``is_furniture``) if it is inside a menu,
    form or similar element, inside a container with a boilerplate name, outside the detected main
    content, or almost entirely link text and not prose. The whole name must indicate boilerplate:
    a partial match such as ``related-work`` does not count.
    """
    parser, pos = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > pos:
            parser.add_text(html[pos : match.start()])
        pos = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes.lower())
    parser.add_text(html[pos:])
    return parser.finish()


class _PageParser:
    """Track open elements and collect text blocks while parsing a page."""

    def __init__(self):
        self._current = _Element("")
        self._elements: list[_Element] = []
        self._open_tags: Counter[str] = Counter()
        self._blocks: list[list[tuple[str, _Element]]] = [[]]

    def add_text(self, text: str) -> None:
        self._blocks[-1].append(
            (_decode_entities(text) if "&" in text else text, self._current)
        )

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            block = self._current.block
            if (
                block == "p"
                and tag != "br"
                or block == tag
                and tag in _CLOSED_BY_SIBLING
            ):
                self.close(block)
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        values = {
            name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)
        }
        self._current = _build_element(tag, values, self._current)
        self._elements.append(self._current)
        self._open_tags[tag] += 1
        if tag == "main" or tag == "h1" and self._current.marks:
            _unflag_content_wrappers(self._current)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open_tags[closed_tag] -= 1

    def finish(self) -> list[Line]:
        for element in self._elements:
            is_boilerplate_container = (
                element.seems_furniture and not element.holds_content
            )
            element.is_furniture |= (
                is_boilerplate_container or element.parent.is_furniture
            )
        lines = [line for line in map(_build_line, self._blocks) if line]
        content_flags = _detect_content_flags(
            [line for line in lines if not line.is_furniture]
        )
        for line in lines:
            line.is_furniture |= line.marks & content_flags != content_flags
        return lines

    def _end_block(self) -> None:
        if self._blocks[-1]:
            self._blocks.append([])


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight significant digits.

    Eight digits already exceed the Unicode range, and Python refuses to parse integers with
    thousands of digits.
    """
    return unescape(
        _LONG_REFERENCE.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )


def _build_element(tag: str, attributes: dict[str, str], parent: _Element) -> _Element:
    names = _get_element_names(tag, attributes) if attributes else []
    flag = _CONTENT_FLAGS.get(tag) or (
        0 if _CONTENT_NAMES.isdisjoint(names) else _NAMED
    )
    # A content element's other names describe its topic, so they are ignored. Comment names are
    # still checked because user comments often use the same markup as the content.
    names_to_check = (
        [name for name in names if name.startswith("comment")] if flag else names
    )
    is_content_header = tag == "header" and parent.marks & (_MAIN | _ARTICLE)
    inherits_prose = tag not in _BLOCK_TAGS or tag in _PROSE_TAGS or tag == "section"
    return _Element(
        tag,
        parent,
        block=tag if tag in _BLOCK_TAGS else parent.block,
        in_link=parent.in_link or tag == "a" and "href" in attributes,
        is_prose=tag in _CONTENT_FLAGS
        or parent.is_prose
        and (inherits_prose or bool(flag or is_content_header)),
        marks=flag | parent.marks,
        is_furniture=tag in _BOILERPLATE_TAGS
        and not is_content_header
        or _is_hidden(attributes),
        seems_furniture=tag == "form" or any(map(_is_boilerplate_name, names_to_check)),
    )


def _get_element_names(tag: str, attributes: dict[str, str]) -> list[str]:
    """Return the element's class, role, itemprop and id tokens.

    Heading ids are skipped because they only repeat the heading text. ``html`` and ``body`` are
    skipped because their names describe parts of the page rather than the element itself.
    """
    if tag in ("html", "body"):
        return []
    name_attrs = ["class", "role", "itemprop"] + (
        [] if tag in _HEADING_TAGS else ["id"]
    )
    return [
        name
        for attribute in name_attrs
        for name in attributes.get(attribute, "").split()
    ]


def _is_boilerplate_name(name: str) -> bool:
    words = set(re.findall(r"[^-_0-9]+", name)) - _LAYOUT_WORDS
    return bool(words) and words <= _BOILERPLATE_WORDS


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "style" in attributes and _NOT_DISPLAYED.search(attributes["style"]):
        return True
    return "hidden" in attributes or attributes.get("aria-hidden") == "true"


def _unflag_content_wrappers(element: _Element | None) -> None:
    """Mark an element and its ancestors as containing the main content.

    A form or a container named like ``left-sidebar`` is not boilerplate if it wraps the content.
    """
    while element is not None and not element.holds_content:
        element.holds_content = True
        element = element.parent


def _detect_content_flags(lines: list[Line]) -> int:
    """Return the flags that identify the main content, or 0 if the markup does not locate it.

    An article or named container counts only if it contains the headline and enough of the text,
    so that a teaser is not mistaken for the main content.
    """
    main_flag = _MAIN if any(line.marks & _MAIN for line in lines) else 0
    lines = [line for line in lines if line.marks & main_flag == main_flag]
    headings = (line for line in lines if line.block in _HEADING_TAGS)
    headline = min(headings, key=lambda line: line.block != "h1", default=None)
    min_fraction = 0.25 if headline and headline.block == "h1" else 0.5
    min_chars = min_fraction * sum(len(line.text) for line in lines)
    for flag in (_ARTICLE, _NAMED):
        headline_ok = headline.marks & flag if headline else not main_flag
        if (
            headline_ok
            and sum(len(line.text) for line in lines if line.marks & flag) >= min_chars
        ):
            return main_flag | flag
    return main_flag


def _build_line(parts: list[tuple[str, _Element]]) -> Line | None:
    """Build the line for a block, dropping inline boilerplate such as buttons."""
    non_blank = [
        (text, element) for text, element in parts if text and not text.isspace()
    ]
    if not non_blank:
        return None
    content = [
        (text, element) for text, element in non_blank if not element.is_furniture
    ]
    raw_text = "".join(
        text for text, element in parts if not (content and element.is_furniture)
    )
    text = " ".join(raw_text.split())
    if not content:
        return Line(text)
    first = content[0][1]
    link_chars = sum(len(part) for part, element in content if element.in_link)
    is_menu = not first.is_prose and link_chars > _MAX_LINK_DENSITY * sum(
        len(part) for part, _ in content
    )
    return Line(text, is_menu, first.is_prose, first.block, first.marks)
