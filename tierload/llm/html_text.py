"""Extract the main text of a web page using line-block text density.

1. Strip the markup, producing one line per text block. Layout container boundaries become several
   empty lines, and boilerplate (menus, adverts, forms, comments, etc.) becomes a single one.
2. Compute text density by summing line lengths, excluding link text, over a sliding window.
3. Select the span from the first high-density region to where the density drops to zero after the
   last. If the page marks an article, only high-density regions that overlap it count.
"""

from __future__ import annotations

import html
import itertools
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tierload.llm.pieces import to_list
from tierload.llm.runtime import add_columns

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|without|no)[-_]\S*", re.IGNORECASE)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# HTML tags grouped by their role in page layout.
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header html main menu nav td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol "
    "p pre section summary table tbody tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_NESTING_TAGS = frozenset("a dd dt li option p td th tr".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)

# Words in an element's class, id or role that identify it as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)

# Words that only describe the position or type of boilerplate, e.g. "site-footer", "share-buttons".
LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content form inline "
    "item left links list main page panel post posts reader right section site slot stories top "
    "user wrap wrapper".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def extract_main_text(
    pages: DataFrame,
    *,
    markup: str = "html",
    keep: Sequence[str] | None = None,
    window: int = 3,
    min_density: int = 80,
) -> DataFrame:
    """Add a `text` column with each page's main content, its blocks joined by newlines.

    Character references are decoded, and whitespace within a block is collapsed to one space. A
    region is dense if `window` lines contain at least `min_density` characters; pages that never
    reach this threshold use their peak density instead. Within the selected span, only boilerplate
    is dropped. Null markup and boilerplate-only pages produce an empty string. Malformed markup is
    parsed on a best-effort basis. No shuffle is required.
    """

    def extract_chunk(chunk: pa.Array) -> list:
        return [
            [extract_article_text(page, window, min_density) for page in to_list(chunk)]
        ]

    return add_columns(pages, markup, "text string", extract_chunk, keep)


@dataclass(slots=True, eq=False)
class Element:
    name: str
    parent: Element | None
    furniture: bool = False
    is_link: bool = False
    has_blocks: bool = False
    has_title: bool = False
    has_main: bool = False
    is_article: bool = False
    chars: int = 0
    muted: bool = False
    scope: Element | None = None


class Line(NamedTuple):
    """A weighted text line. `is_marked` is true inside the article, or if the page marks none."""

    text: str = ""
    weight: int = 0
    is_marked: bool = False
    is_heading: bool = False


def extract_article_text(page: str, window: int, min_density: int) -> str:
    lines = strip_markup(page, window, min_density)
    start, end = find_content_span(lines, window, min_density)
    return "\n".join(line.text for line in lines[start:end] if line.weight)


def find_content_span(
    lines: Sequence[Line], window: int, min_density: int
) -> tuple[int, int]:
    """Return the line range covering the dense regions, extended both ways to zero density."""
    cumulative = [0, *itertools.accumulate(line.weight for line in lines)]
    density = [
        cumulative[min(i + window, len(lines))] - cumulative[i]
        for i in range(len(lines))
    ]
    marked_indices = [
        i for i, line in enumerate(lines) if line.is_marked and line.weight
    ]
    if not marked_indices:
        return 0, 0
    threshold = min(min_density, max(density[i] for i in marked_indices))
    dense_indices = [i for i in marked_indices if density[i] >= threshold]
    start, end = dense_indices[0], dense_indices[-1]
    while start and density[start - 1]:
        start -= 1
    while end < len(lines) and density[end]:
        end += 1
    return start, end


def strip_markup(page: str, gap: int, title_weight: int) -> list[Line]:
    """Convert HTML to weighted text lines, inserting `gap` empty lines at layout boundaries.

    No gap is inserted between a heading and plain text that directly follows it. The title of a
    marked article gets a weight of at least `title_weight`, regardless of its length.
    """
    elements, events = _read(page)
    article = _classify_elements(elements)
    lines: list[Line] = []
    parts: list[str] = []
    link_chars = 0
    text_element = None
    pending_gap = False
    for element, text in events:
        if text is not None:
            # Outside a marked article, rely on the drop in density to exclude boilerplate.
            if not element.muted or element.scope is not article:
                parts.append(text)
                link_chars += len(text) if element.is_link else 0
                text_element = element
            elif text.strip() and lines[-1:] != [Line()]:
                lines.append(Line())
            continue
        if content := " ".join("".join(parts).split()):
            line = _build_weighted_line(
                content, link_chars, text_element, article, title_weight
            )
            if pending_gap and lines and not _is_heading_for(lines[-1], line):
                lines += [Line()] * gap
            lines.append(line)
            pending_gap = False
        parts, link_chars = [], 0
        is_layout = (
            element.name in CONTAINER_TAGS and element.has_blocks and not element.muted
        )
        pending_gap |= is_layout or element is article
    return lines


def _is_heading_for(previous: Line, line: Line) -> bool:
    is_body_text = line.weight > 0 and not line.is_heading
    return previous.is_heading and is_body_text and previous.is_marked == line.is_marked


def _build_weighted_line(
    content: str,
    link_chars: int,
    element: Element,
    article: Element | None,
    title_weight: int,
) -> Line:
    in_article = article is not None and element.scope is article
    if not in_article and 2 * link_chars > len(content):
        return Line()
    min_weight = title_weight if in_article and element.name == "h1" else 1
    weight = max(len(content) - link_chars, min_weight)
    return Line(content, weight, element.scope is article, element.name in HEADING_TAGS)


def _read(page: str) -> tuple[list[Element], list[tuple[Element, str | None]]]:
    """Parse HTML into elements and ordered text events, where `None` marks a block boundary."""
    root = current = Element("", None)
    elements = [root]
    events = []
    open_tags = Counter()
    position = 0

    def close_through(name: str) -> Element:
        element = current
        while True:
            open_tags[element.name] -= 1
            if element.name in BLOCK_TAGS:
                events.append((element, None))
            if element.name == name:
                return element.parent
            element = element.parent

    for tag in itertools.chain(MARKUP_PATTERN.finditer(page), [None]):
        if text := page[position : tag.start() if tag else None]:
            text = html.unescape(text)
            events.append((current, text))
            current.chars += 0 if current.is_link else len(text.strip())
        if tag is None:
            break
        position = tag.end()
        if not (name := (tag["name"] or "").lower()):
            continue
        if tag["slash"]:
            if open_tags[name]:
                current = close_through(name)
            elif name in BLOCK_TAGS:
                events.append((root, None))
            continue
        if name in VOID_TAGS:
            if name in BLOCK_TAGS:
                events.append((root, None))
            continue
        if name in BLOCK_TAGS and open_tags["p"]:
            current = close_through("p")
        if name in NON_NESTING_TAGS and current.name == name:
            current = close_through(name)
        is_boilerplate, is_article = _detect_element_role(
            name, tag["attributes"], open_tags["article"] > 0
        )
        if name in BLOCK_TAGS or name == "a" or is_boilerplate:
            if name not in BLOCK_TAGS and tag["attributes"].endswith((" /", '"/')):
                continue
            element = Element(
                name, current, is_boilerplate, current.is_link or name == "a"
            )
            element.is_article = is_article
            if name in BLOCK_TAGS:
                current.has_blocks = True
                events.append((element, None))
            elements.append(current := element)
            open_tags[name] += 1
    events.append((root, None))
    return elements, events


@lru_cache(maxsize=4096)
def _detect_element_role(
    name: str, attributes: str, in_article: bool
) -> tuple[bool, bool]:
    """Return whether an element looks like boilerplate and whether it is marked as the article."""
    values = {
        key.lower(): "".join(value)
        for key, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    if name in ("html", "body"):
        return False, False
    if (
        name == "main"
        or values.get("role") == "main"
        or values.get("itemprop") == "articleBody"
    ):
        return False, True
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    has_boilerplate_label = any(
        _is_boilerplate_label(label, strictly=in_article or key == "id")
        for key in ("class", "role", *["id"] * (name not in HEADING_TAGS))
        for label in LAYOUT_MODIFIER_PATTERN.sub("", values.get(key, "")).split()
    )
    return (
        name in BOILERPLATE_TAGS or is_hidden or has_boilerplate_label,
        name == "article",
    )


def _is_boilerplate_label(label: str, *, strictly: bool) -> bool:
    """Check whether a label contains a boilerplate word.

    With `strictly`, all other words must be layout words, because ids and labels inside an article
    are often derived from its content, such as "related-work".
    """
    words = {word.lower() for word in NAME_PART_PATTERN.findall(label)}
    is_all_layout = words - BOILERPLATE_WORDS <= LAYOUT_WORDS
    return not words.isdisjoint(BOILERPLATE_WORDS) and (is_all_layout or not strictly)


def _classify_elements(elements: list[Element]) -> Element | None:
    """Flag boilerplate elements as `muted` and return the element marked as the article, if any.

    An element that looks like boilerplate is kept if it wraps the article or is the article header
    containing its title.
    """
    page_chars = sum(element.chars for element in elements)
    for element in reversed(elements[1:]):
        element.has_title |= element.name == "h1"
        element.has_main |= element.is_article and element.has_title
        wraps_article = (
            element.has_main or element.has_title and 2 * element.chars > page_chars
        )
        element.furniture &= not wraps_article
        element.parent.has_title |= element.has_title
        element.parent.has_main |= element.has_main
        if not element.furniture:
            element.parent.chars += element.chars
    for element in elements[1:]:
        is_article_header = element.has_title and element.parent.is_article
        element.muted = (
            element.parent.muted or element.furniture and not is_article_header
        )
    candidates = [
        element
        for element in elements
        if element.is_article and element.chars and not element.muted
        if element.has_title or 2 * element.chars >= elements[0].chars
    ]
    article = max(
        candidates, key=lambda el: (el.name == "article", el.chars), default=None
    )
    for element in elements[1:]:
        element.scope = element if element is article else element.parent.scope
    return article
