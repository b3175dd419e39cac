"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: content extraction via tag ratios" (2010). Parser events
split a page into lines, one per block, so minified pages are handled too. A text-to-tag ratio is
computed for each line, the ratios are smoothed with a Gaussian kernel, and two-means clustering
finds the threshold above which a line is dense. The dense lines locate the article, and that range
is then expanded to include short paragraphs and headings in the same element.

Link text and text marked up as boilerplate (menus, adverts, etc.) are excluded from the ratio.
Pages are processed independently, so no shuffle is required.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewtide.llm.words import map_texts

SIGMA = 1.0

# HTML tags grouped by their role in a page.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
ARTICLE_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BLOCK_TAGS = (PROSE_TAGS | ARTICLE_TAGS | BOILERPLATE_TAGS) | frozenset(
    "address body br center details div fieldset form hr html section table td th tr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps each start tag to the optional end tags it implies.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply respond search share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_LINK_LIST_SHARE = 0.7
# Minimum fraction of dense text for a container to be the content root, without and with a title.
_ROOT_SHARE = 0.6
_TITLED_SHARE = 0.15
# Modifier classes such as "has-sidebar" describe an element's contents rather than its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(has|with|no)[-_]\S+")
_SITE_HEADER = re.compile(
    r"(?<!\S)((site|page|top)[-_]?)?head(er)?(?!\S)", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_main_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Add a ``text`` column with the main content extracted from each page's ``html``.

    Blocks are joined by single spaces, character references are decoded and whitespace is
    collapsed. Null, empty and boilerplate-only pages yield an empty string. Malformed markup is
    parsed as far as possible, and plain text is treated as the main content. All rows are
    returned, including duplicates. ``sigma`` is the Gaussian kernel's standard deviation in lines.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, sigma) for html in batch.to_pylist()], pa.string()
        )

    return pages.withColumn("text", map_texts("html", extract_batch, "string"))


def extract_page_text(html: str, sigma: float = SIGMA) -> str:
    """Extract the main text from a single HTML page."""
    page = _Page(html)
    is_candidate = ~page.furniture()
    chars = np.array([line.plain_chars for line in page.lines]) * is_candidate
    if not chars.any():
        return ""
    ratios = chars / np.array([max(1, line.tags) for line in page.lines])
    scores = np.log1p(gaussian_smooth(ratios, sigma))
    is_dense = (
        scores >= min(two_means_threshold(scores), scores[chars > 0].max())
    ) & is_candidate
    return " ".join(
        page.lines[idx].text
        for idx in _find_content_range(page, chars * is_dense, is_candidate)
        if is_candidate[idx] and page.lines[idx].reads_as_text(is_dense[idx])
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the values with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / (sigma or 1)) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the split that minimizes within-cluster variance."""
    ordered = np.sort(values)
    if ordered[0] == ordered[-1]:
        return ordered[0]
    splits = np.arange(1, len(ordered))
    between_var = np.cumsum(ordered - ordered.mean())[:-1] ** 2 / (
        splits * (len(ordered) - splits)
    )
    return ordered[between_var.argmax() + 1]


@dataclass(eq=False)
class _Element:
    """An HTML element and its line range.

    ``block`` is the element itself if it is block-level, otherwise its nearest block ancestor.
    """

    tag: str
    names: str = ""
    parent: "_Element | None" = None
    block: "_Element | None" = None
    article: "_Element | None" = None
    is_unseen: bool = False
    is_link: bool = False
    first: int = 0
    end: int = 0

    @property
    def kind(self) -> tuple:
        """Grouping key for siblings with the same tag and class, id and role values."""
        return self.parent, self.tag, self.names


@dataclass
class _Line:
    text: str
    plain_chars: int
    link_chars: int
    tags: int
    block: _Element

    def reads_as_text(self, is_dense: bool) -> bool:
        """Return whether the line is content rather than navigation.

        A link-heavy line counts as navigation unless it is a paragraph or heading in dense text.
        """
        is_link_heavy = self.link_chars > _LINK_LIST_SHARE * (
            self.link_chars + self.plain_chars
        )
        return not is_link_heavy or is_dense and self.block.tag in {"p", *HEADING_TAGS}


class _Page(HTMLParser):
    """HTML parser that collects a page's lines and block elements."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.blocks = [root := _Element("")]
        root.block = root
        self._open, self._open_tags = [root], Counter()
        self._begin_line()
        # Append a tag to flush trailing text. Closing the parser would instead emit incomplete
        # markup as text, which takes quadratic time in the length of that markup.
        self.feed(f"{html}<br>")
        self._end_line()
        for element in self._open:
            element.end = len(self.lines)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if is_block := tag in BLOCK_TAGS:
            self._end_line()
        self._tags += 1
        if tag in VOID_TAGS:
            return
        while is_block and self._open[-1].block.tag in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._leave(self._open[-1].block.tag)
        parent, attributes = self._open[-1], dict(attrs)
        names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
        element = _Element(tag, names, parent.block, parent.block, parent.article)
        element.first = len(self.lines)
        element.is_link = parent.is_link or tag == "a" and "href" in attributes
        element.is_unseen = (
            parent.is_unseen or tag in NON_CONTENT_TAGS or _is_hidden(attributes)
        )
        if is_block:
            element.block = element
            self.blocks.append(element)
            if tag in ARTICLE_TAGS or attributes.get("role") in ARTICLE_TAGS:
                element.article = element
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        if not (element := self._open[-1]).is_unseen:
            self._parts.append(data)
            self._chars[element.is_link] += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Treat "<![...>" as a comment, as browsers do. The base parser fails on unknown keywords.
        return self.parse_bogus_comment(i, report)

    def furniture(self) -> np.ndarray:
        """Return a mask of lines in elements marked as boilerplate by tag, class, id or role."""
        char_sums = _prefix_sums([line.plain_chars for line in self.lines])
        title_sums = _prefix_sums([line.block.tag == "h1" for line in self.lines])
        article_sums = _prefix_sums(
            [line.block.article is not None for line in self.lines]
        )
        deltas = np.zeros((2, len(self.lines) + 1), np.int64)
        for block in self.blocks:
            # A form or a class like "sidebar-layout" may wrap the whole article and its title.
            is_large = (
                block.tag == "article"
                or 2 * _sum_over_block(char_sums, block) > char_sums[-1]
            )
            wraps_article = is_large and _sum_over_block(title_sums, block)
            if (
                block.tag in BOILERPLATE_TAGS
                or _has_boilerplate_name(block)
                and not wraps_article
            ):
                is_article_header = int(
                    block.tag == "header" and _sum_over_block(article_sums, block) > 0
                )
                deltas[is_article_header, block.first] += 1
                deltas[is_article_header, block.end] -= 1
        in_boilerplate, in_article_header = deltas.cumsum(axis=1)[:, :-1] > 0
        is_heading = np.array(
            [line.block.tag in HEADING_TAGS for line in self.lines], bool
        )
        return in_boilerplate | in_article_header & ~is_heading

    def _leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed descendants."""
        while True:
            if (element := self._open[-1]).block is element:
                self._end_line()
            self._open.pop().end = len(self.lines)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _begin_line(self) -> None:
        self._parts, self._chars, self._tags = [], [0, 0], 0

    def _end_line(self) -> None:
        """Flush the current line if it has text; otherwise carry its tag count to the next line."""
        if any(self._chars):
            text = " ".join("".join(self._parts).split())
            self.lines.append(
                _Line(text, *self._chars, self._tags, self._open[-1].block)
            )
            self._begin_line()


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def _has_boilerplate_name(block: _Element) -> bool:
    if not block.names or block.tag in ("html", "body", "main", "form"):
        return block.tag == "form"
    words = map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", block.names)))
    return not BOILERPLATE_KEYWORDS.isdisjoint(words) or bool(
        _SITE_HEADER.search(block.names)
    )


def _prefix_sums(values) -> np.ndarray:
    return np.cumsum([0, *values])


def _sum_over_block(running: np.ndarray, block: _Element) -> int:
    return running[block.end] - running[block.first]


def _root(page: _Page, dense_chars: np.ndarray) -> _Element:
    """Find the element that contains the main content.

    Prefer a container with a title and a sufficient share of the dense text, since comments and
    notices may be longer than the article. Otherwise, fall back to the innermost container with
    most of the dense text.
    """
    dense_sums = _prefix_sums(dense_chars)
    dense_blocks = {line.block for line, chars in zip(page.lines, dense_chars) if chars}
    paragraph_parents = {block.parent for block in dense_blocks if block.tag == "p"}
    containers = [block for block in page.blocks if block.tag not in PROSE_TAGS]

    title_parents = {block.parent for block in page.blocks if block.tag == "h1"} & (
        paragraph_parents | dense_blocks
    )
    candidates = [
        block
        for block in containers
        if block in title_parents or block.tag == "article"
    ]
    best = max(candidates, key=partial(_sum_over_block, dense_sums), default=None)
    if (
        best
        and best.tag != "body"
        and _sum_over_block(dense_sums, best) >= _TITLED_SHARE * dense_sums[-1]
    ):
        root = best.article if best.article and best.article.tag == "article" else best
    else:
        *_, root = (
            elem
            for elem in containers
            if _sum_over_block(dense_sums, elem) >= _ROOT_SHARE * dense_sums[-1]
        )
        root = root.article or root

    # An article may span similar sibling sections, or continue in paragraphs next to its longest
    # section.
    sibling_counts = Counter(
        elem.kind for elem in paragraph_parents if elem.names or elem.tag == "section"
    )
    while root is not root.article and (
        root.parent in paragraph_parents
        and root not in title_parents
        or sibling_counts[root.kind] > 1
    ):
        root = root.parent
    return root


def _find_content_range(
    page: _Page, dense_chars: np.ndarray, is_candidate: np.ndarray
) -> range:
    """Return the range from the content root's first to last dense line, plus adjacent prose."""
    root = _root(page, dense_chars)
    if root is root.article:
        return range(root.first, root.end)
    dense_indices = root.first + np.flatnonzero(dense_chars[root.first : root.end])
    first, end = dense_indices[0], dense_indices[-1] + 1

    def can_extend_to(idx: int) -> bool:
        block = page.lines[idx].block
        return block is root or block.tag in PROSE_TAGS or not is_candidate[idx]

    while first > root.first and can_extend_to(first - 1):
        first -= 1
    while end < root.end and can_extend_to(end):
        end += 1
    prev_is_heading, first_is_heading = (
        page.lines[max(0, n)].block.tag in HEADING_TAGS for n in (first - 1, first)
    )
    return range(first - (prev_is_heading and not first_is_heading), end)
