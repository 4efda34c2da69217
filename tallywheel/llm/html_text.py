"""Main-text extraction from HTML based on line-block text density.

Stripping the markup leaves lines of text, with blank lines in place of layout elements and boilerplate. Text length
summed over a sliding window of lines rises sharply where an article starts and drops to zero where it ends; the lines
in between are kept. Lines are split at block tags rather than at source newlines, which minified pages lack.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywheel.llm.columns import sanitize_text

# HTML tags grouped by their role in text extraction.
LINE_TAGS = frozenset(
    "address blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary tr".split()
)
LAYOUT_TAGS = frozenset(
    "article body center details div dl fieldset figure header main ol section table ul".split()
)
PROSE_TAGS = frozenset("address blockquote caption figcaption h1 p pre tr".split())
SUBHEADING_TAGS = frozenset("dt h2 h3 h4 h5 h6 summary".split())
CELL_TAGS = frozenset("td th".split())
ARTICLE_TAGS = frozenset("article main".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = LINE_TAGS | LAYOUT_TAGS | BOILERPLATE_TAGS

# Keywords that mark boilerplate in a class, id or role, and prefixes of names that only describe the page's state.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related share sharing sidebar social sponsor sponsored subscribe
    widget""".split()
)
STATE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")

# Matches a comment, a declaration, a raw-text element or a tag. Each may be truncated at the end of the page.
MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Character references with far more digits than any code point; Python refuses to parse thousands of digits as an int.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(frozen=True)
class LineBlockExtractor:
    """Main-text extractor with a configurable window size and density threshold.

    A span is kept if any ``window`` consecutive lines in it reach ``surge_chars`` characters, however dense the rest
    of the page is. The densest window always qualifies, so short articles are not lost. Inside an explicitly tagged
    article, any counted text qualifies, so a density gap there drops only links, never a short part of the article.
    """

    window: int = 3
    surge_chars: int = 80

    def main_text(self, html: str) -> str:
        lines, has_article = _MarkupStripper(self.window).lines_of(html)
        lengths = np.array([length for _, length in lines], np.int64)
        content_lines = (
            text
            for start, end in self.stretches(lengths, has_article)
            for text, _ in lines[start:end]
        )
        return "\n".join(filter(None, content_lines))

    def stretches(
        self, lengths: np.ndarray, has_article: bool = False
    ) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) line range of each span of nonzero density whose peak reaches the threshold."""
        if not lengths.any():
            return
        # Each sum covers the window ending at that line. Appending a blank line ensures that the last sum is zero.
        window_sums = np.convolve(np.append(lengths, 0), np.ones(self.window, np.int64))
        threshold = 1 if has_article else min(window_sums.max(), self.surge_chars)
        for start, end in np.flatnonzero(
            np.diff(window_sums > 0, prepend=False)
        ).reshape(-1, 2):
            if window_sums[start:end].max() >= threshold:
                yield start, end - self.window + 1


def with_main_text(
    df: DataFrame,
    html_col: str = "html",
    output_col: str = "text",
    extractor: LineBlockExtractor = LineBlockExtractor(),
) -> DataFrame:
    """Add each page's main text, with one line per block, entities decoded and whitespace collapsed.

    Null, empty and boilerplate-only pages produce an empty string. Unclosed tags and truncated pages are parsed on a
    best-effort basis. Rows are processed independently, without a shuffle, so duplicate rows are preserved.
    """

    @F.arrow_udf("string")
    def extract_text_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extractor.main_text(page.as_py()) for page in pages), pa.string()
        )

    return df.withColumn(output_col, extract_text_udf(sanitize_text(html_col)))


@dataclass(frozen=True)
class _Element:
    """An open element and the flags, set by it or inherited from its ancestors, that classify its text."""

    tag: str = ""
    furniture: bool = False
    form: bool = False
    article: bool = False
    link: bool = False
    line_tag: str = ""

    def hides_text(self) -> bool:
        return self.furniture or self.form

    def child(self, tag: str, attributes: str) -> _Element:
        if tag in ("html", "body", "main"):
            return _Element(tag, article=tag == "main")
        boilerplate = (
            self.furniture
            or tag in BOILERPLATE_TAGS - {"form"}
            or tag in SKIPPED_TAGS
            or (tag == "header" and not self.article)
            or (bool(attributes) and self._marks_furniture(attributes))
        )
        # Some site builders wrap the whole page in a form, so an article inside a form is still treated as content.
        in_form = tag == "form" or (self.form and tag != "article")
        # A paragraph or heading nested in one of the article's lists is still treated as a list item.
        line_tag = (
            tag
            if self.article and tag in LINE_TAGS and self.line_tag != "li"
            else self.line_tag
        )
        return _Element(
            tag,
            boilerplate,
            in_form,
            self.article or tag == "article",
            self.link or tag == "a",
            line_tag,
        )

    def _marks_furniture(self, attributes: str) -> bool:
        values = {
            name: value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        if "hidden" in values or "display:none" in values.get("style", "").replace(
            " ", ""
        ):
            return True
        names = " ".join(
            values.get(attribute, "") for attribute in ("class", "id", "role")
        ).split()
        words = {
            word
            for name in names
            if not name.startswith(STATE_PREFIXES)
            for word in re.split("[^a-z]+", name)
        }
        return not words.isdisjoint(BOILERPLATE_KEYWORDS) or (
            "header" in words and not self.article
        )


class _MarkupStripper:
    """Strips the markup from a single page."""

    def __init__(self, window: int):
        self._window = window
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[tuple[str, _Element]] = []
        self._lines: list[tuple[str, int, bool]] = []
        self._linked_heading: int | None = None
        self._last_line_tag = ""

    def lines_of(self, html: str) -> tuple[list[tuple[str, int]], bool]:
        """Return each line with its effective length, and whether the page has an explicitly tagged article.

        The effective length is zero for lines of links and, if the page has such an article, for lines outside it.
        """
        position = 0
        for match in MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            if match["closing"]:
                self._leave(match["tag"].lower())
            elif match["tag"]:
                self._enter(match["tag"].lower(), match["attributes"])
        self._add_text(html[position:])
        self._end_line()
        has_article = any(in_article for _, _, in_article in self._lines)
        lines = [
            (text, length if in_article == has_article else 0)
            for text, length, in_article in self._lines
        ]
        return lines, has_article

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].hides_text():
            self._runs.append(
                (unescape(OVERLONG_CHAR_REF_PATTERN.sub("�", text)), self._open[-1])
            )

    def _enter(self, tag: str, attributes: str) -> None:
        # A block tag implicitly closes an open paragraph, and a list item closes the previous item.
        if tag in BLOCK_TAGS and tag != "br" and self._open_tags["p"]:
            self._leave("p")
        if tag == self._open[-1].tag == "li":
            self._leave("li")
        element = self._open[-1].child(tag, attributes)
        self._cross_border(element)
        if tag not in VOID_TAGS and not (
            tag in SKIPPED_TAGS and attributes.endswith("/")
        ):
            self._open.append(element)
            self._open_tags[tag] += 1

    def _leave(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self._cross_border(replace(self._open[-1], tag=tag))
            return
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            self._cross_border(element)
            if element.tag == tag:
                return

    def _cross_border(self, element: _Element) -> None:
        """End the line at a block tag. Layout tags add one blank line; article boundaries add a full blank window."""
        parent = self._open[-1]
        if element.tag in CELL_TAGS:
            self._add_text(" ")
        elif element.tag in BLOCK_TAGS and not (
            parent.hides_text() and element.hides_text()
        ):
            self._end_line()
            if element.tag not in LINE_TAGS:
                self._lines += [("", 0, False)] * (
                    self._window if element.tag in ARTICLE_TAGS else 1
                )

    def _end_line(self) -> None:
        runs, self._runs = self._runs, []
        if text := " ".join("".join(run for run, _ in runs).split()):
            if runs[0][1].article:
                self._add_article_line(text, runs)
            else:
                mostly_links = 2 * sum(
                    len(run.strip()) for run, element in runs if element.link
                ) > len(text)
                self._lines.append((text, 0 if mostly_links else len(text), False))

    def _add_article_line(self, text: str, runs: list[tuple[str, _Element]]) -> None:
        """Append an article line. Link-only lines get zero length, except in prose tags or as headings for content."""
        line_tag = runs[0][1].line_tag
        unlinked = [run for run, element in runs if not element.link]
        is_content = (
            line_tag in PROSE_TAGS
            or len(unlinked) == len(runs)
            or any(map(str.isalnum, "".join(unlinked)))
        )
        if is_content and self._linked_heading is not None:
            heading = self._lines[self._linked_heading][0]
            self._lines[self._linked_heading] = (heading, len(heading), True)
        # Consecutive linked headings are teasers, so the text that follows does not belong to them.
        is_linked_heading = not is_content and line_tag in SUBHEADING_TAGS
        self._linked_heading = (
            len(self._lines)
            if is_linked_heading and line_tag != self._last_line_tag
            else None
        )
        self._last_line_tag = line_tag
        self._lines.append((text, len(text) if is_content else 0, True))
