"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one per block element.  Text lengths are summed
over sliding windows of lines; the text between a surge (the sum leaves zero)
and the next dive (it falls back to zero) is a candidate for the main text.
The main text reaches from the first candidate with enough text to the last.
Tags only set the weights.  Menus, headers, footers, sidebars, notices, adverts,
forms, scripts, styles and reader comments weigh nothing and are never part of the
result.  Lines of links weigh nothing outside ``article`` and ``main`` elements, and
on pages that have such an element, other lines outside it weigh very little.
A class or id that names boilerplate does not hide an element that is or contains the
article or, on pages without one, most of the text.

Defined results: NULL or text-free pages give an empty string; broken markup is
read as far as it goes; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelens.llm.shared import per_batch, read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr img br".split())
DROPPED = frozenset("head title script style noscript template iframe object svg canvas video audio map dialog "
                    "nav footer aside form button select textarea menu".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu "
                  "menubar toolbar".split())
# Words that name boilerplate when a class or id starts or ends with them.
NAMES = frozenset("ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner "
                  "cookie cookies consent gdpr notice notices notification popup modal overlay menu nav navbar "
                  "navigation breadcrumb breadcrumbs masthead header footer sidebar aside widget related recommended "
                  "share sharing social comment comments commentlist respond disqus newsletter subscribe signup login "
                  "search toolbar pagination pager skip".split())
# Characters outside the article that weigh as much as one inside.
OUTSIDE = 200
# A candidate this heavy is text; on short pages a tenth of the heaviest is enough.
ENOUGH = 100
_CLOSES_P = re.compile(r"address|article|aside|blockquote|div|dl|fieldset|footer|form|h[1-6]|header|hr|main|menu|nav|"
                       r"ol|p|pre|section|table|ul")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _is_boilerplate(tag: str, attrs: dict[str, str], in_article: bool) -> bool:
    if tag in DROPPED or tag == "header" and not in_article:
        return True
    return tag not in ("html", "body", "main") and (
        attrs.get("role", "").lower() in ROLES or "hidden" in attrs or bool(_HIDDEN.search(attrs.get("style", ""))))


def _is_named_boilerplate(tag: str, attrs: dict[str, str], in_article: bool) -> bool:
    if tag in ("html", "body", "main"):
        return False
    for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
        words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
        if words and words[0] not in ("has", "with", "no", "without", "is") and any(
                word in NAMES and not (in_article and word == "header")  # an article's header holds its title
                for word in (words[0], words[-1])):
            return True
    return False


class _Lines(HTMLParser):
    """Collects the text pieces of each block, with the boxes they are in: a box is
    an element whose class or id names boilerplate, and box 0 is the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int]] = []  # tag, whether it hides its content, box and article around it
        self.hidden = self.links = self.box = self.article = 0
        self.boxes = [[0, 0]]  # box around it, characters outside links
        self.articles = [[0, 0]]  # box around it, characters in no further box; 0 stands for text outside articles
        self.lines: list[list[tuple[str, bool, bool, int]]] = [[]]  # text, in a link, in an article, box

    def shown_boxes(self) -> set[int]:
        """Boxes that are no boilerplate, whatever their names say."""
        shown = {0}
        # Comments and related stories can be articles, too, so one in no box is preferred.
        box, size = max(self.articles[1:], key=lambda a: a[1] * (1 if a[0] else 10), default=(0, -1))
        if 2 * size >= self.articles[0][1]:  # else it is a teaser beside the text
            while box:
                shown.add(box)
                box = self.boxes[box][0]
            return shown
        sizes = [size for _, size in self.boxes]
        for box in range(len(sizes) - 1, 0, -1):
            sizes[self.boxes[box][0]] += sizes[box]
        return shown | {box for box, size in enumerate(sizes) if 2 * size > sizes[0]}

    def text_lines(self) -> list[tuple[str, int, bool]]:
        """Text, link characters and whether in an article, of each line with text."""
        shown = self.shown_boxes()
        rows = [[piece for piece in line if piece[3] in shown] for line in self.lines]
        lines = [(" ".join("".join(piece[0] for piece in row).split()), sum(len(piece[0]) for piece in row if piece[1]),
                  any(piece[2] for piece in row)) for row in rows]
        return [line for line in lines if line[0]]

    def _break(self) -> None:
        if self.lines[-1]:
            self.lines.append([])

    def _pop(self) -> None:
        tag, hides, self.box, self.article = self.open.pop()
        self.hidden -= hides
        self.links -= tag == "a"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._break()
        elif tag == "br":
            self.lines[-1].append((" ", False, False, self.box))
        if tag in VOID:
            return
        if _CLOSES_P.fullmatch(tag) and any(t == "p" for t, *_ in self.open):
            # An open paragraph ends here, unless a block inside it is still open.
            at = len(self.open) - 1
            while self.open[at][0] in INLINE:
                at -= 1
            if at >= 0 and self.open[at][0] == "p":
                while len(self.open) > at:
                    self._pop()
        named = {k: v or "" for k, v in attrs}
        hides = _is_boilerplate(tag, named, self.article > 0)
        self.open.append((tag, hides, self.box, self.article))
        self.hidden += hides
        self.links += tag == "a"
        if self.hidden:
            return
        if named and _is_named_boilerplate(tag, named, self.article > 0):
            self.boxes.append([self.box, 0])
            self.box = len(self.boxes) - 1
        if tag in ("article", "main"):
            self.articles.append([self.box, 0])
            self.article = len(self.articles) - 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self.open and self.open[-1][0] == tag and tag in ("svg", "math"):
            self._pop()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._break()
        if any(t == tag for t, *_ in self.open):
            while self.open[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        self.lines[-1].append((data, self.links > 0, self.article > 0, self.box))
        if not self.links:
            size = len(data.strip())
            self.boxes[self.box][1] += size
            if self.box == self.articles[self.article][0]:
                self.articles[self.article][1] += size


def surges(weights: list[int], window: int = 3) -> list[tuple[int, int]]:
    """Ranges of lines between the points where the text length summed over
    ``window`` lines leaves zero and where it falls back to zero."""
    found, start, last = [], None, 0
    for i, weight in enumerate(weights):
        if weight:
            if start is not None and i - last > window:
                found.append((start, last + 1))
                start = None
            start, last = (i if start is None else start), i
    return found + ([(start, last + 1)] if start is not None else [])


def _weight(text: str, links: int, inside: bool, marked: bool) -> int:
    """Weight of a line; ``marked`` pages have text inside an article element."""
    if inside:
        return len(text)
    if 2 * links > len(text):
        return 0
    return len(text) // OUTSIDE if marked else len(text)


def main_text(html: str | None, window: int = 3) -> str:
    """The main text of one page, its blocks joined by line feeds."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    lines = parser.text_lines()
    marked = any(inside for _, _, inside in lines)
    weights = [_weight(*line, marked) for line in lines]
    found = [(a, b, sum(weights[a:b])) for a, b in surges(weights, window)]
    enough = min(ENOUGH, max((weight for *_, weight in found), default=0) / 10)
    chosen = [(a, b) for a, b, weight in found if weight >= enough] or [(0, 0)]
    span = slice(chosen[0][0], chosen[-1][1])
    # Beside an article, lines without weight belong to the page around it.
    return "\n".join(line[0] for line, weight in zip(lines[span], weights[span]) if weight or not marked)


def extract_main_text(pages: DataFrame, window: int = 3) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html, window) for html in batch.column("html").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        per_batch(run, 200), "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
