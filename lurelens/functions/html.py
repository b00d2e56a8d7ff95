"""Per-document helpers for fetched pages: charset detection and text
extraction.  They run inside Arrow-batched pandas UDFs (see
``lurelens.functions.pages``) and depend only on the standard library, so
they can be shipped to executors by value.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

_BOM = b"\xef\xbb\xbf"
_META = re.compile(rb"<!--.*?(?:-->|$)|<meta\b([^>]*)>", re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(rb"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?\s*([a-z0-9_.:-]+)""", re.IGNORECASE)
_UTF8_NAMES = {"utf-8", "utf8"}
_WINDOWS_1252_NAMES = {"iso-8859-1", "iso8859-1", "latin1", "latin-1", "l1",
                       "windows-1252", "cp1252", "us-ascii", "ascii"}


def _declared_charset(body: bytes) -> str | None:
    """The first charset named by a <meta charset=...> or an http-equiv
    content-type, outside comments."""
    for tag in _META.finditer(body):
        values = {m[1].lower(): m[2] or m[3] or m[4] or b"" for m in _ATTRIBUTE.finditer(tag[1] or b"")}
        name = values.get(b"charset", b"").strip()
        if not name and values.get(b"http-equiv", b"").strip().lower() == b"content-type":
            found = _CHARSET.search(values.get(b"content", b""))
            name = found[1] if found else b""
        if name:
            return name.decode("ascii", "replace").lower()
    return None


def detect_charset(body: bytes) -> str:
    """'utf-8' or 'windows-1252', as a browser-like parser would choose."""
    if body.startswith(_BOM):
        return "utf-8"
    name = _declared_charset(body)
    if name in _UTF8_NAMES:
        return "utf-8"
    if name in _WINDOWS_1252_NAMES:
        return "windows-1252"
    try:
        body.decode("utf-8")
        return "utf-8"
    except UnicodeDecodeError:
        return "windows-1252"


def decode_body(body: bytes) -> tuple[str, str]:
    """(charset, text) of a fetched body; undecodable bytes become U+FFFD."""
    charset = detect_charset(body)
    if charset == "utf-8":
        data = body[len(_BOM):] if body.startswith(_BOM) else body
        return charset, data.decode("utf-8", "replace")
    return charset, body.decode("cp1252", "replace")


class _VisibleText(HTMLParser):
    """Collects text nodes; skips comments, declarations and the content of
    script, style and template elements."""

    _RAW_TEXT = ("script", "style")

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[str] = []
        self._pending: list[str] = []
        self._template_depth = 0

    def _flush(self) -> None:
        if self._pending:
            node = "".join(self._pending).strip()
            self._pending = []
            if node:
                self.nodes.append(node)

    def handle_starttag(self, tag, attrs):
        self._flush()
        if tag == "template":
            self._template_depth += 1

    def handle_startendtag(self, tag, attrs):
        self._flush()

    def handle_endtag(self, tag):
        self._flush()
        if tag == "template" and self._template_depth:
            self._template_depth -= 1

    def handle_data(self, data):
        if self.cdata_elem in self._RAW_TEXT or self._template_depth:
            return
        self._pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()


def text_nodes(html: str) -> list[str]:
    """The visible text nodes of an HTML document in order, stripped, empty ones left out."""
    parser = _VisibleText()
    parser.feed(html)
    if parser.rawdata.startswith("<!--"):  # a comment the page does not close
        parser.rawdata = ""
    parser.close()
    parser._flush()
    return parser.nodes


def visible_text(html: str) -> str:
    """Text nodes of an HTML document, stripped and joined with one space."""
    return " ".join(text_nodes(html))


def body_text(body: bytes) -> str:
    """Visible text of a fetched body (decoded per ``decode_body``)."""
    return visible_text(decode_body(body)[1])


def body_nodes(body: bytes) -> list[str]:
    """Visible text nodes of a fetched body."""
    return text_nodes(decode_body(body)[1])
