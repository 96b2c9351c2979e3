"""Convert HTML to Markdown using the standard library. PDF and other formats need a user-supplied extractor."""

from __future__ import annotations

from html.parser import HTMLParser

_BLOCK_PREFIXES = {f"h{level}": "#" * level + " " for level in range(1, 7)} | {
    "li": "- "
}
_BLOCK_TAGS = {
    *_BLOCK_PREFIXES,
    "p",
    "div",
    "br",
    "tr",
    "pre",
    "blockquote",
    "section",
    "article",
}
_HIDDEN_TAGS = {"title", "style", "script"}


class _TextBlockParser(HTMLParser):
    """Collects the visible text of a page into blocks, each with the Markdown prefix for its tag."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple[str, list[str]]] = [("", [])]
        self.is_hidden = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.is_hidden = tag in _HIDDEN_TAGS
        self._break_at(tag, _BLOCK_PREFIXES.get(tag, ""))

    def handle_endtag(self, tag: str) -> None:
        self.is_hidden = False
        self._break_at(tag, "")

    def _break_at(self, tag: str, next_prefix: str) -> None:
        """Start a new block at a block-level tag.

        A tag with no Markdown prefix continues the current block inside a heading or at the start of a list item.
        """
        if tag in _BLOCK_TAGS:
            prefix, parts = self.blocks[-1]
            is_nested = prefix.startswith("#") or (
                prefix and not any(part.strip() for part in parts)
            )
            if tag in _BLOCK_PREFIXES or not is_nested:
                self.blocks.append((next_prefix, []))
        if tag in _BLOCK_TAGS or tag in ("td", "th"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self.is_hidden:
            self.blocks[-1][1].append(data)


def html_to_markdown(content: bytes) -> str:
    """Convert the headings, paragraphs and list items of a UTF-8 HTML page to Markdown, in document order."""
    parser = _TextBlockParser()
    parser.feed(content.decode("utf-8-sig"))
    parser.close()
    blocks = (
        (prefix, " ".join("".join(parts).split())) for prefix, parts in parser.blocks
    )
    return "\n\n".join(prefix + text for prefix, text in blocks if text)


HTML_EXTRACTOR = {".html": html_to_markdown}
