"""Normalize the rare GPX documents that Spark's XML reader would otherwise parse incorrectly.

`from_xml` does not resolve entities declared in a document. It also unescapes the markup inside `extensions`,
which makes text indistinguishable from tags.
"""

from __future__ import annotations

from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_EXTENSIONS_PATH = ["gpx", "trk", "trkseg", "trkpt", "extensions"]
# Matches `extensions` containing a reference, CDATA, comment, processing instruction, single quote or nested `extensions`.
_UNUSUAL_EXTENSIONS_PATTERN = (
    r"<extensions(?:[^<&\x27]++|<(?![!?]|/?extensions))*+(?!</extensions>|\z)"
)


def normalize_gpx_xml(xml: str) -> Column:
    """Normalize the documents that need it. Only those leave the JVM, and they become empty strings if malformed."""
    needs_rewrite = F.expr(
        f"contains({xml}, '<!DOCTYPE') OR {xml} RLIKE r'{_UNUSUAL_EXTENSIONS_PATTERN}'"
    )
    return F.coalesce(
        F.arrow_udf(_normalize_batch, "STRING")(F.when(needs_rewrite, F.col(xml))),
        F.col(xml),
    )


def _normalize_batch(documents: pa.Array) -> pa.Array:
    return pa.array(
        [text and _normalize_document(text) for text in documents.to_pylist()],
        pa.string(),
    )


def _normalize_document(text: str) -> str:
    """Keep only elements and text, escaping the markup in track point extensions. Return an empty string if malformed.

    The parser does not load external entities, and aborts on excessive entity expansion.
    """
    parts, tag_stack = [], []

    def write(markup: str) -> None:
        parts.append(
            escape(markup)
            if tag_stack[: len(_EXTENSIONS_PATH)] == _EXTENSIONS_PATH
            else markup
        )

    def start_element(tag: str, attributes: dict[str, str]) -> None:
        write(
            f"<{tag}{''.join(f' {name}={quoteattr(value)}' for name, value in attributes.items())}>"
        )
        tag_stack.append(tag)

    def end_element(tag: str) -> None:
        tag_stack.pop()
        write(f"</{tag}>")

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = start_element, end_element
    parser.CharacterDataHandler = lambda characters: write(
        escape(characters, {"\r": "&#13;"})
    )
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        return ""
    return "".join(parts)
