"""PDF decoders that convert file bytes to one text string per page."""

import io
import re
from importlib import import_module

from calibrant.operators.decoding import Decoder

ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def decode_plain_pdf(content: bytes) -> list[str]:
    """Decode an uncompressed Latin-1 PDF with one text block per page and one string per line."""
    if not content.startswith(b"%PDF-") or b"%%EOF" not in content:
        raise ValueError("unreadable")
    pages: list[list[str]] = []
    for line in content.decode("latin-1").split("\n"):
        if line == "BT":
            pages.append([])
        elif pages and line.startswith("(") and line.endswith(") Tj"):
            raw_text = line[1:-4]
            pages[-1].append(
                ESCAPE_PATTERN.sub(r"\1", raw_text) if "\\" in raw_text else raw_text
            )
    return ["\n".join(lines) for lines in pages]


def pypdf_decoder() -> Decoder:
    """Return a general-purpose PDF decoder. Requires the optional ``pypdf`` package.

    Fails fast if the package is missing; otherwise every file would be stored as unreadable.
    """
    reader = import_module("pypdf").PdfReader
    return lambda content: [
        page.extract_text() for page in reader(io.BytesIO(content)).pages
    ]
