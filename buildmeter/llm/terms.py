"""Terms of a text: runs of the characters that a separator table leaves."""

from __future__ import annotations

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
DIGITS = b"0123456789"


def separators(kept: bytes) -> bytes:
    """A table for :func:`terms` under which the ASCII characters in ``kept``, A-Z
    in lower case and all other characters beyond ASCII make up terms."""
    return bytes(c if c > 127 or c in kept else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def terms(text: str | None, table: bytes) -> list[bytes]:
    """The terms of ``text`` in order, in UTF-8; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(table).split()
