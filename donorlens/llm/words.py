"""Cutting texts into comparable words."""

from __future__ import annotations

import re

# A word of words_of() where it stands in the text, capitals included.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Bytes that are no part of a word become spaces; A-Z become a-z. Bytes of non-ASCII characters stay.
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The words of UTF-8 `text`: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(_LOWER).split()
