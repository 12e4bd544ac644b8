"""Words of ASCII letters, digits and all other characters, cut from UTF-8 bytes.

One table of 256 bytes lower-cases A-Z and blanks every other ASCII character;
``bytes.split`` does the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

TABLE = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
              for c in range(256))
PIECE = 1 << 20


def word_lists(text: str | None) -> Iterator[list[bytes]]:
    """The words of ``text`` in order, in lists of about a megabyte; a null text has none."""
    plain = (text or "").encode("utf-8", "replace").translate(TABLE)
    at = 0
    while at < len(plain):
        end = plain.find(b" ", at + PIECE)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end
