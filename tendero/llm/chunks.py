"""Encode texts chunk by chunk, remembering what a chunk encodes to.

Most words of a corpus come back many times, yet most distinct ones never do.
A worker therefore encodes the new chunks of some texts in one batch, remembers
those that it has met before, and joins the ids of a text's chunks.  The memory
has a fixed bound; when it is full it starts anew, which costs time and changes
no result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

REMEMBERED = 250_000
LONGEST_REMEMBERED = 64
GROUP_CHARS = 1_000_000
SEEN = 1 << 22


class ChunkEncoder:
    """``encode`` packs each text's ids as little-endian unsigned 32-bit integers."""

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}
        self.seen = bytearray(SEEN)  # marks by hash what came up once

    def chunks(self, text: str) -> list[str]:
        """Parts of ``text`` that can be encoded on their own."""
        raise NotImplementedError

    def encode_new(self, chunks: list[str]) -> Iterable[bytes]:
        """The packed ids of each of these distinct chunks."""
        raise NotImplementedError

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def forget(self) -> None:
        self.known, self.seen = {}, bytearray(SEEN)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        parts = [self.chunks(text) for text in texts]
        new = list(set().union(*parts).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.forget()
            new = list(set().union(*parts))
        self.known.update(zip(new, self.encode_new(new), strict=True))
        packed = [b"".join(map(self.known.__getitem__, own)) for own in parts]
        for chunk in new:
            mark = hash(chunk) % SEEN
            if not self.seen[mark] or len(chunk) > LONGEST_REMEMBERED:
                del self.known[chunk]
            self.seen[mark] = 1
        return packed
