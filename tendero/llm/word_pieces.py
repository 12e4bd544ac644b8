"""Token counts by greedy longest match in one linear pass.

Word-piece tokenization takes the longest known piece again and again.  Doing
so naively reads characters many times.  The automaton here reads each one
once: it walks a trie of the vocabulary, and where no edge fits, a failure
link says where to go on and how many pieces are complete by then.  Only
these numbers are kept, as no piece is ever built.

A word that begins like no piece is the bare mark of a word start and then
pieces that continue a word; a letter without a piece is as many tokens as it
has UTF-8 bytes.  So numbers and unspaced scripts are counted in full.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Runs of letters and digits are words; every other visible character is one by itself.
WORDS = re.compile(r"\w+|[^\w\s]")
REMEMBERED = 200_000
LONGEST_REMEMBERED = 64
WORD_START = "▁"
NO_LINK = -1


class PieceCounter:
    """Automaton over pieces that begin a word and pieces that continue one.

    An empty piece in ``first`` is the bare mark of a word start.  With
    ``byte_pieces``, whatever has no piece is spelled in UTF-8 bytes.
    """

    def __init__(self, first: Iterable[str], following: Iterable[str],
                 byte_pieces: bool = False) -> None:
        first, following = set(first), set(following)
        self.byte_pieces = byte_pieces
        self.edges: list[dict[str, int]] = [{}, {}]
        tokens = [0, 0]  # of the piece that ends at a node; 0 if none does
        self.start, self.inside = 0, 1
        spelled = set().union(*first, *following) - following if byte_pieces else set()
        in_bytes = {letter: len(letter.encode()) for letter in spelled}
        for root, pieces in ((self.start, dict.fromkeys(first, 1)),
                             (self.inside, dict.fromkeys(following, 1) | in_bytes)):
            for piece, size in pieces.items():
                node = root
                for letter in piece:
                    if letter not in self.edges[node]:
                        self.edges[node][letter] = len(self.edges)
                        self.edges.append({})
                        tokens.append(0)
                    node = self.edges[node][letter]
                if node != root:
                    tokens[node] = size
        self.link = [NO_LINK] * len(self.edges)
        self.popped = [0] * len(self.edges)
        if "" in first or byte_pieces:
            self.link[self.start] = self.inside
            self.popped[self.start] = 1 if "" in first else len(WORD_START.encode())
        level = [self.start, self.inside]
        while level:  # shorter prefixes first, as their links are needed
            deeper = []
            for node in level:
                for letter, child in self.edges[node].items():
                    deeper.append(child)
                    if tokens[child]:
                        self.link[child], self.popped[child] = self.inside, tokens[child]
                        continue
                    at, pieces = self.link[node], self.popped[node]
                    while at != NO_LINK and letter not in self.edges[at]:
                        pieces += self.popped[at]
                        at = self.link[at]
                    if at != NO_LINK:
                        self.link[child], self.popped[child] = self.edges[at][letter], pieces
            level = deeper
        self.known: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Number of pieces of ``word``; 0 if it can't be made of pieces."""
        edges, link, popped = self.edges, self.link, self.popped
        node, pieces = self.start, 0
        for letter in word:
            while letter not in edges[node]:
                if link[node] == NO_LINK:
                    if not self.byte_pieces:
                        return 0
                    pieces += len(letter.encode())
                    break
                pieces += popped[node]
                node = link[node]
            node = edges[node].get(letter, self.inside)
        while node != self.inside:
            if link[node] == NO_LINK:
                return 0
            pieces += popped[node]
            node = link[node]
        return pieces

    def count_text(self, text: str) -> tuple[int, int, int]:
        """Words, tokens and unknown words of ``text``; an unknown word is one token."""
        words = Counter(WORDS.findall(text))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, tokens, unknown = self.known, 0, 0
        for word, times in words.items():
            pieces = known.get(word)
            if pieces is None:
                pieces = self.count(word)
                if len(word) <= LONGEST_REMEMBERED:
                    known[word] = pieces
            tokens += times * (pieces or 1)
            if not pieces:
                unknown += times
        return words.total(), tokens, unknown


@functools.lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """The automaton of a sentencepiece vocabulary: pieces marked U+2581 begin a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return PieceCounter([p[1:] for p in pieces if p[0] == WORD_START],
                        [p for p in pieces if p[0] != WORD_START], any(map(model.is_byte, ids)))


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` of each row of ``docs``.

    Whole texts are counted.  A word that the vocabulary can't spell is one
    unknown token; a vocabulary with byte pieces spells every word.  A null or
    empty text counts 0; repeated rows are all counted; other columns are ignored.
    """
    @F.pandas_udf("struct<n_words:long,n_tokens:long,n_unknown:long>")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = piece_counter(model_path)
        for texts in parts:
            yield pd.DataFrame([own.count_text(t) for t in texts],
                               columns=["n_words", "n_tokens", "n_unknown"])

    return docs.select("doc_id", count(F.coalesce("text", F.lit(""))).alias("n")).select(
        "doc_id", "n.*")
