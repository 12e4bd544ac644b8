"""Best-fit packing of tokenised documents into sequences of a fixed length.

Every document is tokenised whole and cut only if it is longer than a
sequence.  Packing then works in bulk-synchronous rounds over lengths: all
pieces are range-sorted by length and numbered across the cluster; pieces of
one length and sequences with one gap form runs; a round takes the next length
and sweeps to its successor, the smallest gap that still holds it; within the
run, the n-th piece meets the n-th gap, so no two pieces want the same place;
the gaps shrink and the next round begins.  What is left over opens new
sequences.  There are at most as many lengths and gap sizes as a sequence has
tokens, so the sweeps work on a short table of runs whatever the number of
documents, and one distributed join carries the runs' places to the pieces.
"""

from __future__ import annotations

import functools
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.ordering import with_positions
from tendero.llm.workers import release_memory
from tendero.session import materialise

# Words of these letters are already in the tokenizer's normal form once in lower case.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
# Remembered chunks and words of a worker, and the longest one worth remembering.
REMEMBERED = 300_000
SEEN = 1 << 22
LONGEST_REMEMBERED = 64
# What the tokenizer takes as one word, for plain text in lower case.
PLAIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
ODD_SPACE = re.compile("[\x1c-\x1f]")


class WordTokenizer(dict):
    """Chunks of text without white space, mapped to their packed ids.

    The tokenizer lower-cases, ignores white space and encodes word by word,
    so a worker encodes each distinct word once.  Ids are packed as
    little-endian unsigned 32-bit integers.  Both memories have a fixed bound.
    """

    def __init__(self, path: str) -> None:
        import tokenizers

        super().__init__()
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        alphabet = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {code: alphabet.pre_tokenize_str(chr(code))[0][0]
                        for code in [*range(0x21, 0x7F), *range(0xC0, 0x100)]}
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}
        self.seen = bytearray(SEEN)  # marks by hash what came up once; most of it never does again

    def __missing__(self, chunk: str) -> bytes:
        if PLAIN.fullmatch(chunk):
            words = self.words
            lower = chunk.lower()
            ids = words.get(lower)
            if ids is None:
                ids = b"".join([words.get(word) or self.encode_word(word)
                                for word in PLAIN_WORDS.findall(lower)])
        else:
            found = self.tokenizer.encode(chunk, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self.remember(self, chunk, ids)
        return ids

    def encode_word(self, word: str) -> bytes:
        found = [token.id for token in self.model.tokenize(word.translate(self.letters))]
        ids = struct.pack(f"<{len(found)}I", *found)
        self.remember(self.words, word, ids)
        return ids

    def forget(self) -> None:
        self.clear()
        self.words.clear()
        self.seen = bytearray(SEEN)

    def remember(self, memory: dict[str, bytes], key: str, ids: bytes) -> None:
        """Keep ``ids`` if ``key`` has come up before."""
        mark = hash(key) % SEEN
        if self.seen[mark] and len(key) <= LONGEST_REMEMBERED:
            memory[key] = ids
        self.seen[mark] = 1

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self) + len(self.words) > REMEMBERED:
            self.forget()
        # str.split drops four separators that the tokenizer keeps
        chunks = [text] if ODD_SPACE.search(text) else text.split()
        return b"".join(map(self.__getitem__, chunks))


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker and file."""
    return WordTokenizer(path)


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids, each text closed by ``end_id``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length`` and ``ids_crc32``, the checksum of the ids as
    little-endian unsigned 32-bit integers.
    """
    end = struct.pack("<I", end_id)

    @F.pandas_udf("array<struct<length:int,ids_crc32:bigint>>")
    def cut(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = word_tokenizer(tokenizer_path)
        for texts in parts:
            rows = []
            for text in texts:
                ids = own.encode(text) + end
                rows.append([{"length": len(p) // 4, "ids_crc32": zlib.crc32(p)}
                             for p in (ids[i:i + 4 * capacity]
                                       for i in range(0, len(ids), 4 * capacity))])
            yield pd.Series(rows, dtype=object)
        own.forget()
        release_memory()

    # every document has a piece; the outer form keeps the optimiser from a check that cuts twice
    return (docs.select("doc_id", cut(F.coalesce("text", F.lit(""))).alias("pieces"))
            .select("doc_id", F.posexplode_outer("pieces").alias("piece", "p"))
            .select("doc_id", "piece",
                    (F.col("piece").cast("long") * capacity).alias("start"),
                    F.col("p.length").cast("long").alias("length"), "p.ids_crc32"))


def plan_runs(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for runs of equally long pieces, longest first, each in its best gap.

    ``counts`` has the number of pieces of each length.  A row of the result
    says: of the pieces with ``length``, those numbered from ``first`` on,
    ``pieces`` of them, go to the sequences from ``sequence`` on, ``each`` to a
    sequence one after the other, beginning at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap size: runs of (first sequence, sequences)
    opened, plan = 0, []

    def fill(length: int, first: int, gap: int, run: tuple[int, int], left: int) -> int:
        """Fill as much of one run as ``left`` pieces need; return how many were placed."""
        sequence, number = run
        each = gap // length
        full, rest = divmod(left, each)
        full, rest = (number, 0) if full >= number else (full, rest)
        placed = full * each + rest
        plan.append((length, first, placed, sequence, each, capacity - gap))
        used = full + (rest > 0)
        for size, start, n in ((gap - each * length, sequence, full),
                               (gap - rest * length, sequence + full, used - full),
                               (gap, sequence + used, number - used)):
            if n and size:
                gaps.setdefault(size, []).append((start, n))
        return placed

    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            successor = min((g for g in gaps if g >= length), default=0)
            if successor:
                run = gaps[successor].pop()
                if not gaps[successor]:
                    del gaps[successor]
            else:
                successor = capacity
                run = (opened, -(-left // (capacity // length)))
                opened += run[1]
            placed = fill(length, first, successor, run, left)
            first, left = first + placed, left - placed
    return pd.DataFrame(plan, columns=["length", "first", "pieces", "sequence", "each", "offset"],
                        dtype="int64")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096,
                   end_id: int = 1) -> DataFrame:
    """Pack all of ``docs`` (doc_id, text) into few sequences of ``capacity`` ids.

    Adds ``sequence_id`` and ``offset`` to the columns of ``tokenised_pieces``;
    the pieces of a sequence follow each other without gaps from offset 0.  A
    null or empty text is the single id ``end_id``.  Repeated rows are packed
    each on its own, an empty table gives no rows, other columns are ignored.
    """
    pieces = materialise(tokenised_pieces(docs, tokenizer_path, capacity, end_id), "pieces")
    counts = {r["length"]: r["count"]  # at most one row per length up to the capacity
              for r in pieces.groupBy("length").count().collect()}
    lengths = sorted(counts, reverse=True)
    starts = dict(zip(lengths, np.cumsum([0, *(counts[n] for n in lengths)])[:-1].tolist(),
                      strict=True))
    plan = plan_runs(counts, capacity)
    plan["first"] += plan["length"].map(starts).astype("int64")
    places = docs.sparkSession.createDataFrame(
        plan, "length long, first long, pieces long, sequence long, each long, offset long")
    number = F.col("position") - F.col("first")
    ordered = with_positions(pieces, [F.col("length").desc(), F.col("doc_id"), F.col("piece")],
                             "length").drop("before", "total")
    # a few rows for each possible length, whatever the number of documents
    return (ordered.join(F.broadcast(places), "length")
            .where((number >= 0) & (number < F.col("pieces")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(number / F.col("each"))).alias("sequence_id"),
                    (F.col("offset") + number % F.col("each") * F.col("length")).alias("offset")))
