"""Byte-level BPE through a sentencepiece model built from a rank file.

A byte-level BPE vocabulary lists byte strings by merge rank.  sentencepiece's
BPE merges the neighbouring pieces whose union has the best score, so a model
whose pieces are the vocabulary, written with one letter per byte and scored
by negative rank, encodes exactly as the ranks ask.  The model is serialised
directly; nothing is trained.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.chunks import ChunkEncoder

# The pattern that cuts a text into the spans which are encoded separately.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
# Byte b is written as the letter U+0100 + b: no space, no control character.
BYTE_LETTERS = {b: chr(0x100 + b) for b in range(256)}
# Every match of the split pattern lies within one of these chunks.
CHUNKS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
ODD_SPACE = re.compile("[\x1c-\x1f]")


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a ``.tiktoken`` file in rank order."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in
                        (line.split() for line in lines if line.strip()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks in {os.path.basename(path)} must run from 0 without gaps")
    return [token for _, token in ranked]


def serialise_model(vocabulary: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks of ``vocabulary``."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    for rank, token in enumerate(vocabulary):
        model.pieces.add(piece=token.decode("latin-1").translate(BYTE_LETTERS), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    spec = model.trainer_spec
    spec.model_type, spec.vocab_size = proto.TrainerSpec.BPE, len(model.pieces)
    spec.unk_id, spec.bos_id, spec.eos_id, spec.pad_id = len(vocabulary), -1, -1, -1
    norm = model.normalizer_spec
    norm.name = "identity"
    norm.add_dummy_prefix = norm.remove_extra_whitespaces = norm.escape_whitespaces = False
    return model.SerializeToString()


class Codec(ChunkEncoder):
    """Encodes texts and decodes ids with one vocabulary."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        super().__init__()
        self.vocabulary = read_ranks(path)
        self.model = sentencepiece.SentencePieceProcessor(
            model_proto=serialise_model(self.vocabulary))
        self.spans = regex.compile(SPLIT_PATTERN).findall

    def chunks(self, text: str) -> list[str]:
        # re counts these four separators as white space, the split pattern doesn't
        return self.spans(text) if ODD_SPACE.search(text) else CHUNKS.findall(text)

    def encode_new(self, chunks: list[str]) -> Iterator[bytes]:
        spans = [self.spans(chunk) for chunk in chunks]
        distinct = list(set().union(*spans))
        letters = [s.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS) for s in distinct]
        ids = dict(zip(distinct, self.model.encode(letters, num_threads=1), strict=True))
        for own in spans:
            found = [i for span in own for i in ids[span]]
            yield struct.pack(f"<{len(found)}I", *found)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec per Python worker and rank file."""
    return Codec(path)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs`` (doc_id, text).

    ``ids`` is binary: the token ids as little-endian unsigned 32-bit integers,
    the form that training loaders map into memory.  Every match of the split
    pattern is encoded on its own; no special tokens are added or recognised.
    A null or empty text gives no ids.  Repeated rows are all encoded; other
    columns are ignored.  ``ranks_path`` must be readable on every worker.
    """
    @F.pandas_udf("binary")
    def encode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(ranks_path)
        for texts in parts:
            yield pd.Series(list(own.encode(texts)), dtype=object)
        own.forget()  # the worker lives on and may next do something else

    return docs.select("doc_id", encode(F.coalesce("text", F.lit(""))).alias("ids"))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` of each row stand for (null: none)."""
    @F.pandas_udf("binary")
    def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(ranks_path)
        for ids in parts:
            yield pd.Series([own.decode(i or b"") for i in ids], dtype=object)

    return encoded.withColumn("decoded", decode("ids"))
