"""Token encoders against the libraries and plain algorithms they stand for."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers

from tendero.llm import byte_bpe, packing, word_pieces

# Texts made up for the tests: odd spaces, scripts, contractions, long runs, special names.
TEXTS = ["", " ", "\n\n  x", "a\n  \n x \n", "I'M don't 's  't", "a" * 3000, "\x00\x01  ",
         " \x1c\x1d a b\x1f  c", "<|endoftext|> x", "▁a ▁", "ΑΣ Σ İ", "x×÷ÿ ß ẞ é é", "12345 6,7",
         "日本語テスト🙂🙂 " * 20, "the cat sat on the mat. " * 40]


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    pools = (range(33, 255), range(1, 0x250), range(0x3000, 0x3100), [32], [97, 101, 116])
    return ["".join(chr(rng.choice(rng.choice(pools))) for _ in range(rng.randrange(200)))
            for _ in range(n)]


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_byte_bpe_matches_library_and_decodes():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    codec = byte_bpe.Codec(path)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(codec.vocabulary)})
    texts = TEXTS + random_texts(200)
    for text, packed in zip(texts, codec.encode(texts), strict=True):
        assert ids_of(packed) == library.encode_ordinary(text)
        assert codec.decode(packed) == text.encode()


def test_full_memory_changes_no_ids(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = random_texts(50)
    want = list(byte_bpe.Codec(path).encode(texts))
    monkeypatch.setattr("tendero.llm.chunks.REMEMBERED", 20)
    monkeypatch.setattr("tendero.llm.chunks.GROUP_CHARS", 100)
    assert list(byte_bpe.Codec(path).encode(texts)) == want


def test_ranks_with_gaps_are_refused(tmp_path):
    (tmp_path / "gap.tiktoken").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="gaps"):
        byte_bpe.read_ranks(str(tmp_path / "gap.tiktoken"))


def test_word_tokenizer_matches_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = TEXTS + random_texts(200)
    own = packing.WordTokenizer(path)
    for text in texts:
        assert ids_of(own.encode(text)) == library.encode(text, add_special_tokens=False).ids


def longest_match(first: set[str], following: set[str], word: str) -> int:
    """Pieces of ``word`` by trying every length, longest first; 0 if none fits."""
    at = pieces = 0
    while at < len(word):
        known = following if at else first
        end = next((e for e in range(len(word), at, -1) if word[at:e] in known), None)
        if end is None:
            return 0
        at, pieces = end, pieces + 1
    return pieces


def test_piece_counts_match_longest_match():
    rng = random.Random(3)
    for _ in range(500):
        first, following = ({"".join(rng.choices("abc", k=rng.randint(1, 5)))
                             for _ in range(rng.randint(1, 8))} for _ in range(2))
        counter = word_pieces.PieceCounter(first, following)
        for _ in range(10):
            word = "".join(rng.choices("abc", k=rng.randint(1, 12)))
            assert counter.count(word) == longest_match(first, following, word)


def spelled_match(vocabulary: set[str], word: str) -> int:
    """Tokens of the marked ``word``, longest piece first, in UTF-8 bytes where no piece fits."""
    word, at, tokens = "▁" + word, 0, 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in vocabulary), None)
        tokens += 1 if end else len(word[at].encode())
        at = end or at + 1
    return tokens


def test_real_vocabulary_spells_every_word():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    vocabulary = {model.id_to_piece(i) for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    counter = word_pieces.piece_counter(path)
    assert counter.count_text("2024") == (1, 5, 0)  # the mark of a word start and four digits
    assert counter.count_text("日本語テスト") == (1, 7, 0)
    assert counter.count_text("\U00020000") == (1, 5, 0)  # no piece: the mark and four bytes
    texts = ["ñandú ñoño ça çedille ßa straße 3,14 12345678", "今天天气很好我们去公园散步吧", "ꙮꙮa ꙮ1"]
    for text in TEXTS + texts + random_texts(200):
        words = word_pieces.WORDS.findall(text)
        assert counter.count_text(text) == (
            len(words), sum(spelled_match(vocabulary, w) for w in words), 0)


def test_byte_pieces_fill_gaps_of_any_vocabulary():
    rng = random.Random(7)
    for _ in range(500):
        first, following = ({"".join(rng.choices("aéb", k=rng.randint(1, 4)))
                             for _ in range(rng.randint(1, 8))} for _ in range(2))
        first |= {""} if rng.random() < 0.5 else set()
        counter = word_pieces.PieceCounter(first, following, byte_pieces=True)
        for _ in range(10):
            word = "".join(rng.choices("aébß", k=rng.randint(1, 12)))
            assert counter.count(word) == spelled_match({"▁" + p for p in first} | following, word)


def test_texts_are_counted_by_word():
    counter = word_pieces.PieceCounter(["un", "a", "."], ["like", "ly"])
    assert counter.count_text("unlikely a. zz\n") == (4, 6, 1)
    assert counter.count_text("") == (0, 0, 0)


def test_plan_fills_every_place_once_and_wastes_little():
    rng = random.Random(1)
    for capacity in (10, 64, 500):
        lengths = [min(capacity, int(rng.paretovariate(0.8) * capacity / 40) + 1) for _ in range(3000)]
        plan = packing.plan_runs(Counter(lengths), capacity)
        used: dict[int, list[tuple[int, int]]] = {}
        for run in plan.itertuples():
            for n in range(run.pieces):
                used.setdefault(run.sequence + n // run.each, []).append(
                    (run.offset + n % run.each * run.length, run.length))
        assert sum(map(len, used.values())) == len(lengths)
        for places in used.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= capacity
        # best-fit decreasing done one piece at a time
        gaps: list[int] = []
        for length in sorted(lengths, reverse=True):
            fitting = [g for g in gaps if g >= length]
            if fitting:
                gaps.remove(min(fitting))
            gaps.append((min(fitting) if fitting else capacity) - length)
        assert len(used) <= len(gaps) * 1.01 + 1
