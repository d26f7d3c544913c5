import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as PublicTokenizer

from eventide.llm.packing import best_fit_decreasing, cut, fewest_sequences, pack, token_pieces
from eventide.llm.tokens import Tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    None, "", " ", "a", "two  blanks", " lead", "trail ", "tab \t mix \n x", "it's John's", "é ü 😀 ñ", "a b  c \x1c d \x85 e", "<|endoftext|> text", "a <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endoftext", "x<|endoftext|> \n",
    "12 345 6,7", "x" * 300, "\n\n  \n word", "word \n\n word", "中文 字 words", "ab " * 5000, "  " * 700 + "x",
]


@pytest.fixture(scope="module")
def plain():
    t = PublicTokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


def test_ids_match_the_public_tokenizer(plain):
    draw, ours = random.Random(1), Tokenizer(FOLDER)
    texts = TEXTS + ["".join(draw.choices([" ", "\n", "a", "The", "'s", "9", "é", ".", "\t", " "], k=30)) for _ in range(2000)]
    for t in texts:
        assert ours.encode(t).tolist() == plain(t), repr(t)[:80]


def test_very_long_white_space():
    for end in ("", "x", "\n", "\ny"):
        short, long = (Tokenizer(FOLDER).encode("a b" + " " * n + end).tolist() for n in (4096, 4096 * 400))
        assert short[-8:] == long[-8:] and len(long) - len(short) == 4096 * 399


def test_pieces_cover_every_document(spark, plain):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)] + [(None, "a", 7), (3, "a", 7), (2**60 + 1, "big id", 7)]
    got = token_pieces(spark.createDataFrame(rows, "doc_id long, text string, length int"), FOLDER, capacity=64).collect()
    want = []
    for i, t, _ in rows:
        ids = np.array([*plain(t), 0], "<u4")
        want += [(i, k, s, n, zlib.crc32(ids[s:s + n].tobytes())) for k, (s, n) in enumerate(cut(len(ids), 64))]
    assert sorted(map(str, got and [tuple(r) for r in got])) == sorted(map(str, want))


def test_cut():
    assert cut(64, 64) == [(0, 64)] and cut(128, 64) == [(0, 64), (64, 64)] and cut(130, 64) == [(0, 2), (2, 64), (66, 64)]


def test_lower_bound_never_exceeds_the_best_packing():
    draw = np.random.default_rng(2)
    for _ in range(300):
        bins = [np.diff(np.concatenate(([0], np.sort(draw.choice(np.arange(1, 60), draw.integers(0, 5), False)), [60]))) for _ in range(7)]
        lengths = np.concatenate(bins)  # seven full sequences
        assert fewest_sequences(lengths, 60) == 7
        assert fewest_sequences(lengths[draw.random(len(lengths)) < 0.8], 60) <= 7
    assert fewest_sequences(np.array([31] * 9), 60) == 9
    assert fewest_sequences(np.array([21] * 9), 60) == 5


def test_best_fit_takes_the_fullest_sequence_with_room():
    where, offset, filled = best_fit_decreasing(np.array([4, 7, 6, 3, 2]), 10)
    assert filled.tolist() == [10, 10, 2] and where.tolist() == [1, 0, 1, 0, 2] and offset.tolist() == [6, 0, 0, 7, 0]


@pytest.mark.parametrize("n", [0, 1, 3000])
def test_sequences_are_gapless_and_few(spark, n):
    pieces = spark.range(n).select(F.col("id").alias("doc_id"), (F.abs(F.xxhash64("id")) % 100 + 1).alias("length"), F.lit("x").alias("open"))
    rows = pack(pieces.withColumnRenamed("open", "note"), 100, rows_per_partition=1000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(n))
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    assert len(by) <= 1.01 * fewest_sequences(np.array([r.length for r in rows], int), 100) + 1
