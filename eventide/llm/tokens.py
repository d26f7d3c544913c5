"""Token ids of whole texts with a public byte-pair vocabulary."""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the vocabulary's texts are split before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_VERY_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0  -     　]{10000,}")


@lru_cache(maxsize=4)
def _encoding(folder: str, vocabulary: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, f"{vocabulary}.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    with open(os.path.join(folder, f"{vocabulary}.json"), encoding="utf-8") as f:
        added = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
    return tiktoken.Encoding(vocabulary, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


class Tokenizer:
    """Encodes texts as little-endian unsigned 32-bit ids.

    ``folder`` holds the vocabulary's rank file and its description.  Tokens that the description adds, such
    as ``<|endoftext|>``, have ids of their own wherever their names stand in a text.
    """

    def __init__(self, folder: str, vocabulary: str = "byte_bpe_50k"):
        self._encoding = _encoding(folder, vocabulary)

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, "<u4")
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
        except ValueError:  # the split pattern gives up on very long white space
            run = _VERY_LONG_SPACE.search(text)
            if not run:
                raise
        # all of the run but its last character, which goes with what follows, is encoded as one piece
        end = run.end() - (run.end() < len(text))
        space = np.array(self._encoding._encode_single_piece(text[run.start():end]), dtype="<u4")
        return np.concatenate([self.encode(text[:run.start()]), space, self.encode(text[end:])])


def token_count(text: Column, folder: str) -> Column:
    """Tokens of each text; 0 for null."""
    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        tokenizer = Tokenizer(folder)
        return pa.array([len(tokenizer.encode(t)) for t in texts.to_pylist()], pa.int64())

    return counted(text)
