import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from eventide.llm.phrases import compare_with_next, fingerprints, likeness, parse


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghiéñ😀", k=draw.randint(2, 9))) for _ in range(n))


def names(text):
    x, begins = np.array([ord(c) for c in text], np.uint64), np.array([0])
    for _ in range(3):
        x, begins = parse(x, begins)
    return set(x.tolist())


def test_a_shared_passage_has_the_same_phrases_at_any_offset():
    passage = words(1, 300)
    alone = names(passage)
    for offset in range(1, 12):
        both = alone & names(words(offset + 5, 40)[:100 + offset] + passage + words(99, 20))
        assert len(both) > 0.9 * len(alone)
    assert len(alone & names(words(77, 300))) < 0.02 * len(alone)


def test_texts_are_fingerprinted_alike_alone_and_together():
    texts = [words(i, i) for i in range(40)] + ["", None, "a", "aa", "aaaa" * 5000, "ab" * 3000, " ", "\n" * 7, words(3, 20_000)]
    together = fingerprints(texts)
    assert together == [fingerprints([t])[0] for t in texts]
    assert together == fingerprints(texts, block=1000)
    assert all(len(f) == 256 for f in together) and together[40] == together[41] == "." * 256
    assert all(likeness(f, f) == 1 for f in together) and likeness(together[40], together[48]) == 0
    assert fingerprints([]) == [] and fingerprints([None]) == ["." * 256]


def test_likeness_follows_the_shared_part():
    a, b = words(1, 4000), words(2, 4000)
    whole, *mixed = fingerprints([a, *(a[:len(a) * k // 4] + b[:len(a) * (4 - k) // 4] for k in (3, 2, 1, 0))])
    got = [likeness(whole, m) for m in mixed]
    assert np.allclose(got, [0.6, 1 / 3, 1 / 7, 0], atol=0.17) and got == sorted(got, reverse=True)


def test_texts_that_repeat_a_word_are_like_their_beginning():
    for word in ("a ", "so ", "again ", "re-peated, "):
        for n in (400, 401, 403, 1000):
            text = words(n, 60) + word * n + words(n + 1, 60)
            cut = text[:len(text) * 3 // 4] + words(n + 2, 1000)[:len(text) // 4]
            assert likeness(*fingerprints([text, cut])) >= 0.2, (word, n)


def test_neighbours_of_documents_with_odd_ids(spark):
    rows = [(2**60 + 1, "one " * 30), (2**60 + 2, "two " * 9), (None, "none"), (None, None), (5, "five"), (5, "five"), (7, "x" * 9000)]
    edit = lambda a, b: a[:2] + b
    for n in (len(rows), 1, 0):
        table = spark.createDataFrame(rows[:n], "doc_id long, text string").withColumn("fingerprint", F.lit(1))
        got = compare_with_next(table.repartition(3), edit).collect()
        ordered = sorted([(i, t or "") for i, t in rows[:n]], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        want = []
        for (i, a), (_, b) in zip(ordered, ordered[1:] + ordered[:1]):
            p, q, after = fingerprints([a, edit(a, b), b])
            want.append((i, len(a), hashlib.sha256(edit(a, b).encode()).hexdigest(), p, q, likeness(p, q), likeness(p, after)))
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
