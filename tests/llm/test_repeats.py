import hashlib
import random

from pyspark.sql import functions as F

from eventide.llm.queries import periodic_runs
from eventide.llm.repeats import periodic_runs as runs_of
from eventide.llm.repeats import repeated_words


def plain_runs(words, exponent=4, least=6):
    """``(start, length, period)`` by comparing every word with the one each period away."""
    found = {}
    for p in range(1, len(words) // exponent + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(least, exponent * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def kept(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive(count):
    random.seed(4)
    for _ in range(count):
        words = random.choices("abcde"[:random.choice([1, 2, 3, 5])], k=random.choice([0, 1, 5, 8, 13, 40, 90]))
        if words and random.random() < 0.6:
            a = random.randrange(len(words))
            p = 1 + (len(words) - a) // random.randint(3, 10)
            words = [words[i] if i < a else words[a + (i - a) % p] for i in range(len(words))]
        yield words


def test_runs_equal_a_plain_search():
    texts = list(repetitive(3000))
    for exponent, least in ((4, 6), (2, 4), (3, 6)):
        got = repeated_words([" ".join(w).encode() for w in texts], exponent, least, block=700)
        for words, (runs, collapsed) in zip(texts, got, strict=True):
            want = plain_runs(words, exponent, least)
            assert [tuple(r.values()) for r in runs] == want, words
            assert collapsed.decode() == kept(words, want)


def test_long_runs_in_one_text():
    texts = [b"a " * 200_000, b"a b c " * 50_000 + b"d " * 9]
    got = [[tuple(r.values()) for r in runs] for runs, _ in repeated_words(texts)]
    assert got == [[(0, 200_000, 1)], [(0, 150_000, 3), (150_000, 9, 1)]]


def test_report(spark):
    texts = [None, "", " \n ", "é é  é\té é é", "a b a b a b a b c c c c c c c c", "a b c", "a b c"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in periodic_runs(documents).collect():
        words = (texts[r.doc_id] or "").split()
        runs = plain_runs(words)
        best = max(runs, key=lambda x: x[1] / x[2], default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(kept(words, runs).encode()).hexdigest()
    assert documents.limit(0).select(runs_of(F.col("text"))).count() == 0
