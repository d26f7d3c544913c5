import random
import re

import pytest
from pyspark.sql import functions as F

from eventide.llm.license_texts import MENTIONS, TEMPLATES
from eventide.llm.licenses import LicenseFinder, Wordings, find_licenses, words
from eventide.llm.queries import license_scan


def places(text, phrases=MENTIONS):
    """Word numbers at which each phrase stands, by comparing at every word."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    named = [(label, phrase.lower().split()) for label, phrase in phrases]
    return len(found), sorted((i, label) for i in range(len(found)) for label, p in named if found[i:i + len(p)] == p)


def test_matches_are_the_longest_known_sequences():
    random.seed(5)
    for _ in range(200):
        wordings = [[random.choice("abc").encode() for _ in range(random.randint(1, 9))] for _ in range(random.randint(1, 4))]
        known = {(n, e, tuple(w[b:e])) for n, w in enumerate(wordings) for b in range(len(w)) for e in range(b + 1, len(w) + 1)}
        text = [random.choice("abcd").encode() for _ in range(30)]
        tree = Wordings(wordings)
        got = {end: (length, tree.places[state]) for end, length, state in tree.matches(text)}
        for end in range(1, len(text) + 1):
            best = max((n for n in range(1, end + 1) if any(k[2] == tuple(text[end - n:end]) for k in known)), default=0)
            where = sorted({(n, e) for n, e, k in known if k == tuple(text[end - best:end])})
            assert got.get(end, (0, [])) == (best, where)


def test_mentions_equal_a_plain_search():
    random.seed(6)
    parts = ["mit", "MIT", "license", "License,", "apache", "general", "public", "GNU", "the", "x", "é", "mité"]
    finder = LicenseFinder()
    for _ in range(3000):
        text = random.choice([" ", "-", "\n"]).join(random.choices(parts, k=random.randint(0, 12)))
        mentions, _ = finder.find(words(text.encode()))
        assert sorted((start, label) for label, start in mentions) == places(text)[1], text


@pytest.mark.parametrize("label, template", TEMPLATES)
def test_templates_are_found_with_words_changed(label, template):
    text = words(template.encode())
    middle = len(text) // 2
    finder = LicenseFinder()
    for changed in (text, text[:middle] + [b"zzz"] + text[middle:] if len(text) > 20 else text):
        quotes = finder.find([b"so", *changed, b"end"])[1]
        assert any(name == label and start == 1 and end == len(changed) + 1 for name, start, end, _ in quotes)


def test_common_turns_of_phrase_are_no_licence():
    finder = LicenseFinder()
    for text in ("this work is licensed under the terms of our agreement", "subject to the following conditions we agree",
                 "you may not use this file", "licensed under the"):
        assert finder.find(words(text.encode())) == ([], [])


def test_odd_texts(spark):
    texts = [None, "", "  \x00 ", "MIT license", "mit license mit license", "x " * 50_000 + "Apache-License", TEMPLATES[0][1]]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", find_licenses(F.col("text")).alias("f")).collect()
    found = {r.id: r.f for r in rows}
    assert [found[i].n_words for i in range(6)] == [0, 0, 0, 2, 4, 50_002]
    assert [[m.start for m in found[i].mentions] for i in range(6)] == [[], [], [], [0], [0, 2], [50_000]]
    assert found[0].score == 0 < found[3].score < found[6].score < 1


def test_scan_of_all_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = license_scan(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        n, found = places(texts[r.doc_id])
        names = sorted({label for _, label in found})
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            n, len(found), found[0][0] if found else None, found[-1][0] if found else None, ",".join(names))
        assert set(names) <= set(r.labels.split(",")) or not names
    assert sum(r.n_base for r in rows) > 20
