import random
from collections import Counter
from itertools import chain

from brute import components, simhash as plain_simhash
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.simhash import drop_near_duplicates, near_duplicates, near_fingerprints, position_groups, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, fingerprint string, row string"


def made_up_texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgé", k=5)) for _ in range(300)]
    long = [" ".join(draw.choices(words, k=400)) for _ in range(4)]
    texts = long + [long[0], long[0].upper(), long[1] + " tail", long[2].replace(long[2].split()[7], "x", 1)]
    return texts + ["", None, " \t\r\n", "one", "ONE", "one two", "a b c d e", "a b c d", "ÉÀ x y z", "word " * 30_000]


def test_fingerprints_match_the_plain_version():
    for t in made_up_texts()[:-1]:
        assert simhash(t.encode() if t is not None else None) % 2**64 == plain_simhash(t)


def test_any_agreeing_positions_contain_an_indexed_group():
    from itertools import combinations
    for bits in range(1, 8):
        groups = position_groups(bits)
        assert all(any(set(g) <= set(c) for g in groups) for c in combinations(range(8), 8 - bits))


def test_near_fingerprints_find_every_close_pair(spark):
    draw = random.Random(5)
    base = [draw.getrandbits(64) for _ in range(60)]
    values = set(base)
    for v in base:
        for flips in (1, 3, 4, 5, 6):
            values.add(v ^ sum(1 << b for b in draw.sample(range(64), flips)))
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4}
    for rows in (1 << 14, 5):
        got = {(r.a, r.b) for r in near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), bucket_rows=rows).collect()}
        assert components(signed, got) == components(signed, want) and len(want) > 100


def test_a_large_cluster_gives_few_links(spark):
    draw = random.Random(6)
    values = {0} | {sum(1 << b for b in draw.sample(range(64), k)) for k in (1, 2, 2, 2) for _ in range(700)}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for rows in (1 << 14, 300):
        links = [tuple(r) for r in near_fingerprints(frame, bucket_rows=rows).collect()]
        assert set(components(signed, links).values()) == {min(signed)}
        if rows > len(signed):
            assert len(links) < len(signed) * len(position_groups(4))
            assert max(Counter(chain(*links)).values()) < 10 * len(position_groups(4))


def test_components_of_chains_stars_and_strays(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, None), (301, 300), (301, 300)]
    got = {r.node: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and b is not None and a != b]
    assert got == components({n for e in real for n in e}, real)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_of_documents_match_brute_force(spark):
    rows = [(i, t) for i, t in enumerate(made_up_texts())] + [(3, made_up_texts()[3]), (None, "stray text without id"), (None, "one")]
    got = sorted((r.doc_id is None, r.doc_id or 0, r.component_id is None, r.component_id or 0)
                 for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    prints = [(i, plain_simhash(t)) for i, t in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a) if (prints[a][1] ^ prints[b][1]).bit_count() <= 4]
    root = components(range(len(rows)), links)
    first = {}
    for n, (i, _) in enumerate(prints):
        if i is not None:
            first[root[n]] = min(i, first.get(root[n], i))
    want = sorted((i is None, i or 0, first.get(root[n]) is None, first.get(root[n]) or 0) for n, (i, _) in enumerate(prints))
    assert got == want


def test_one_row_of_each_component_stays(spark):
    rows = [(i, t, "en", "s", 1, "own", None) for i, t in enumerate(made_up_texts())]
    rows += [rows[0], rows[0], (None, "stray text without id here", None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.schema.simpleString() == docs.schema.simpleString()
    groups = near_duplicates(docs)
    assert kept.count() == groups.select(F.struct("component_id")).distinct().count()
    assert drop_near_duplicates(docs.limit(0)).count() == 0
    assert near_duplicates(docs.limit(0)).count() == 0


def test_unrelated_texts_stay_whatever_their_ids(spark):
    draw = random.Random(8)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(9)]
    ids = [None, None, None, None, 5, 5, 5, 6, 7]
    rows = [*zip(ids, texts), (None, texts[0]), (5, texts[4]), (8, texts[1]), (9, texts[5].upper())]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert {r.doc_id for r in kept if r.text == texts[1]} == {8}
