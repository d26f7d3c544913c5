import random

import numpy as np
from brute import personal as plain_personal

from eventide.llm.personal import KINDS, base_spans, find_spans, personal_data, reliabilities

# All addresses and numbers here are made up for the test.
TEXTS = [
    None, "", "a@b.c_d@e.f@g.h", "x@y.com, é😀 me.you+1@mail-1.example.org.", "@a.b a@ a@b a@b. @@x@y.z", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.0004",
    "4539 1488 0343 6467 and 4539148803436467 4539148803436468", "+1 (974) 555-3436 +49 30 1234 +1+2+3 +123", "1" * 5000 + ".2.3.4", "a" * 50_000 + "@b.cd",
]


def test_base_spans_match_the_plain_patterns():
    draw = random.Random(4)
    parts = ["a", "b.c", "@", ".", "-", " ", "1", "25", "4539148803436467", "+1 (555) 010-9999", "(", ")", "+", "é", "_", "10.0.0.1", "\n"]
    for t in TEXTS[:-2] + ["".join(draw.choices(parts, k=25)) for _ in range(3000)]:
        assert base_spans(t or "") == plain_personal(t), t
    assert [k for k, *_ in base_spans(TEXTS[-1])] == [0] and base_spans(TEXTS[-2]) == []


def test_long_runs_take_no_longer_than_their_length():
    assert base_spans("1" * 300_000 + " " + "a." * 200_000 + "+1" * 100_000) == []


def test_proposals_beside_and_inside_base_spans():
    text = "+1 212 555 0100, 212 555 0101 "
    found = find_spans(text * 20_000)
    assert len(found) == 40_000
    assert [s[:4] for s in found if s[1] < 2 * len(text)] == [(3, 0, 15, True), (3, 30, 45, True), (5, 17, 29, False), (5, 47, 59, False)]


def test_reliable_labelers_outweigh_an_unreliable_one():
    draw = np.random.default_rng(1)
    real = draw.random(20_000) < 0.4
    votes = [np.where(draw.random(20_000) < right, real, ~real) for right in (0.95, 0.9, 0.9, 0.5)]
    codes, where, counts = np.unique(sum((v + 1) << 2 * i for i, v in enumerate(votes)), return_inverse=True, return_counts=True)
    assert ((reliabilities(codes, counts.astype(float))[where] > 0.5) == real).mean() > 0.95


def test_added_spans_and_odd_rows(spark):
    told = [(i, f"Please call our phone (212) 555-{1000 + i} now, or write by mail: me{i} [at] site.org today.", "x") for i in range(40)]
    codes = [(100 + i, f"part 212-055-{1000 + i}/7 of the list #{i}", None) for i in range(40)]
    odd = [(500 + i, t, None) for i, t in enumerate(TEXTS)] + [(None, "a@b.cd", None), (1, told[1][1], None)]
    rows = personal_data(spark.createDataFrame(told + codes + odd, "doc_id long, text string, spans string")).collect()
    assert len(rows) == 92
    kinds = {r.doc_id: [KINDS[s.kind] for s in r.spans] for r in rows}
    assert all(kinds[i] == ["spelled_email", "local_phone"] for i in range(40)) and not any(kinds[100 + i] for i in range(40))
    for i, t in enumerate(TEXTS[:-2]):
        assert [tuple(s)[:3] for r in rows if r.doc_id == 500 + i for s in r.spans if s.base] == plain_personal(t)
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert not [s for s in find_spans("nothing to see here, 12 of 34") if s]


def labelled(count, seed=2):
    """Sentences made up for the test, with the birth date or address in them, if it is one."""
    draw = random.Random(seed)
    months = ["January", "March", "May", "August", "December"]
    names = ["Oak", "Mill", "High", "King's", "Station", "Long Hill"]
    for i in range(count):
        year, day, month = draw.randint(1930, 2011), draw.randint(1, 28), draw.randint(1, 12)
        born = draw.choice([f"{day}.{month}.{year}", f"{year}-{month:02}-{day:02}", f"{day} {draw.choice(months)} {year}", f"{draw.choice(months)} {day}, {year}"])
        late = draw.choice([f"{day}/{month}/{year + 20}", f"{year}-{month:02}-{day:02}", f"{draw.choice(months)} {day}, {draw.randint(2013, 2024)}"])
        place = f"{draw.randint(1, 400)} {draw.choice(names)} {draw.choice(['Street', 'Road', 'Ave', 'Lane'])}"
        yield from [
            (draw.choice(["She was born {}.", "Date of birth: {}", "DOB {} as stated", "His birthday is {}, he said."]), born, True),
            (draw.choice(["Last updated {}.", "Posted on {} by staff", "The meeting of {} was short.", "Version of {}", "Retrieved {}."]), late, False),
            (draw.choice(["He lives at {}, Springfield.", "Home address: {}, 12345", "Please deliver to {}, Apt 4.", "We moved to {} in spring."]), place, True),
            (draw.choice(["See page {} for more", "In chapter {} is described.", "The top {} photos"]), place, False),
        ]


def test_birth_dates_and_addresses_are_told_from_other_dates_and_numbers(spark):
    rows = [(i, text.format(value), value, real) for i, (text, value, real) in enumerate(labelled(500))]
    found = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")).collect()}
    hits = [(bool([s for s in found[i] if text[s.start:s.end].rstrip(".") == value]), real) for i, text, value, real in rows]
    for kind in (0, 2):
        own = hits[kind::4] + hits[kind + 1::4]
        right = sum(hit and real for hit, real in own)
        assert right >= 0.9 * sum(hit for hit, _ in own) and right >= 0.9 * sum(real for _, real in own)
