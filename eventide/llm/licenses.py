"""Licences that texts name or quote, found with a suffix automaton of licence wordings.

The automaton holds every sequence of words that occurs in any wording.  A text's words are fed to it one
by one; at each word it knows the longest sequence ending there that some wording contains (the matching
statistics), without ever looking back in the text.  Where such a sequence can't be extended and is long
enough, it is placed in the wordings that contain it; pieces of one wording that follow each other in the
text, with few words between them, are chained into one quoted span.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.llm.license_texts import MENTIONS, TEMPLATES

#: Lower-case letters, digits and everything beyond ASCII belong to words.
_WORDS = bytes(b if chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
FOUND = ("struct<n_words: long, mentions: array<struct<label: string, start: long>>, "
         "quotes: array<struct<label: string, start: long, end: long, words: long>>, score: double>")


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


class Wordings:
    """Suffix automaton over several wordings, each a list of words.

    For a state, ``step`` leads on by one word, ``link`` to the state of the longest ending that has more
    occurrences, ``size`` is its longest sequence and ``places`` says where that ends: ``(wording, words
    before the end)``.
    """

    def __init__(self, wordings: Sequence[list[bytes]]):
        self.wordings = wordings
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        ends: list[list[tuple[int, int]]] = [[]]
        for number, wording in enumerate(wordings):
            last = 0
            for i, word in enumerate(wording):
                last = self._extend(last, word, ends)
                ends[last].append((number, i + 1))
        # a sequence occurs wherever a longer one occurs that it ends
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            ends[self.link[state]] += ends[state]
        self.places = [sorted(set(e)) for e in ends]

    def _state(self, size: int, step: dict[bytes, int], link: int, ends: list) -> int:
        self.size.append(size)
        self.step.append(step)
        self.link.append(link)
        ends.append([])
        return len(self.size) - 1

    def _split(self, state: int, word: bytes, ends: list) -> int:
        """The state for ``state``'s longest sequence and ``word``, made apart from longer ones if need be."""
        target = self.step[state][word]
        if self.size[target] == self.size[state] + 1:
            return target
        copy = self._state(self.size[state] + 1, dict(self.step[target]), self.link[target], ends)
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes, ends: list) -> int:
        if word in self.step[last]:  # an earlier wording has this sequence
            return self._split(last, word, ends)
        new = self._state(self.size[last] + 1, {}, 0, ends)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, ends)
        return new

    def matches(self, text: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """``(end, length, state)`` for each place of ``text`` where the longest known sequence ends, if not empty."""
        step, link, size = self.step, self.link, self.size
        begin, known = step[0], 0
        state = 0
        for i, word in enumerate(text, 1):
            if not state:
                if word in begin:
                    state, known = begin[word], 1
                    yield i, 1, state
                continue
            while state and word not in step[state]:
                state = link[state]
                known = size[state]
            if word in step[state]:
                state = step[state][word]
                known += 1
                yield i, known, state


class LicenseFinder:
    """Finds mentions and quotes of licences; see :func:`find_licenses` for the rules."""

    def __init__(self, mentions=MENTIONS, templates=TEMPLATES, least: int = 4, enough: int = 8, gap: int = 4):
        self.labels = [label for label, _ in (*mentions, *templates)]
        self.wordings = Wordings([words(text.encode()) for _, text in (*mentions, *templates)])
        self.phrases, self.least, self.enough, self.gap = len(mentions), least, enough, gap
        sizes = list(map(len, self.wordings.wordings))
        # phrases that are among a state's sequences, with their length, and then those that end one of them
        self.named = [[
            (n, sizes[n]) for n, end in places if n < self.phrases and end == sizes[n] and self.wordings.size[link] < end <= size
        ] if size else [] for places, size, link in zip(self.wordings.places, self.wordings.size, self.wordings.link)]
        for state in sorted(range(1, len(self.named)), key=self.wordings.size.__getitem__):
            self.named[state] = sorted({*self.named[state], *self.named[self.wordings.link[state]]})

    def find(self, text: list[bytes]) -> tuple[list[tuple], list[tuple]]:
        """Mentions ``(label, start)`` and quotes ``(label, start, end, words)``, in words from 0, ends exclusive."""
        mentions, pieces, before = [], [], (0, 0, 0)
        for match in self.wordings.matches(text):
            end, length, state = match
            if self.named[state]:
                mentions += [(self.labels[n], end - size) for n, size in self.named[state] if size <= length]
            if before[1] >= self.least and (end != before[0] + 1 or length != before[1] + 1):
                pieces.append(before)
            before = match
        if before[1] >= self.least:
            pieces.append(before)
        return mentions, self._chained(pieces)

    def _chained(self, pieces: list[tuple[int, int, int]]) -> list[tuple]:
        done, open_chains = [], []  # a chain: wording, its words so far, start and end in the text, words matched
        for end, length, state in pieces:
            start = end - length
            still = []
            for chain in open_chains:
                (still if start - chain[3] <= self.gap else done).append(chain)
            new = {}
            for n, at in self.wordings.places[state]:
                if n < self.phrases:
                    continue
                best = (n, at, start, end, length)
                for m, was, begin, until, matched in still:
                    if m == n and was < at and at - length - was <= self.gap:
                        best = max(best, (n, at, begin, end, matched + end - max(start, until)), key=lambda c: c[4])
                new[n, at] = best
            # a chain that was carried on isn't one of its own any more
            carried = {(n, begin) for n, _, begin, _, _ in new.values()}
            open_chains = [c for c in still if (c[0], c[2]) not in carried] + list(new.values())
        quotes = {}
        for n, _, start, end, matched in done + open_chains:
            if matched >= min(self.enough, len(self.wordings.wordings[n])):
                key = self.labels[n], start
                quotes[key] = max(quotes.get(key, (0, 0)), (end, matched))
        return sorted((label, start, *rest) for (label, start), rest in quotes.items())


def find_licenses(text: Column, mentions: Sequence[tuple[str, str]] = MENTIONS, templates: Sequence[tuple[str, str]] = TEMPLATES) -> Column:
    """Licences in each text: ``n_words``, ``mentions``, ``quotes`` and ``score``.

    A mention is a phrase of ``mentions`` word for word.  A quote is a stretch that follows one of
    ``templates``: pieces of 4 words or more, at most 4 words apart, that make up 8 words or the whole of a
    shorter template.  ``score`` rises with the words of the longest of them, from 0 without any
    over 0.5 for two words towards 1.  Null and empty texts have no words and a score of 0.
    """
    finder = LicenseFinder(mentions, templates)
    length = {label_text: len(words(label_text[1].encode())) for label_text in mentions}
    longest = {label: max(n for (other, _), n in length.items() if other == label) for label, _ in mentions}

    @F.arrow_udf(FOUND)
    def found(data: pa.Array) -> pa.Array:
        out = []
        for x in data.to_pylist():
            text = words(x) if x else []
            named, quoted = finder.find(text)
            most = max([longest[label] for label, _ in named] + [q[3] for q in quoted], default=0)
            out.append({
                "n_words": len(text), "mentions": [{"label": a, "start": s} for a, s in named],
                "quotes": [{"label": a, "start": s, "end": e, "words": n} for a, s, e, n in quoted], "score": most / (most + 2)})
        return pa.array(out, pa.struct([
            ("n_words", pa.int64()), ("mentions", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
            ("quotes", pa.list_(pa.struct([("label", pa.string()), *((k, pa.int64()) for k in ("start", "end", "words"))]))),
            ("score", pa.float64())]))

    return found(text.cast("binary"))
