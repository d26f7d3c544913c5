"""Personal data in texts, by weak supervision.

Strict patterns find the base spans, which are always reported.  Looser patterns propose more.  Each
proposed span is judged by simple labelers that may vote for it, against it or abstain: one on its
form, one on word lists, one on the words before it and one on what surrounds it.  No labels are needed:
expectation-maximisation over all votes in the corpus estimates how reliable each labeler is, and the
resulting probabilities train the final classifier of spans.

Votes and features have few possible values, so the corpus is summed up as counts per combination; the
estimates use every span, yet only these counts reach the driver.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from eventide.llm.tables import keep_rows

#: Kinds in the order in which spans are listed.  The first four have strict patterns.
KINDS = ("email", "ip", "card", "phone", "spelled_email", "local_phone", "national_id", "birth_date", "street_address")
BASE_KINDS = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MONTH = "January|February|March|April|May|June|July|August|September|October|November|December"
_WAY = "Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Square|Terrace|Way"
_LOOSE = (
    (4, re.compile(r"(?<![\w.])[A-Za-z0-9._%+-]{1,64} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z0-9-]{1,63}){1,4}")),
    (5, re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])")),
    (6, re.compile(r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")),
    (7, re.compile(
        rf"(?<![\w./-])(?:[0-9]{{1,2}}([./-])[0-9]{{1,2}}\1[12][0-9]{{3}}|[12][0-9]{{3}}-[0-9]{{2}}-[0-9]{{2}}"
        rf"|[0-9]{{1,2}}\.? (?:{_MONTH}) [12][0-9]{{3}}|(?:{_MONTH}) [0-9]{{1,2}}, [12][0-9]{{3}})(?![\w/-])")),
    (8, re.compile(rf"(?<![\w.,-])[0-9]{{1,5}}[a-z]? (?:[A-Z][\w'-]{{1,30}} ){{1,3}}(?:{_WAY})\b\.?")),
)

#: Words that announce each looser kind, and endings or prefixes that real ones have.
CUES = {
    4: ("mail", "contact", "write", "reach"),
    5: ("phone", "call", "tel", "fax", "mobile", "cell"),
    6: ("ssn", "social", "security", "tax", "id"),
    7: ("born", "birth", "birthday", "dob"),
    8: ("live", "lives", "lived", "address", "home", "resid", "deliver", "ship", "moved"),
}
#: Words that tell of something else: dates of texts and events, and numbers of things in a list.
COUNTER_CUES = {
    7: ("updated", "published", "posted", "version", "released", "since", "until", "copyright", "meeting", "due", "on", "retrieved"),
    8: ("chapter", "section", "page", "episode", "top", "photos", "miles", "built", "the"),
}
DOMAIN_ENDINGS = frozenset("com org net edu gov io co uk de fr es it nl eu ch at be info dev app".split())

SPAN = StructType([
    StructField("kind", IntegerType(), False), StructField("start", IntegerType(), False), StructField("end", IntegerType(), False),
    StructField("base", BooleanType(), False), StructField("votes", IntegerType(), False),
])
LABELERS = 4


def _emails(text: str):
    """``[A-Za-z0-9._%+-]+@`` and a domain, looking back from each @ so that long words cost no more."""
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    double = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in double)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the strict patterns' matches that pass their checks, in order."""
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p := x.lstrip("0")) <= 3 and int(p or 0) <= 255 for x in m.groups())]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() < 40 and 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _votes(text: str, kind: int, start: int, end: int) -> int:
    """The labelers' votes, two bits each: 0 abstains, 1 is against, 2 is for."""
    span, before = text[start:end], text[max(0, start - 40):start].lower()
    digits = _digits(span)
    if kind == 4:
        form, known = 2 if re.search(r"[\[(]", span) else 1, 2 if re.split(r"[^A-Za-z]+", span.rstrip(")] "))[-1].lower() in DOMAIN_ENDINGS else 1
    elif kind == 5:
        form, known = 2 if span[0] == "(" or len(set(re.findall(r"[ .-]", span))) == 1 else 1, 1 if digits[0] in "01" or digits[3] in "01" else 2
    elif kind == 7:
        years = re.findall("[12][0-9]{3}", span)
        rest = [int(n) for n in re.findall("[0-9]+", span.replace(years[-1], "", 1))]
        # a day and, unless it is written out, a month; and a year in which someone alive may have been born
        form, known = 2 if rest and min(rest) >= 1 and max(rest) <= 31 and (len(rest) < 2 or min(rest) <= 12) else 1, 2 if "1915" <= years[-1] <= "2012" else 1
    elif kind == 8:
        # an address is where something is or goes to, or a town, postal code or flat follows
        goes = re.search(r"(?:\b(?:at|to|from|near)|[:,(])\s*$", before)
        follows = re.match(r",? (?:[A-Z][\w'-]+,? )*(?:[A-Z]{2} )?[0-9]{4,5}\b|, (?:[A-Z]|apt|flat)", text[end:end + 30])
        form, known = 2 if goes or follows else 1 if re.search(r"\w\s*$", before) else 0, 1 if int(re.match("[0-9]+", span)[0]) == 0 else 2
    else:
        form, known = 1 if len(set(digits)) < 3 else 2, 1 if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" or digits[5:] == "0000" else 2
    near = before[-25:]
    cue = 2 if any(re.search(rf"\b{c}", before) for c in CUES[kind]) else 1 if any(re.search(rf"\b{c}\b", near) for c in COUNTER_CUES.get(kind, ())) else 0
    beside = text[max(0, start - 2):start].strip() + text[end:end + 2].strip()
    around = 1 if re.search(r"[0-9/=#_*]", beside) else 2 if not beside or beside[0] in ".,;:()\"'" else 0
    return form | known << 2 | cue << 4 | around << 6


def find_spans(text: str | None) -> list[tuple[int, int, int, bool, int]]:
    """Base spans and proposed ones: ``(kind, start, end, base, votes)``.  Proposals don't overlap base spans."""
    if not text:
        return []
    base = base_spans(text)
    out = [(*s, True, 0) for s in base]
    starts = sorted(s for _, s, _ in base)
    # how far the base spans reach that begin before each place
    reach = [0, *accumulate((e for _, _, e in sorted(base, key=lambda s: s[1])), max)]
    for kind, pattern in _LOOSE:
        if kind == 4 and not re.search(r"[\[(](?:at|AT)[\])]", text):
            continue
        for m in pattern.finditer(text):
            a, b = m.span()
            if reach[bisect_left(starts, b)] <= a:
                out.append((kind, a, b, False, _votes(text, kind, a, b)))
    return out


def _vote_table(codes: np.ndarray) -> np.ndarray:
    return (codes[:, None] >> (2 * np.arange(LABELERS))) & 3


def reliabilities(codes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a span with each combination of votes is personal data.

    Two classes are assumed, in which labelers vote independently.  Starting from the majority, each
    round estimates how often each labeler casts each vote in either class, and from that the classes.
    """
    votes = _vote_table(codes)
    true = 1 / (1 + np.exp(-((votes == 2).sum(1) - (votes == 1).sum(1)).astype(float)))
    for _ in range(rounds):
        log = []
        for share in (true, 1 - true):
            weight = counts * share
            rates = np.array([[weight[votes[:, i] == v].sum() + 1 for v in range(3)] for i in range(LABELERS)])
            rates /= rates.sum(1, keepdims=True)
            log.append(np.log(weight.sum() + 1) + np.log(rates[np.arange(LABELERS), votes]).sum(1))
        true = 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
    return true


def train_spans(found: DataFrame, steps: int = 200) -> list[int]:
    """Train the span classifier on all proposals in ``found (spans)``; returns the codes it accepts.

    A code is a kind and its votes.  The classifier is logistic in each labeler's vote on each kind,
    and learns from the probabilities that the labelers' votes imply.
    """
    code = F.expr("transform(filter(spans, s -> not s.base), s -> s.kind * 256 + s.votes)")
    seen = found.select(F.explode(code).alias("code")).groupBy("code").count().toPandas()  # at most 256 rows per kind
    if seen.empty:
        return []
    codes, counts = seen["code"].to_numpy(np.int64), seen["count"].to_numpy(float)
    kind, votes = codes >> 8, codes & 255
    true = np.zeros(len(codes))
    for k in np.unique(kind):
        true[kind == k] = reliabilities(votes[kind == k], counts[kind == k])
    table = _vote_table(votes)
    features = np.hstack([np.ones((len(codes), 1)), table == 2, table == 1])
    # labelers know some kinds better than others
    x = ((kind[:, None] == np.arange(len(KINDS)))[:, :, None] * features[:, None, :]).reshape(len(codes), -1)
    share, w = counts / counts.sum(), np.zeros(x.shape[1])
    for _ in range(steps):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        slope = x.T @ (share * (true - p)) - 1e-4 * w
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += step * min(1.0, 2 / (np.linalg.norm(step) + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return [int(c) for c, s in zip(codes, x @ w) if s > 0]


def personal_data(documents: DataFrame) -> DataFrame:
    """Spans of every row of ``documents (doc_id, text)``: ``(doc_id, spans)``.

    ``spans`` is an array of ``(kind, start, end, base, votes)``, by kind as in ``KINDS`` and then by
    start, in code points with the end exclusive.  Null and empty texts have none.
    """
    @F.pandas_udf(ArrayType(SPAN))
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(find_spans)

    found = keep_rows(documents.select("doc_id", spans("text").alias("spans")))
    accepted = train_spans(found)

    def stays(s: Column) -> Column:
        return s["base"] | (s["kind"] * 256 + s["votes"]).isin(*accepted) if accepted else s["base"]

    return found.select("doc_id", F.array_sort(F.filter("spans", stays)).alias("spans"))
