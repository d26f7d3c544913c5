"""Find credentials in texts with a trigram index.

Most rules contain fixed letters, so a text can match only if it holds certain three-letter sequences.
For each rule a Boolean query over such trigrams is derived from its pattern; the index lists, for
every trigram that any query names, the documents that hold it.  Combining these lists leaves few
candidates for the pattern itself.  Rules without fixed letters look at every text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import keep_table


@dataclass(frozen=True)
class Rule:
    """A pattern in the syntax common to Java and Python.

    Matches are leftmost and don't overlap.  A match counts if its ``group`` has ``least``
    characters; one that doesn't is passed over as a whole.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: A private key from its first line to its last.  Where the last line is missing, the key's lines are those
#: of nothing but base64 characters, after headers of its own.  Line ends may be escaped, as in JSON.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
    r"|(?:(?:[\s>]|\\[nr])*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    r"(?:(?:[\s>]|\\[nr])*+(?:[A-Za-z0-9+/]{32,}+={0,2}|[A-Za-z0-9+/]++={0,2}(?=[\x20\t]*+(?:[\r\n\\\"'<]|$))))*+)"
)

#: Kinds in the order in which findings at the same place are listed.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}+"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("hosting_token", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}+"),
    Rule("chat_token", r"(?:xoxb|xoxp|xoxa|xoxr)-[A-Za-z0-9-]{10,}+"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+"),
)

_MOST_WORDS = 64
_COMMON_LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
_RUN = 512


def _all_of(parts: list):
    """Conjunction; None stands for a query that every text meets."""
    parts = list(dict.fromkeys(p for p in parts if p is not None))
    return None if not parts else parts[0] if len(parts) == 1 else ("and", *parts)


def _rarity(trigram: str) -> int:
    """Higher for trigrams that are rarer in prose; signs and digits are as rare as the rarest letters."""
    return sum(_COMMON_LETTERS.find(c) % (1 + len(_COMMON_LETTERS)) for c in set(trigram))


def _fixed(words: set[str]):
    """Query for texts that contain one of these words.

    A few trigrams of which each word has one stand for all: a shorter condition loses no text, and each
    trigram in the index is looked for in every text.  Shared ones come first, then rare ones.
    """
    if not words or min(map(len, words)) < 3:
        return None
    left, chosen = set(words), []
    while left:
        held = Counter(t for w in left for t in {w[i:i + 3] for i in range(len(w) - 2)})
        chosen.append(max(held, key=lambda t: (held[t], _rarity(t), t)))
        left = {w for w in left if chosen[-1] not in w}
    return chosen[0] if len(chosen) == 1 else ("or", *sorted(chosen))


def _parts(tree) -> tuple[set[str] | None, object]:
    """For a parsed pattern: the words it stands for, if few, and else a query its matches meet."""
    words, found = {""}, []
    for op, value in tree:
        name, own, query = str(op), None, None
        if name == "LITERAL":
            own = {chr(value).lower()}
        elif name == "IN" and len(value) <= 8 and all(str(o) == "LITERAL" for o, _ in value):
            own = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            own, query = _parts(value[-1])
        elif name == "BRANCH":
            each = [_parts(branch) for branch in value[1]]
            if all(w is not None for w, _ in each):
                own = set().union(*(w for w, _ in each))
            else:
                queries = [q if w is None else _fixed(w) for w, q in each]
                query = None if None in queries else ("or", *queries)
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, inner = value
            inner_words, inner_query = _parts(inner)
            if (least, most) == (0, 1) and inner_words is not None:
                own = inner_words | {""}
            elif least:
                query = inner_query if inner_words is None else _fixed(inner_words)
        elif name in ("AT", "ASSERT", "ASSERT_NOT"):
            own = {""}
        joined = {a + b for a, b in product(words, own)} if own is not None and len(words) * len(own) <= _MOST_WORDS else None
        if joined is None:
            found += [_fixed(words), query if own is None else _fixed(own)]
            words = {""}
            continue
        words = joined
    if not found and len(tree) and all(str(op) in ("LITERAL", "IN", "SUBPATTERN", "BRANCH", "MAX_REPEAT", "AT", "ASSERT", "ASSERT_NOT") for op, _ in tree):
        return words, None
    return None, _all_of([*found, _fixed(words)])


def trigram_query(pattern: str):
    """Boolean query, over lower-case trigrams, that every text matching ``pattern`` meets.

    Either a trigram, ``("and", ...)`` or ``("or", ...)`` of queries, or None if the pattern has no
    mandatory trigram.
    """
    words, query = _parts(re._parser.parse(pattern))
    return query if words is None else _fixed(words)


def _trigrams(query) -> set[str]:
    return set() if query is None else {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1:]))


def _holds(query, present: Column) -> Column:
    if isinstance(query, str):
        return F.array_contains(present, query)
    kind, *parts = query
    out = _holds(parts[0], present)
    for p in parts[1:]:
        out = out & _holds(p, present) if kind == "and" else out | _holds(p, present)
    return out


def postings(documents: DataFrame, trigrams: set[str]) -> DataFrame:
    """The index: ``(trigram, doc_id)`` for each of these trigrams and the documents that hold it."""
    text = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in sorted(trigrams)]))
    return documents.select("doc_id", F.explode(held).alias("trigram"))


def candidates(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(doc_id, kinds)``: the rules with a trigram query that a document meets.

    Rows that share an id are listed together, which may add candidates but loses none.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern)) is not None}
    if not queries:
        return documents.select("doc_id", F.array(F.lit("")).alias("kinds")).limit(0)
    index = postings(documents, set().union(*map(_trigrams, queries.values())))
    met = F.array_compact(F.array(*[F.when(_holds(q, F.col("present")), F.lit(k)) for k, q in queries.items()]))
    return (
        index.groupBy("doc_id").agg(F.collect_set("trigram").alias("present"))
        .select("doc_id", met.alias("kinds")).where(F.size("kinds") > 0)
    )


def _matches(text: Column, rule: Rule) -> tuple[Column, Column]:
    """Matched strings, and the strings between them (one more)."""
    return F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.split(text, rule.pattern, -1)


def _counts(match: Column, rule: Rule) -> Column:
    value = F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
    return F.length(value) >= rule.least


def spans(text: Column, rule: Rule) -> Column:
    """Places of a rule's findings in code points, end exclusive: ``array<struct<start, end>>``.

    Places are summed up in runs of matches, so that a text with very many of them stays affordable.
    """
    found, between = _matches(text, rule)
    # the text after the last match has none of its own
    steps = F.zip_with(between, found, lambda gap, m: F.struct(
        F.length(gap).alias("gap"), F.coalesce(F.length(m), F.lit(0)).alias("length"), F.coalesce(_counts(m, rule), F.lit(False)).alias("counts")))
    place = "struct<start:int,end:int>"
    state = f"struct<at:int,found:array<{place}>>"
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{place}>").alias("found")).cast(state)

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + x["length"]
        here = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(x["counts"], F.concat(done["found"], here)).otherwise(done["found"]).alias("found")).cast(state)

    def join(done: Column, run: Column) -> Column:
        moved = F.transform(run["found"], lambda s: F.struct((s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end")))
        return F.struct((done["at"] + run["at"]).alias("at"), F.concat(done["found"], moved).alias("found")).cast(state)

    def runs(every: Column) -> Column:
        first = F.sequence(F.lit(1), F.size(every), F.lit(_RUN))
        return F.transform(first, lambda i: F.aggregate(F.slice(every, i, F.lit(_RUN)), none, step))

    # as an element of an array, the steps are computed once for all runs
    return F.aggregate(F.flatten(F.transform(F.array(steps), runs)), none, join, lambda done: done["found"])


def _with_candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> tuple[DataFrame, dict[str, Column]]:
    """Rows as a struct ``document`` and, for each kind, whether its pattern has to be tried."""
    found = keep_table(candidates(documents, rules), "secret-candidates").select(F.struct("doc_id").alias("key"), "kinds")
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"), F.struct("doc_id").alias("key"))
    tried = {r.kind: F.lit(True) if trigram_query(r.pattern) is None else F.coalesce(F.array_contains("kinds", r.kind), F.lit(False)) for r in rules}
    return rows.join(found, "key", "left"), tried


def scan_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every row of ``documents (doc_id, text)``: ``(doc_id, findings)``.

    ``findings`` is an array of ``(start, kind_no, end, kind)`` in ascending order, ``kind_no`` being
    the rule's place in ``rules``.  A null text has none.  Repeated rows are scanned one by one.
    """
    rows, tried = _with_candidates(documents.select("doc_id", "text"), rules)
    text = F.coalesce(F.col("document.text"), F.lit(""))
    shape = "array<struct<start:int,kind_no:int,end:int,kind:string>>"

    def findings(number: int, rule: Rule) -> Column:
        def named(s: Column) -> Column:
            return F.struct(s["start"].alias("start"), F.lit(number).alias("kind_no"), s["end"].alias("end"), F.lit(rule.kind).alias("kind"))

        return F.when(tried[rule.kind], F.transform(spans(text, rule), named)).otherwise(F.array()).cast(shape)

    each = [findings(i, r) for i, r in enumerate(rules)]
    return rows.select("document.doc_id", F.array_sort(F.concat(*each)).alias("findings"))


def _redacted(text: Column, rule: Rule) -> Column:
    found, between = _matches(text, rule)
    new = F.transform(found, lambda m: F.when(_counts(m, rule), F.lit(f"[{rule.kind}]")).otherwise(m))
    return F.array_join(F.flatten(F.zip_with(between, new, lambda gap, m: F.array(gap, F.coalesce(m, F.lit(""))))), "")


def redact_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same rows and columns, with each finding in ``text`` replaced by its kind in brackets.

    ``n_chars``, if there is one, is brought up to date where the text changed.
    """
    rows, tried = _with_candidates(documents, rules)
    rows = rows.withColumn("_text", F.col("document.text"))
    for r in rules:
        rows = rows.withColumn("_text", F.when(tried[r.kind], _redacted(F.col("_text"), r)).otherwise(F.col("_text")))
    changed = {"text": F.col("_text")}
    if "n_chars" in documents.columns:
        same = F.col("_text").eqNullSafe(F.col("document.text"))
        changed["n_chars"] = F.when(same, F.col("document.n_chars")).otherwise(F.length("_text")).cast(documents.schema["n_chars"].dataType)
    return rows.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in documents.columns])
