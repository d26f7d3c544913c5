"""Mend conversations with the fewest changes.

A sound conversation is a system turn, if there is one, and then user and assistant in turn, ending with
the assistant.  A conversation is summed up as a signature, one letter per turn for its role and fault.
Many conversations end alike, so signatures share their endings in an automaton: a node stands for one
ending, and what it costs to mend it, for each state of the grammar, is worked out once for all
conversations that end that way.  Signatures are sorted from their last letter on, so each node is needed
for one stretch of them only and memory stays within the longest signature.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import WORD, keep_table

#: States of the grammar: at the start, after a system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: ("u", _USER), _SYSTEM: ("u", _USER), _USER: ("a", _ASSISTANT), _ASSISTANT: ("u", _USER)}
_NAMES = {"u": "user", "a": "assistant"}

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
#: What a turn that breaks off costs if it stays.
TRUNCATED = 5

#: For each grammar state: what mending the rest costs, the first edit and the state after it.
Node = tuple[tuple[int, str, int], ...]


def _with_inserts(moves: list[tuple[float, str, int]]) -> Node:
    """Turns may be added before any other edit; at equal cost the first edit by name wins."""
    for _ in moves:  # no more than one insertion per state makes sense
        for state, (_, after) in _NEXT.items():
            moves[state] = min(moves[state], (moves[after][0] + INSERT, "I", after))
    return tuple(moves)


#: Nothing is left of the conversation: it may end here or has to be completed.
END: Node = _with_inserts([(0, "", _START), (float("inf"), "", 0), (float("inf"), "", 0), (0, "", _ASSISTANT)])


def node(turn: str, rest: Node) -> Node:
    """The node for an ending that begins with ``turn`` and goes on as ``rest``.

    ``turn`` is a role's first letter, in upper case if the turn is truncated, ``o`` for other roles or
    ``x`` if the turn must go.
    """
    role, moves = turn.lower(), []
    stays = TRUNCATED if turn != role else 0
    for state in range(4):
        wanted, after = _NEXT[state]
        edits = [(rest[state][0] + DELETE, "D", state)]
        if role != "x":
            edits.append((rest[after][0] + stays + (KEEP if role == wanted else REROLE), "K" if role == wanted else "R", after))
        if role == "s" and state == _START:
            edits.append((rest[_SYSTEM][0] + stays + KEEP, "K", _SYSTEM))
        moves.append(min(edits))
    return _with_inserts(moves)


def edits(nodes: list[Node]) -> tuple[int, str]:
    """Cost and edits of a conversation whose endings, the shortest (``END``) first, are ``nodes``."""
    state, audit, left = _START, [], len(nodes) - 1
    while True:
        _, edit, state = nodes[left][state]
        if not edit:
            return int(nodes[-1][_START][0]), "".join(audit)
        audit.append(edit)
        left -= edit != "I"


def plans(signatures: DataFrame) -> DataFrame:
    """``(signature, cost, audit)`` for each distinct one of ``signatures (signature)``.

    ``audit`` has a letter for each edit: K keeps a turn, R gives it the other role, D deletes it and
    I inserts an empty one.
    """
    def planned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, before = [END], ""
        for batch in batches:
            out = []
            for signature in batch["signature"]:
                back = signature[::-1]
                shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(back, before)))
                del path[shared + 1:]
                for turn in back[shared:]:
                    path.append(node(turn, path[-1]))
                before = back
                out.append((signature, *edits(path)))
            yield pd.DataFrame(out, columns=["signature", "cost", "audit"])

    back = F.reverse("signature")
    ordered = signatures.select("signature").distinct().repartitionByRange(back).sortWithinPartitions(back)
    return ordered.mapInPandas(planned, "signature string, cost long, audit string")


def _signature(turns: pa.Array) -> pa.Array:
    out = []
    for conversation in turns.to_pylist():
        seen, letters, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        for turn in conversation:
            fault = "duplicate" if turn["fault"] != "blank" and turn["digest"] in seen else turn["fault"]
            seen.add(turn["digest"])
            if fault:
                counts[fault] += 1
            letters.append("x" if fault in ("blank", "duplicate") else turn["role"].upper() if fault else turn["role"])
        roles = [t["role"] for t in conversation]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        out.append({"signature": "".join(letters), **counts, "illegal": illegal})
    return pa.array(out, pa.struct([("signature", pa.string()), *((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal"))]))


def _mended(turns: pa.Array, audits: pa.Array) -> pa.Array:
    """Turns after the edits."""
    out = []
    for conversation, audit in zip(turns.to_pylist(), audits.to_pylist()):
        state, rest, mended = _START, iter(conversation), []
        for edit in audit:
            turn = {"role": None, "text": ""} if edit == "I" else next(rest)
            if edit == "D":
                continue
            if edit == "K" and turn["role"][:1] == "s":
                state, role = _SYSTEM, turn["role"]
            else:
                letter, state = _NEXT[state]
                role = turn["role"] if edit == "K" else _NAMES[letter]
            mended.append({"role": role, "text": turn["text"]})
        out.append(mended)
    return pa.array(out, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and mended turns of each conversation in ``turns (conv_id, turn, role, text)``.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated``, turns by their first fault (no visible character, role and text seen
    earlier in the conversation, last visible character no full stop, exclamation or question mark);
    ``illegal``, neighbours whose roles may not follow each other; ``cost`` and ``audit`` of the edits; and
    ``repaired``, an array of ``(role, text)``.

    Turns are taken by number, those without one first, and at equal numbers in an order that is the same
    in each run.  A null role or text counts as a blank.  ``conversations (conv_id)`` lists ones to
    report even if none of their turns is there.  A conversation's turns meet in one task; faults and
    edits are worked out from a few bytes per turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    number = F.col("turn").cast("long")
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))
    initial = F.substring(role, 1, 1)
    fault = F.when(~F.rlike(text, F.lit(WORD)), "blank").when(~F.rlike(text, F.lit(r"[.!?][\x20\x09-\x0D]*+\z")), "truncated").otherwise("")
    brief = F.struct(number.alias("turn"), digest.alias("digest"), F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("role"), fault.alias("fault"))
    whole = F.struct(number.alias("turn"), digest.alias("digest"), role.alias("role"), text.alias("text"))

    short = turns.select("conv_id", brief.alias("turn"))
    if conversations is not None:
        short = short.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    found = short.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    numbers = F.array_compact(F.array_distinct("turns.turn"))
    missing = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    signed = F.arrow_udf(_signature, "struct<signature: string, blank: long, duplicate: long, truncated: long, illegal: long>")
    # the few bytes per conversation are written, so that their real size decides how they are joined
    signatures = keep_table(found.select("conv_id", missing.alias("gaps"), signed("turns").alias("found")).select("conv_id", "gaps", "found.*"), "signatures")
    planned = signatures.join(keep_table(plans(signatures), "plans"), "signature")
    report = F.struct("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    mend = F.arrow_udf(_mended, "array<struct<role: string, text: string>>")
    both = turns.select("conv_id", whole.alias("turn")).unionByName(planned.select("conv_id", report.alias("report")), allowMissingColumns=True)
    together = both.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"), F.first("report", ignorenulls=True).alias("report"))
    return together.select("conv_id", "report.*", mend(F.col("turns"), F.col("report.audit")).alias("repaired"))
