import random
import re
from functools import lru_cache

from eventide.llm.conversations import plans, repair


def cheapest(turns):
    """Cost and least audit of a list of (initial, fault) by trying every edit."""
    @lru_cache(None)
    def best(i, state, added):
        wanted, after = ("a", 3) if state == 2 else ("u", 2)
        options = [(0, "")] if i == len(turns) and state in (0, 3) else []
        if added < 3:
            cost, audit = best(i, after, added + 1)
            options.append((cost + 5, "I" + audit))
        if i < len(turns):
            role, fault = turns[i]
            cost, audit = best(i + 1, state, 0)
            options.append((cost + 2, "D" + audit))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                for edit, price, then in [("K", 0, after)] * (role == wanted) + [("K", 0, 1)] * (role == "s" and state == 0) + [("R", 1, after)]:
                    cost, audit = best(i + 1, then, 0)
                    options.append((cost + price + extra, edit + audit))
        return min(options, default=(10**9, ""))

    return best(0, 0, 0)


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        out.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def test_plans_are_the_cheapest_and_least(spark):
    random.seed(3)
    marks = {"x": ("u", "blank"), **{r: (r, "") for r in "suao"}, **{r.upper(): (r, "truncated") for r in "suao"}}
    signatures = {"".join(random.choices("xsuaoSUAO" if i % 2 else "uas", k=random.randint(0, 8))) for i in range(1500)}
    rows = plans(spark.createDataFrame([(s,) for s in [*signatures, "ua", "ua"]], "signature string")).collect()
    assert len(rows) == len(signatures | {"ua"})
    for r in rows:
        assert (r.cost, r.audit) == cheapest(tuple(marks[c] for c in r.signature)), r


def test_repairs_of_odd_conversations(spark):
    # turns made up for this test
    rows = {
        1: [(0, "user", "Hi."), (1, "assistant", "Hello!")],
        2: [(0, "system", "Be kind."), (1, "user", "And"), (2, "user", "Well?"), (5, "assistant", "So."), (5, "assistant", "So.")],
        3: [(None, None, None), (3, "tool", "Done. \n"), (4, "assistant", "")],
        4: [(0, "assistant", "One."), (1, "", "Two."), (2, "User", "x" * 100_000)],
        5: [(i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(3000)],
    }
    turns = spark.createDataFrame([(c, *t, "extra") for c, ts in rows.items() for t in ts], "conv_id long, turn int, role string, text string, digest string")
    ids = spark.createDataFrame([(i,) for i in [*rows, 9, 9]], "conv_id long")
    got = {r.conv_id: r for r in repair(turns, ids).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 9]
    for i, ts in rows.items():
        clean = [(role or " " if role is None else role, " " if text is None else text) for _, role, text in ts]
        fault = faults(clean)
        initials = [role[:1] if role[:1] in tuple("sua") else "o" for role, _ in clean]
        r = got[i]
        assert [r.blank, r.duplicate, r.truncated] == [fault.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        if i < 5:
            assert (r.cost, r.audit) == cheapest(tuple(zip(initials, fault)))
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in r.repaired))
    assert [got[i].gaps for i in sorted(got)] == [0, 2, 0, 0, 0, 0]
    assert got[5].audit == "K" * 3000 and got[9].repaired == [] and (got[9].cost, got[9].audit) == (0, "")
    assert [tuple(t) for t in got[2].repaired] == [("system", "Be kind."), ("user", "Well?"), ("assistant", "So.")]
    assert repair(turns.limit(0)).count() == 0
