"""The audit against filters that really run one after the other."""

from __future__ import annotations

import random
from itertools import permutations

from sunledger.llm import filter_audit


def _failures(rows):
    first = {}
    for i, _, text in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", i)
    out = {}
    for i, _, text in rows:
        text = text or ""
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        tests = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": first[text] < i,
        }
        out[i] = {name for name, failed in tests.items() if failed}
    return out


def test_audit_equals_filters_that_run_in_turn(spark):
    dice = random.Random(4)
    rows = [(500, None, None), (501, "", "")]
    for i in range(120):
        n = dice.choice([50, 199, 200, 300])
        words = [f"wörd{dice.randint(0, dice.choice([90, 5000]))}" for _ in range(n)]
        text = "\t".join(words) + dice.choice(["", " SHOUT" * 60, " 5 % off"])
        rows += [(i, dice.choice(["web", "book", None]), text)] + [(1000 + i, "web", text)] * (i % 3 == 0)
    good, toxic = {i for i, *_ in rows if i % 2}, {i for i, *_ in rows if i % 5 == 0}
    docs = spark.createDataFrame(rows, "id long, part string, text string")
    labels = spark.createDataFrame([(i, i in good, i in toxic) for i, *_ in rows if i % 7], "id long, good boolean, toxic boolean")
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_audit.audit_filters(docs, labels).collect()}
    fails = _failures(rows)
    assert len(found) == 3 * 600 and len({frozenset(f) for f in fails.values()}) > 10
    for part in ("web", "book", ""):
        mine = [i for i, p, _ in rows if (p or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        expected = {}
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                removed_by[name] += len(gone)
                lost = [sum(i in marked and i % 7 > 0 for i in gone) for marked in (good, toxic)]
                before = sum(name in fails[i] for i in mine) - len(gone)
                expected["".join(order), step] = [len(left), len(gone), before, sum(fails[i] == {name} for i in mine), *lost, name]
        for (order, step), (*counts, name) in expected.items():
            assert found[part, order, step] == (*counts, removed_by[name])
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
