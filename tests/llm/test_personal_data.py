"""Personal data against the plain expressions. All persons, numbers and addresses here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from sunledger.llm import personal_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text: str) -> str:
    spans = []
    for i, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and pd_.luhn(m[0]), "phone": 9 <= len(digits) <= 15,
            }[kind]
            if valid:
                spans.append((m.start(), i, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for *_, s in sorted(spans))


def test_certain_kinds_equal_the_plain_expressions(spark, tmp_path):
    dice = random.Random(8)
    bits = ["a.b", "@", "x-1.", "c", ".", "_", "é", " ", "10.", "255", "300", "4111111111111111", "-", "+44 20", " (0)", "79927398713", "+", "\n", "5500 0000 0000 0004"]
    texts = ["".join(dice.choices(bits, k=40)) for _ in range(1500)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in pd_.document_personal_data(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        expected = _plain(text or "")
        assert rows[i]["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest(), text
        assert [rows[i][f"n_{k}"] for k in PLAIN] == [expected.count(f"{k}:") for k in PLAIN]
        assert set(filter(None, expected.split(","))) <= set(rows[i]["spans"].split(","))


@pytest.mark.parametrize("text, kinds", [
    ("Please pay to GB82 WEST 1234 5698 7654 32 today", ["iban"]),
    ("Please pay to GB83 WEST 1234 5698 7654 32 today", []),
    ("Her SSN is 078-05-1120.", ["tax_number"]),
    ("Order 078-05-1120 has left.", []),
    ("Call 020 7946 0958 after noon", ["local_phone"]),
    ("Part 020 7946 0958 is sold out", []),
    ("born on 1971-03-09 in Bath", ["birth_date"]),
    ("updated on 1971-03-09", []),
])
def test_checksums_and_nearby_words_decide(text, kinds):
    assert [kind for *_, kind, _ in pd_.personal_spans(text)] == kinds


def test_words_nearby_change_the_score():
    score = lambda text: pd_.personal_spans(text)[0][3]
    assert score("version 10.2.3.4") < score("see 10.2.3.4") < score("IP 10.2.3.4")


def test_time_is_linear_in_the_length():
    n = 1_000_000
    started = time.monotonic()
    for text in ("a" * n + "@", "1" * n, "1." * (n // 2), "+1(" * (n // 3), "a@b.c " * (n // 6), "A1 " * (n // 3)):
        pd_.personal_spans(text)
    assert time.monotonic() - started < 60
