"""Finding personal data in texts.

Regular expressions propose spans, validators confirm them, and words nearby
raise or lower a span's score.  E-mail and IP addresses, card numbers and
international phone numbers speak for themselves: once confirmed they are
always reported.  The other kinds need a checksum or a telling word nearby.

Every expression reads a text in linear time, however long its runs of letters
or digits are: a run is tried from its first character only and never given
back.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.common import documents, slices

_ADDRESS = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_ADDRESS_HERE = re.compile(_ADDRESS)
_ADDRESS_AHEAD = re.compile(r"(?<![A-Za-z0-9._%+-])" + _ADDRESS)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses; one may begin right where another ends."""
    at = 0
    while text.find("@", at) >= 0:
        found = (at and _ADDRESS_HERE.match(text, at)) or _ADDRESS_AHEAD.search(text, at)
        if not found:
            return
        yield found.span()
        at = found.end()


def _spans(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (found.span() for found in compiled.finditer(text))


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def luhn(value: str) -> bool:
    """Whether the digits pass the Luhn checksum."""
    digits = [int(d) for d in reversed(_digits(value))]
    return sum(digits[::2] + [2 * d - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def mod97(value: str) -> bool:
    """Whether an account number passes the mod-97 checksum: letters count from 10, the first four characters go last."""
    compact = value.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _octets(value: str) -> bool:
    return all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in value.split("."))


def _tax_number(value: str) -> bool:
    area, group, serial = value.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


class Kind(NamedTuple):
    """A kind of personal data: who proposes spans, who confirms them, the score, and the words that raise or lower it."""

    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    telling: str
    denying: str = "(?!)"
    always: bool = False


KINDS = (
    Kind("email", _addresses, lambda v: True, 0.9, "mail|contact|write", always=True),
    Kind("ip", _spans(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _octets, 0.6, r"\bip\b|address|host", "version|release|section", True),
    Kind("card", _spans(r"[0-9](?:[\x20-]?[0-9])++"), lambda v: 12 <= len(_digits(v)) <= 19 and luhn(v), 0.7, "card|credit|visa|pay", "order|isbn|tracking", True),
    Kind("phone", _spans(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda v: 9 <= len(_digits(v)) <= 15, 0.8, "phone|tel|call|mobile|fax", always=True),
    Kind("iban", _spans(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])"), mod97, 0.9, "iban|account|bank"),
    Kind("tax_number", _spans(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"), _tax_number, 0.4, r"\bssn\b|social security|tax", "order|part|model"),
    Kind("local_phone", _spans(r"(?<![\w+.-])\(?[0-9]{2,5}\)?[\x20./-][0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![\w.-])"), lambda v: len(_digits(v)) >= 8, 0.2, "phone|tel|call|mobile|fax"),
    Kind("birth_date", _spans(r"(?<![\w-])(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![\w-])"), lambda v: True, 0.1, r"\bborn\b|birth|\bdob\b"),
)
_TELLING = {k.name: (re.compile(k.telling, re.I), re.compile(k.denying, re.I)) for k in KINDS}


def _covered(found: list[tuple[int, int, int, float]]) -> tuple[list[int], list[int]]:
    """Where spans start, in order, and how far those up to each start reach."""
    spans = sorted(s[:2] for s in found)
    return [s for s, _ in spans], list(accumulate((e for _, e in spans), max))


def personal_spans(text: str, least: float = 0.5, near: int = 40) -> list[tuple[int, int, str, float]]:
    """(start, end, kind, score) of the personal data in a text, by start and then in the order of ``KINDS``.

    A word of its kind within ``near`` characters before a span adds 0.4 to its
    score, and one that speaks against it takes 0.3.  Kinds that need such help
    are reported from ``least`` on, where no other span lies.
    """
    found: list[tuple[int, int, int, float]] = []
    for i, kind in enumerate(KINDS):
        starts, ends = _covered(found)
        for start, end in kind.propose(text):
            if not kind.confirm(text[start:end]):
                continue
            before = text[max(0, start - near) : start]
            telling, denying = _TELLING[kind.name]
            score = min(1.0, max(0.0, kind.score + 0.4 * bool(telling.search(before)) - 0.3 * bool(denying.search(before))))
            upto = bisect_left(starts, end)
            if kind.always or score >= least and not (upto and ends[upto - 1] > start):
                found.append((start, end, i, round(score, 2)))
    return [(start, end, KINDS[i].name, score) for start, end, i, score in sorted(found, key=lambda s: (s[0], s[2]))]


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """(id, spans) for each row of (id, text): an array of (start, end, kind, score), in code points, end exclusive.

    Whole texts are read; null and empty ones have no spans.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("score", pa.float64())])

    def search(parts):
        for part in slices(parts, "text"):
            rows = [[dict(zip(("start", "end", "kind", "score"), s)) for s in personal_spans(text or "", least)] for text in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(rows, pa.list_(span))], ["id", "spans"])

    return docs.select(F.col("id").cast("long"), "text").mapInArrow(search, "id long, spans array<struct<start:long,end:long,kind:string,score:double>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: how many spans of each certain kind, a digest of those, and all spans."""
    found = find_personal_data(documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text"))
    certain = [kind.name for kind in KINDS if kind.always]
    of = lambda *names: F.filter("spans", lambda s: s["kind"].isin(*names))
    return found.select(
        F.col("id").alias("doc_id"),
        *[F.size(of(name)).cast("long").alias(f"n_{name}") for name in certain],
        F.sha2(_listed(of(*certain)).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
