"""Finding secrets in texts, with SQL functions only.

Three patterns find passwords and tokens that are assigned to a name, access
keys and long hexadecimal strings.  Other long strings are judged by two
character Markov models, one of random strings and one of ordinary words: a
string is a secret when the log-likelihood ratio of its character pairs favours
random by ``margin``.  Both models are trained here on labelled samples: words
of the corpus, and digests of its ids spelled in the usual alphabets.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.common import documents

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Other strings of 12 characters or more.
STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}+"
#: The same with assigned values, which match as a whole and so can't be taken for strings of their own.
STRING_OR_ASSIGN = rf"(?<![A-Za-z0-9+/_=-])(?:[A-Za-z0-9+/_=-]*?{ASSIGN}|[A-Za-z0-9+/_=-]{{12,}}+)"
#: The characters that the models know; any other counts as position 0.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"

SPANS = "array<struct<start:int,end:int,value:string>>"


def _found(text: str, pattern: str, value_group: int = 0, block: int = 256) -> Column:
    """All matches as structs of start, end (code points) and value, in order.

    Positions are summed up in blocks of matches, as every array that grows is
    copied for each element: a text with many matches still takes little more
    than its length.
    """
    gaps = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else whole
    pieces = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), values.alias("value"))
    def step(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(piece["whole"].isNull(), seen["spans"]).otherwise(F.array_append(seen["spans"], span)).alias("spans"))

    def walk(done: Column, part: Column) -> Column:
        start = F.struct(F.element_at(done, -1)["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
        return F.array_append(done, F.aggregate(part, start, step))

    # The pieces are a value of their own in here: an expression within a function of elements runs for every element.
    def walked(pieces: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / block).cast("int")), lambda i: F.slice(pieces, i * block + 1, block))
        first = F.array(F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")))
        return F.flatten(F.transform(F.aggregate(parts, first, walk), lambda done: done["spans"]))

    found = F.transform(F.array(pieces), walked)[0]
    return F.when(F.col(text).rlike(pattern), found).otherwise(F.array().cast(SPANS))


def _pair_counts(strings: DataFrame) -> dict[tuple[int, int], int]:
    """How often each pair of neighbouring characters stands in ``value``; at most as many as the alphabet's pairs."""
    place = lambda at: F.instr(F.lit(ALPHABET), F.substring("value", at, F.lit(1)))
    at = strings.filter(F.char_length("value") > 1).select("value", F.explode(F.sequence(F.lit(2), F.char_length("value"))).alias("at"))
    pairs = at.select(place(F.col("at") - 1).alias("a"), place(F.col("at")).alias("b"))
    return {(row["a"], row["b"]): row["count"] for row in pairs.groupBy("a", "b").count().collect()}


def pair_ratios(random: DataFrame, ordinary: DataFrame) -> list[float]:
    """log P(b | a, random) - log P(b | a, ordinary) for each pair of places, from labelled strings in ``value``."""
    size = len(ALPHABET) + 1
    models = []
    for counts in (_pair_counts(random), _pair_counts(ordinary)):
        totals = [sum(counts.get((a, b), 0) for b in range(size)) for a in range(size)]
        models.append([log((counts.get((a, b), 0) + 0.5) / (totals[a] + 0.5 * size)) for a in range(size) for b in range(size)])
    return [round(x - y, 3) for x, y in zip(*models)]


def labelled_strings(docs: DataFrame, train_documents: int = 2_000) -> tuple[DataFrame, DataFrame]:
    """Random strings and ordinary words to train on, from about ``train_documents`` of (id, text)."""
    part = min(1.0, train_documents / max(1, docs.count()))
    sample = docs.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(part * (1 << 30)))
    digest = F.sha2(F.coalesce(F.col("id").cast("string"), F.lit("")), 256)
    base64 = F.base64(F.unhex(digest))
    random = sample.select(F.explode(F.array(digest, F.upper(base64), base64)).alias("value"))
    return random, sample.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_]{4,}"), F.lit(0))).alias("value"))


def find_secrets(docs: DataFrame, ratios: list[float], margin: float = 12.0) -> DataFrame:
    """Add ``assign``, ``access``, ``hex`` and ``random`` to (id, text): arrays of (start, end, value).

    Matches of one pattern do not overlap; an assigned value has 12 characters
    or more.  ``random`` holds the strings that only the Markov models find,
    none overlapping another span.  Null is an empty text and has no spans.
    """
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")

    def ratio(value: Column) -> Column:
        places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))

        def add(seen: Column, place: Column) -> Column:
            pair = F.get(table, seen["last"] * (len(ALPHABET) + 1) + place)
            return F.struct(place.alias("last"), (seen["sum"] + F.when(seen["last"] < 0, 0.0).otherwise(pair)).alias("sum"))

        return F.aggregate(places, F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")), add, lambda seen: seen["sum"])

    # A string that holds a match of another pattern is reported there.
    other = lambda x: ~x["value"].rlike(f"{ACCESS}|{HEX}|{ASSIGN}")
    strings = F.regexp_extract_all("text", F.lit(STRING), F.lit(0))
    spans = F.filter(_found("text", STRING_OR_ASSIGN), lambda x: other(x) & (ratio(x["value"]) > margin))
    return (
        docs.withColumn("text", F.coalesce("text", F.lit("")))
        .withColumn("assign", F.filter(_found("text", ASSIGN, 2), lambda x: F.char_length(x["value"]) >= 12))
        .withColumn("access", _found("text", ACCESS))
        .withColumn("hex", _found("text", HEX))
        # Few texts hold a string that looks random; only there are places sought.
        .withColumn("random", F.when(F.exists(strings, lambda v: ratio(v) > margin), spans).otherwise(F.array().cast(SPANS)))
    )


def _listed(kinds: list[str]) -> Column:
    """Spans as kind:start:end, by start and then by kind as listed."""

    def marked(i: int, kind: str) -> Column:
        span = lambda x: F.struct(x["start"].alias("start"), F.lit(i).alias("i"), F.lit(kind).alias("kind"), x["end"].alias("end"))
        return F.transform(kind, span)

    spans = F.array_sort(F.concat(*[marked(i, kind) for i, kind in enumerate(kinds)]))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: how many of each pattern, a digest of those, and all spans."""
    docs = documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    base = ["assign", "access", "hex"]
    return find_secrets(docs, pair_ratios(*labelled_strings(docs))).select(
        F.col("id").alias("doc_id"),
        *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed([*base, "random"]).alias("spans"),
    )
