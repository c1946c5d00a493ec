"""Dropping lines that many documents repeat, with levelled sorted runs of line hashes.

Documents arrive in batches.  A batch's line hashes are merge-anti-joined with
the runs written so far, so lines already known to repeat are not kept again;
the others become a sorted run of their own.  When a level holds ``fanout``
runs they are merged into one run of the next level, so a line is rewritten
only as often as there are levels.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.common import documents, slices, stored


class LineRuns:
    """Sorted runs of (line, documents, keeper): a line's hash, how many documents hold it, the largest id."""

    def __init__(self, enough: int, fanout: int = 4):
        self.enough, self.fanout, self.levels = enough, fanout, [[]]

    def merged(self) -> DataFrame:
        return self._merge([run for level in self.levels for run in level])

    def add(self, batch: DataFrame) -> None:
        """Take in a batch; each document id must come in one batch only, larger ids first."""
        if any(self.levels):
            repeated = self.merged().filter(F.col("documents") >= self.enough)
            batch = batch.join(repeated, "line", "left_anti")
        self.levels[0].append(self._sorted(batch))
        for i, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                if i + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[i + 1].append(self._sorted(self._merge(level)))
                level.clear()

    def _merge(self, runs: list[DataFrame]) -> DataFrame:
        together = reduce(DataFrame.unionByName, runs)
        return together.groupBy("line").agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def _sorted(self, run: DataFrame) -> DataFrame:
        return stored(run.repartitionByRange("line").sortWithinPartitions("line"), "line-run")


def _long_lines(text: str | None, least: int):
    """(position, hash) of each line of ``least`` characters or more, trimmed and with A-Z lowered."""
    for i, line in enumerate((text or "").encode().split(b"\n")):
        key = line.strip().lower()
        if len(key) >= least and (key.isascii() or len(key.decode()) >= least):
            yield i, xxhash.xxh3_128_digest(key)


def repeated_lines(docs: DataFrame, least: int, enough: int, batches: int) -> DataFrame:
    """(id, lines): the hashes of the lines that each document has to give up."""

    def hashed(parts):
        for part in slices(parts, "text"):
            rows = [(i, h) for i, t in zip(part["id"].to_pylist(), part["text"].to_pylist()) for h in {h for _, h in _long_lines(t, least)}]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["id", "line"])

    numbered = docs.filter(F.col("id").isNotNull())
    held = stored(numbered.mapInArrow(hashed, "id long, line binary").distinct(), "lines")
    cuts = held.approxQuantile("id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    bounds = [None, *sorted({int(c) for c in cuts}, reverse=True), None]
    runs = LineRuns(enough)
    for above, upto in zip(bounds[1:], bounds):
        part = held
        if above is not None:
            part = part.filter(F.col("id") > above)
        if upto is not None:
            part = part.filter(F.col("id") <= upto)
        runs.add(part.groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper")))
    repeated = runs.merged().filter(F.col("documents") >= enough)
    lost = held.join(repeated, "line").filter(F.col("id") != F.col("keeper"))
    return lost.groupBy("id").agg(F.collect_list("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, least: int = 40, enough: int = 5, batches: int = 4) -> DataFrame:
    """Replace ``text`` by its remaining lines and add ``line_counts``, a struct of lines before and lines dropped.

    ``docs`` has (id, text, row).  A line counts as its text without ASCII
    white space at both ends and with A-Z lowered.  Lines of ``least``
    characters or more that ``enough`` documents hold stay only in the document
    with the largest id.  Null and empty texts are one empty line.  Rows
    without an id are left as they are and not counted; rows that share an id
    count as one document.
    """
    lost = repeated_lines(docs.select("id", "text"), least, enough, batches).withColumnRenamed("id", "_id")

    def cut(parts):
        for part in slices(parts, "text"):
            texts, before, dropped = [], [], []
            for text, lines in zip(part["text"].to_pylist(), part["lines"].to_pylist()):
                split = (text or "").split("\n")
                gone = {i for i, h in _long_lines(text, least) if h in lines} if lines and (lines := set(lines)) else ()
                texts.append("\n".join(x for i, x in enumerate(split) if i not in gone) if gone else text)
                before.append(len(split))
                dropped.append(len(gone))
            done = part.drop_columns(["text", "lines"])
            yield pa.RecordBatch.from_arrays(
                [*done.columns, pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                [*done.schema.names, "text", "n_lines", "n_dropped"],
            )

    joined = docs.join(lost, F.col("id") == F.col("_id"), "left").drop("_id")
    kind = joined.drop("text", "lines").schema.add("text", "string").add("n_lines", "long").add("n_dropped", "long")
    return joined.mapInArrow(cut, kind)


def line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its lines, how many were dropped as repeated, and a digest of the text that stays."""
    docs = documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    return drop_repeated_lines(docs).select(
        F.col("id").alias("doc_id"), "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with their columns, without the lines that many of them repeat."""
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    cleaned = drop_repeated_lines(docs.select(F.col("doc_id").alias("id"), "text", rest))
    return cleaned.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
