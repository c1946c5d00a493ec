"""Each corpus operator on small made-up rows: brute force beside it, and odd input."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sunledger.llm import graph, language, lines, mixing, near, neighbours, packing, quality, repeats, secret_scan, topk
from sunledger.session import shared_work_root

DOCS = "id long, text string"


def prose(seed: int, n: int) -> list[str]:
    dice = random.Random(seed)
    return ["".join(dice.choices("abcdefghij", k=5)) for _ in range(n)]


def vectors(spark, n=300, width=8):
    dice = np.random.default_rng(5)
    rows = np.round(dice.normal(size=(n, width)) * 100)
    rows[7], rows[9] = rows[3], rows[3]
    odd = [(n, None), (n + 1, [float("nan")] * width), (n + 2, []), (n + 3, [None] + [1.0] * (width - 1))]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "id long, vector array<double>")
    return rows, table


def best(scores, own, k):
    order = sorted((i for i in range(len(scores)) if i != own), key=lambda i: (-scores[i], i))
    return order[:k]


def test_products_are_exact(spark):
    rows, table = vectors(spark)
    found = topk.top_products(table, table.filter("id % 20 = 3"), 4).collect()
    for query in range(3, 300, 20):
        mine = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        scores = rows @ rows[query]
        assert [r["vec_id"] for r in mine] == best(scores, query, 4)
        assert [r["score"] for r in mine] == [int(scores[r["vec_id"]]) for r in mine]


def test_neighbours_recall_and_ties(spark):
    rows, table = vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    found = neighbours.nearest(table, table.filter("id % 20 = 3"), 5).collect()
    hits = sum(r["vec_id"] in best(np.round(unit @ unit[r["query_id"]], 12), r["query_id"], 5) for r in found)
    assert len(found) == 75 and hits >= 0.9 * 75
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 3][:2] == [7, 9]


@pytest.mark.parametrize("search", [neighbours.nearest, topk.top_products])
def test_searches_with_few_or_no_candidates(spark, search):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 1.0])], "id long, vector array<double>")
    assert search(table, table.filter("id = 1"), 5).select("vec_id").collect() == [(2,)]
    assert search(table.limit(0), table.limit(0), 5).count() == 0


def test_packing_round_trip(spark):
    texts = [None, "", "a b", "x" * 9000, "end <|endoftext|> next", f"a{' ' * 1_000_000}b", "\n" * 7000, *[" ".join(prose(i, 40 * i)) for i in range(1, 25)], "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumnRenamed("id", "doc_id").withColumn("length", F.lit("clash"))
    rows = packing.packed_documents(docs, capacity=256).collect()
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*vocabulary.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert sum(r["length"] for r in mine) == len(ids) and all(r["length"] == 256 for r in mine[1:])
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]]) for r in mine)
    held = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == held.get(r["sequence_id"], 0)
        held[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(held.values()) <= 256 and len(held) <= 1.02 * sum(held.values()) / 256 + 1
    assert packing.packed_documents(docs.limit(0)).count() == 0


def test_two_smaller_pieces_replace_the_smallest():
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = 1, 1, 2
    assert packing.best_two_fit(counts, 10) == [(1, {6: 1, 2: 2}), (1, {3: 1})]


def test_repeated_lines_stay_in_the_last_document(spark):
    shared = "This made-up notice stands in many of the documents."
    texts = [f"own {i}\n {shared.upper() if i % 2 else shared}\t\nshort" for i in range(6)] + [None, "", shared[:-1]]
    docs = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "doc_id long, text string, lines string")
    found = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(docs).collect()}
    assert found == {**dict(enumerate(texts)), **{i: f"own {i}\nshort" for i in range(5)}}
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0


def test_line_runs_are_merged_by_level(spark):
    runs = lines.LineRuns(enough=3, fanout=2)
    for top in (9, 8, 7, 6):
        runs.add(spark.createDataFrame([(b"a", 1, top), (bytes([top]), 1, top)], "line binary, documents long, keeper long"))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert runs.merged().filter("line = X'61'").select("documents", "keeper").first() == (3, 9)


def test_quality_is_learned_and_held_out(spark):
    good = [(i, " ".join(prose(i, 60)), 1) for i in range(80)]
    bad = [(i, " ".join(w.upper() + "!!" for w in prose(i, 60)), 0) for i in range(80, 160)]
    odd = [(998, None, None), (999, "", None)]
    table = spark.createDataFrame(good + bad + odd, "id long, text string, label int")
    model = quality.learn_quality(table.filter("id % 4 != 2"))
    score = {r["id"]: r["score"] for r in quality.score_quality(table, model, ["id"]).collect()}
    assert len(score) == 162 and all((score[i] >= 0.7) == (i < 80) for i in range(2, 160, 4)) and score[998] == score[999]
    blank = quality.learn_quality(table.limit(0))
    assert {r["score"] for r in quality.score_quality(table, blank, ["id"]).collect()} == {0.5}


def test_near_copies_share_a_class(spark):
    base = prose(1, 400)
    edited = [base[:i] + ["edited"] + base[i + 1 :] for i in (50, 150, 250)]
    texts = [base, *edited, base, prose(2, 400), prose(3, 3), [], prose(3, 3)]
    rows = [(10 + i, " ".join(t)) for i, t in enumerate(texts)] + [(50, None), (None, " ".join(base))]
    found = {r["id"]: r["class_id"] for r in near.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {10: 10, 11: 10, 12: 10, 13: 10, 14: 10, 15: 15, 16: 16, 17: 17, 18: 16, 50: 17, None: None}
    docs = spark.createDataFrame(rows + rows[:1], DOCS).select(F.col("id").alias("doc_id"), "text", F.lit(1).alias("node"))
    assert sorted(r["doc_id"] or 0 for r in near.without_near_duplicates(docs).collect()) == [0, 10, 15, 16, 17]
    assert near.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_near_copies_that_differ_from_every_leader_are_linked(spark):
    # Each pair of copies is too far from the first text, which leads the only bucket they share.
    base = prose(1, 400)
    texts = [base]
    for i in range(5):
        edited = [f"edit{i}x{j}" if j % 35 == 5 * i + 2 else word for j, word in enumerate(base)]
        texts += [edited, edited[:-1] + ["end"]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], DOCS)
    found = {r["id"]: r["class_id"] for r in near.near_duplicates(docs, bands=1, rows=1).collect()}
    assert found == {i: i - (i % 2 == 0 and i > 0) for i in range(11)}


def test_classes_joined_in_steps_equal_those_of_all_links(spark):
    dice = random.Random(3)
    links = [tuple(dice.sample(range(200), 2)) for _ in range(150)]
    tables = [spark.createDataFrame(part, "a long, b long") for part in (links[:60], links[60:110], links[110:], links[:5])]
    label = graph.components(tables[0])
    for table in tables[1:]:
        label = graph.joined_classes(label, table)
    smallest = {node: node for link in links for node in link}
    for _ in smallest:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    assert sorted(map(tuple, label.collect())) == sorted(smallest.items())


def test_repeated_passages_are_exact(spark):
    passage = prose(1, 60)
    texts = [prose(2, 30) + passage + prose(3, 40), passage + prose(4, 80), prose(5, 70) + passage[:45], prose(6, 200), []]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(9, None), (None, " ".join(passage))], DOCS)
    found = sorted(tuple(r) for r in repeats.repeated_passages(docs).select("id", "start", "end").collect())
    assert found == [(0, 30, 90), (1, 0, 60)]
    assert repeats.repeated_passages(docs.limit(0)).count() == 0


def test_passages_whose_parts_are_frequent_are_found(spark):
    # Two texts share x, y and z.  Many others share only x and y or only y and z.  The seeds are
    # chosen so that these sort between the two texts, by the words after y and by those before.
    x, y, z = (prose(i, 20) for i in (5, 6, 7))
    texts = [prose(i, 30) + x + y + z + prose(i, 30)[:1] for i in (1950, 1409)]
    for i in range(20, 60):
        texts += [prose(i, 30) + x + y + prose(i + 100, 30), prose(i + 200, 30) + y + z + prose(i + 300, 30)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], DOCS)
    found = sorted(tuple(r) for r in repeats.repeated_passages(docs).select("id", "start", "end").collect())
    assert found == [(0, 30, 90), (1, 30, 90)]


def test_secrets_by_pattern_and_by_model(spark):
    # None of these is a real credential.
    digest = "f3Kq9ZxW7pLm2VtR8bNc4HjY6sDg1QaE"
    texts = [f"é password: '{'a1' * 6}' end", "token=secret: abcdefghijklmnop", f"see {digest} here", "an-ordinary-but-long-name-of-something", None]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    dice = random.Random(1)
    names = ["ordinary", "something", "long", "name", "Here", "That", "words", "Letters", "and", "but", "of", "an"]
    words = spark.createDataFrame([(w,) for w in dice.choices(names, k=3000)], "value string")
    strings = [("".join(dice.choices(secret_scan.ALPHABET[:62], k=40)),) for _ in range(400)]
    ratios = secret_scan.pair_ratios(spark.createDataFrame(strings, "value string"), words)
    found = {r["id"]: r for r in secret_scan.find_secrets(docs, ratios).collect()}
    assert [(s["start"], s["end"]) for s in found[0]["assign"]] == [(2, 25)]
    assert found[1]["assign"] == [] and [s["value"] for s in found[2]["random"]] == [digest]
    assert found[3]["random"] == [] and found[4]["hex"] == []
    assert len(secret_scan.pair_ratios(*secret_scan.labelled_strings(docs.limit(0)))) == (len(secret_scan.ALPHABET) + 1) ** 2


def _plain_secrets(text):
    found = []
    for i, (kind, pattern, group, least) in enumerate([("assign", secret_scan.ASSIGN, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16)]):
        found += [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return ",".join(s for *_, s in sorted(found))


def test_secret_spans_equal_the_plain_patterns(spark, tmp_path):
    # Made-up fragments; none is a real credential.
    dice = random.Random(6)
    bits = ["my_", "password", "Token", "api_key", "=", ": ", '"', "'", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "x.y-", "é", " ", "\n", "words"]
    texts = ["".join(dice.choices(bits, k=30)) for _ in range(1000)] + [None, "", "deadbeefdeadbeef " * 700, "of the and in that " * 200]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, hex int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in secret_scan.secret_spans(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        expected = _plain_secrets(text or "")
        assert rows[i]["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest(), text
        assert [rows[i][f"n_{k}"] for k in ("assign", "access", "hex")] == [expected.count(f"{k}:") for k in ("assign", "access", "hex")]
        spans = [s.split(":") for s in filter(None, rows[i]["spans"].split(","))]
        extra = [(int(a), int(b)) for kind, a, b in spans if kind == "random"]
        assert not any(int(a) < end and start < int(b) for start, end in extra for kind, a, b in spans if kind != "random")


def test_secrets_in_very_long_texts(spark):
    dice = random.Random(2)
    texts = ["".join(dice.choices(secret_scan.ALPHABET[:62], k=1_000_000)), "0123456789abcdef " * 100_000, "password=" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    started = time.monotonic()
    found = secret_scan.find_secrets(docs, [0.1] * (len(secret_scan.ALPHABET) + 1) ** 2)
    counts = {r["id"]: tuple(r)[1:] for r in found.select("id", F.size("hex"), F.size("random"), F.get("hex", F.lit(99_999))["start"]).collect()}
    assert counts[0][1:] == (1, None) and counts[1] == (100_000, 0, 1_699_983) and time.monotonic() - started < 120


def test_language_scores(spark):
    texts = [" ".join(prose(i % 7, 50)) for i in range(40)] + [None, "", "Unseen words here"]
    docs = spark.createDataFrame([(i, t, i % 5 != 1) for i, t in enumerate(texts)], "id long, text string, train boolean")
    rows = {r["id"]: r for r in language.score_texts(docs).collect()}
    trained = [w for i, t in enumerate(texts) if i % 5 != 1 for w in [*(t or "").lower().split(), ""]]
    total, kinds = len(trained), len(set(trained))
    for i, text in enumerate(texts):
        words = [*(text or "").lower().split(), ""]
        base = sum(np.log10((trained.count(w) + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["n_tokens"] == len(words)
        assert rows[i]["n_known"] == sum(w in trained for w in words) and rows[i]["score"] < 0
    assert language.score_texts(docs.limit(0)).count() == 0


def test_language_scores_follow_the_order_of_words(spark):
    words = prose(1, 40)
    texts = [" ".join(words[i % 7 :]) for i in range(40)] + [" ".join(words), " ".join(random.Random(2).sample(words, 40))]
    docs = spark.createDataFrame([(i, t, i < 40) for i, t in enumerate(texts)], "id long, text string, train boolean")
    rows = {r["id"]: r for r in language.score_texts(docs).collect()}
    assert rows[40]["base_score"] == pytest.approx(rows[41]["base_score"])
    assert rows[40]["score"] > rows[41]["score"] + 20


def test_every_preceding_word_predicts_its_own_next_word(spark):
    """Also when there are hundreds of them, dealt over several groups of texts."""
    texts = [f"first{i} next{i}" for i in range(300)]
    swapped = [f"first{i} next{(i + k) % 300}" for i in range(300) for k in range(1, 9)]
    rows = [(i, t, i < 1200) for i, t in enumerate(texts * 5 + swapped)]
    docs = spark.createDataFrame(rows, "id long, text string, train boolean")
    found = {r["id"]: r for r in language.score_texts(docs, group_bytes=16_000).collect()}
    assert len(found) == len(rows) and {r["n_known"] for r in found.values()} == {3}
    right, wrong = [found[i]["score"] for i in range(1200, 1500)], [found[i]["score"] for i in range(1500, len(rows))]
    assert min(right) > max(wrong) + 1


def test_tables_of_the_language_model_are_smaller_than_the_texts(spark):
    """The texts are made up for the test: words of falling frequency in random order."""
    dice, words = random.Random(3), [f"word{i:x}" for i in range(20_000)]
    drawn = dice.choices(words, [1 / (i + 5) for i in range(len(words))], k=300_000)
    texts = [" ".join(drawn[i : i + 300]) for i in range(0, len(drawn), 300)]
    docs = spark.createDataFrame([(i, t, i % 5 != 1) for i, t in enumerate(texts)], "id long, text string, train boolean")
    folder = Path(shared_work_root(spark).removeprefix("file:")) / "sunledger"
    before = set(folder.glob("*"))
    language.score_texts(docs, group_bytes=500_000)
    kept = sum(file.stat().st_size for table in set(folder.glob("*")) - before for file in table.glob("*.parquet"))
    assert 0 < kept < 0.8 * sum(map(len, texts))


def test_sources_meet_their_targets(spark):
    rows = [(i, None if i % 9 == 0 else f"s{i % 4}", 1 + i * 37 % 211) for i in range(400)] + [(400, "s1", 0), (401, "alone", 5)]
    sized = spark.createDataFrame(rows, "id long, source string, size long")
    found = mixing._mix(sized).collect()
    sizes = {s: sum(z for _, t, z in rows if t == s) for s in {r[1] for r in rows}}
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full, target = set(), {}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        rest = [s for s in order if s not in full]
        target = {s: 2.0 * sizes[s] if s in full else left * weight[s] / sum(weight[r] for r in rest) for s in order}
        over = {s for s in rest if target[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    assert len(found) == len(rows) and {r["copies"] for r in found} <= {0, 1, 2}
    for source in order:
        mine = [r for r in found if r["source"] == source]
        assert mine[0]["target"] == pytest.approx(target[source])
        assert abs(sum(r["copies"] * r["size"] for r in mine) - target[source]) <= 5
    assert {r["id"]: r["copies"] for r in found} == {r["id"]: r["copies"] for r in mixing._mix(sized.repartition(3)).collect()}
    assert mixing._mix(sized.limit(0)).count() == 0


def test_balanced_rates_meet_the_target_and_follow_size():
    size, n = np.array([0.0, 1, 10, 500, 20_000]), np.array([3.0, 1e6, 5e4, 900, 7])
    for part in (0.001, 0.3, 1, 1.5, 1.999):
        rate = mixing.balanced_rates(size, n, part * (size @ n), 2)
        assert rate * size @ n == pytest.approx(part * (size @ n)) and rate[0] == pytest.approx(1)
        assert np.all(np.diff(rate) * (part - 1) >= -1e-9) and np.all((rate >= 0) & (rate <= 2))
    assert set(mixing.balanced_rates(size, n, 2 * (size @ n), 2)) == {2.0}


def test_mixed_documents_keep_their_columns(spark):
    rows = [(i, f"s{i % 3}", " ".join(prose(i, 5 + i % 40)), i, "x") for i in range(90)] + [(3, "s0", "twice", 1, "y"), (None, None, "no id here", 2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int, copies string")
    found = mixing.mixed_documents(docs)
    assert found.columns == docs.columns and {tuple(r) for r in found.collect()} <= set(rows)
    taken = {r["doc_id"]: r["taken"] for r in found.groupBy("doc_id").agg((F.count(F.lit(1)) * F.first(F.size(F.split("text", " ")))).alias("taken")).collect()}
    kept = mixing._mix(mixing._sizes(docs)).filter("copies > 0 and id != 3").collect()
    assert {r["id"]: r["copies"] * r["size"] for r in kept if r["id"] is not None} == {i: t for i, t in taken.items() if i not in (3, None)}
