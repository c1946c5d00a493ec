"""Scoring texts with a hierarchical Pitman-Yor language model learned from the corpus.

Every word is the context restaurant of the words that follow it, and a text
begins after the end of another.  All of these share one parent, the restaurant
of single words, whose vocabulary grows with the corpus.  Its parent spells words
letter by letter: each pair of preceding letters is a context restaurant, pairs
that end alike share a parent, and so on down to single letters.  Only the tables
of a restaurant count as customers of its parent.  Gibbs sweeps seat all customers
anew, given what the parents predict; the probabilities of several sweeps are
averaged.

Texts come in groups of bounded size, and words and pairs of words are dealt by
hash over as many parts, so the pairs of a frequent word lie in all of them.  A
row holds the numbers of a whole part or what one part tells another, as packed
bytes: once the order of words between two parts is agreed, only values travel.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.common import documents, mix, remainder_of_id, slices, stored, words_of

_SYMBOLS, _END, _START = 64, 62, 63
#: Letters, digits and common signs are symbols of their own; the other bytes share the rest.
_OWN = b"abcdefghijklmnopqrstuvwxyz0123456789.,!|=@:-"
_SYMBOL = np.array([_OWN.find(bytes([b])) if bytes([b]) in _OWN else len(_OWN) + b % (_END - len(_OWN)) for b in range(256)])
_SHARE = np.append(1 / np.bincount(_SYMBOL, minlength=_END)[:_END].clip(1), [1.0, 1.0])
_DISCOUNT, _STRENGTH = 0.6, 1.0
#: In pairs, the upper 40 bits of a word's key stand for the word.
_ID = np.uint64(0xFFFFFFFFFF000000)


def tables(customers: np.ndarray, open_mass: np.ndarray, key: np.ndarray, sweep: int) -> np.ndarray:
    """Seat the customers of each dish and count its tables.

    ``open_mass`` is the weight of opening a table: (strength + discount *
    tables of the restaurant) times what the parent gives the dish.  The first
    customers come one by one, later ones in groups of an eighth of those
    seated; a group opens as many tables as its customers would on average.
    """
    count, seated, group = (customers > 0).astype(np.float64), 1, 1
    while (more := np.flatnonzero(customers > seated)).size:
        come = np.minimum(customers[more] - seated, group)
        rest = np.maximum(open_mass[more] + seated - _DISCOUNT * count[more], 1e-12)
        opened = open_mass[more] * (1 / rest if group == 1 else np.log1p(come / (rest - 0.5)))
        luck = mix(key[more] + np.uint64(1_000_003 * sweep + seated)) / 2.0**64
        count[more] += np.minimum(np.floor(opened + luck), come)
        seated += group
        group = max(1, seated // 8)
    return count


def _predict(customers: np.ndarray, seats: np.ndarray, parent: np.ndarray) -> np.ndarray:
    total = customers.sum(axis=-1, keepdims=True)
    opened = _STRENGTH + _DISCOUNT * seats.sum(axis=-1, keepdims=True)
    return (customers - _DISCOUNT * seats + opened * parent) / (_STRENGTH + total)


def seat_letters(customers: np.ndarray, sweep: int, rounds: int = 3) -> np.ndarray:
    """P(letter | two letters before) from the customers of each letter in each context."""
    one = np.full(_SYMBOLS, 1 / _SYMBOLS)
    two, three = np.broadcast_to(one, (_SYMBOLS,) * 2), np.broadcast_to(one, (_SYMBOLS,) * 3)
    seats = [(customers > 0).astype(float), (customers.sum(axis=0) > 0).astype(float), (customers.sum(axis=(0, 1)) > 0).astype(float)]

    def seat(guests, level, parent, turn):
        mass = (_STRENGTH + _DISCOUNT * seats[level].sum(axis=-1, keepdims=True)) * parent
        key = np.arange(guests.size, dtype=np.uint64) + np.uint64(level << 40)
        seats[level] = tables(guests.ravel(), mass.ravel(), key, sweep * rounds + turn).reshape(guests.shape)

    for turn in range(rounds):
        seat(customers, 0, np.broadcast_to(two, customers.shape), turn)
        pairs = seats[0].sum(axis=0)
        seat(pairs, 1, np.broadcast_to(one, pairs.shape), turn)
        singles = seats[1].sum(axis=0)
        seat(singles, 2, np.full(_SYMBOLS, 1 / _SYMBOLS), turn)
        one = _predict(singles, seats[2], np.full(_SYMBOLS, 1 / _SYMBOLS))
        two = _predict(pairs, seats[1], one)
        three = _predict(customers, seats[0], two)
    return three


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each letter of each word and its end: context and letter as one number, the word, the byte's share of its symbol."""
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    at = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]]
    size = np.diff(at)
    word = np.repeat(np.arange(len(size)), size + 1)
    place = np.arange(len(word)) - (at[:-1] - at[0] + np.arange(len(size)))[word]
    symbol = np.full(len(word) + 2, _END)
    symbol[2:][place < size[word]] = _SYMBOL[data]
    before = [np.where(place >= i, symbol[2 - i : len(symbol) - i], _START) for i in (2, 1)]
    return (before[0] * _SYMBOLS + before[1]) * _SYMBOLS + symbol[2:], word, _SHARE[symbol[2:]]


def _spelled(words: pa.Array, letters: np.ndarray) -> np.ndarray:
    """The probability of each word by its spelling."""
    cell, word, share = _letters(words)
    return np.exp(np.bincount(word, np.log(letters.ravel()[cell] * share), minlength=len(words)))


def _packed(values: np.ndarray, kind: type = np.int32) -> bytes:
    """Numbers as compressed bytes.

    Whole numbers in rising order are kept as steps, and bytes of equal rank lie
    together: the upper ones of small numbers then take next to no room.
    """
    values = np.ascontiguousarray(values, kind).ravel()
    rising = values.dtype.kind in "iu" and bool((values[1:] >= values[:-1]).all())
    if rising:
        values = np.diff(values, prepend=values.dtype.type(0))
    ranks = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return np.int64(2 * len(values) + rising).tobytes() + pa.compress(ranks.tobytes(), "zstd", asbytes=True)


def _unpacked(rows: pa.Table | pa.RecordBatch, name: str, kind: type = np.int32) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows in a column of packed ones, and where each row starts."""
    found, width = [np.zeros(0, kind)], np.dtype(kind).itemsize
    for row in rows[name]:
        data = row.as_buffer()
        size, rising = divmod(int(np.frombuffer(data, np.int64, 1)[0]), 2) if data else (0, 0)
        ranks = np.frombuffer(pa.decompress(data.slice(8), size * width, "zstd"), np.uint8) if size else np.zeros(0, np.uint8)
        values = np.ascontiguousarray(ranks.reshape(width, size).T).view(kind).ravel()
        found.append(np.cumsum(values, dtype=kind) if rising else values)
    return np.concatenate(found), np.cumsum([len(values) for values in found])


def _spelling(size: np.ndarray, letters: np.ndarray) -> pa.Array:
    """Words of these sizes, whose letters follow one another."""
    offsets = pa.py_buffer(np.append(0, np.cumsum(size, dtype=np.int64)))
    return pa.Array.from_buffers(pa.large_binary(), len(size), [None, offsets, pa.py_buffer(np.ascontiguousarray(letters))])


def _spelling_of(rows: pa.Table | pa.RecordBatch) -> pa.Array:
    return _spelling(_unpacked(rows, "size")[0], _unpacked(rows, "letters", np.uint8)[0])


def _letters_of(words: pa.Array) -> dict:
    """The columns of :func:`_spelling_of`."""
    _, offsets, data = words.buffers()
    at = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    return {"size": _packed(np.diff(at)), "letters": _packed(np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]], np.uint8)}


def _part_of(ids: np.ndarray, parts: int) -> np.ndarray:
    """The part that a word belongs to, by its key or its id."""
    return ((ids >> np.uint64(24)) % np.uint64(parts)).astype(np.int64)


def _pair(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mix(mix(before) + after)


def _by_part(part: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order by part that keeps the order within each, and where each part starts in it."""
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _sum(rows: DataFrame, values: Callable, size: int) -> np.ndarray:
    """Add up the ``size`` numbers that ``values`` makes of each row."""

    def add(batches):
        total = np.zeros(size)
        for batch in batches:
            for i in range(len(batch)):
                total += values(batch.slice(i, 1))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["cell", "total"])

    found = rows.mapInArrow(add, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    total = np.zeros(size)
    total[found["cell"].to_numpy(np.int64)] = found["total"]
    return total


_VOCABULARY = "part long, `group` long, place binary, key binary, total binary, size binary, letters binary"
_PAIRS = (
    "part long, `group` long, code binary, n binary, before binary, after binary, held binary, "
    "`from` long, id binary, opened binary, guests binary, asked binary"
)
_WORDS = (
    "part long, key binary, total binary, size binary, letters binary, first_opened binary, first_guests binary, "
    "asked_by binary, asked binary, opened binary, guests binary, seats binary, p binary, back binary"
)


def _merge_words(rows: pa.Table) -> list[dict]:
    """Sum up the words of one part over all groups: a row for the part, and one for each group with the places of its words there."""
    part, (key, starts), (n, _) = rows["part"][0].as_py(), _unpacked(rows, "key", np.uint64), _unpacked(rows, "n")
    own, first, same = np.unique(key, return_index=True, return_inverse=True)
    total = np.bincount(same, n, len(own)).astype(np.int64)
    known = total > 0
    place = np.where(known, np.cumsum(known), 0)[same]
    state = {"part": part, "key": _packed(own[known], np.uint64), "total": _packed(total[known], np.int64)}
    found = [state | _letters_of(_spelling_of(rows).take(pa.array(first[known])))]
    for group, a, b in zip(rows["group"].to_pylist(), starts, starts[1:]):
        found.append({"part": part, "group": group, "place": _packed(place[a:b])})
    return found


def _merge_pairs(rows: pa.Table, parts: int) -> list[dict]:
    """Sum up the pairs of one part over all groups.

    A pair met once has one table whatever is drawn, so the part's row holds only
    the others.  Each group gets a code for each of its pairs: unknown, met once,
    or the place among the others.  The parts of the words get the tables that
    these have in pairs, one for each, and learn which words are asked for later.
    """
    part = rows["part"][0].as_py()
    (before, group_at), (after, _), (n, _) = (_unpacked(rows, c) for c in ("before", "after", "times"))
    id, id_at = _unpacked(rows, "id", np.uint64)
    ids, at = np.unique(id, return_inverse=True)
    skipped = np.repeat(id_at[:-1], np.diff(group_at))
    before, after = at[before + skipped], at[after + skipped]
    own, first, same = np.unique(_pair(ids[before], ids[after]), return_index=True, return_inverse=True)
    total = np.bincount(same, n, len(own)).astype(np.int64)
    code = np.where(total > 1, np.cumsum(total > 1) + 1, total)[same]
    first, total = first[total > 0], total[total > 0]
    before, after, more = before[first], after[first], total > 1
    known = np.zeros(len(ids), bool)
    known[before] = known[after] = True
    ids, at = ids[known], np.cumsum(known) - 1
    before, after = at[before], at[after]
    opened, guests = (np.bincount(side, minlength=len(ids)) for side in (before, after))
    asked = np.zeros(len(ids), bool)
    asked[before[more]] = asked[after[more]] = True
    order, starts = _by_part(_part_of(ids, parts), parts)
    answer = np.zeros(len(ids), np.int64)
    answer[order] = np.cumsum(asked[order]) - 1
    state = {"part": part, "n": _packed(total[more], np.int64), "held": _packed(np.zeros(more.sum()))}
    found = [state | {"before": _packed(answer[before[more]]), "after": _packed(answer[after[more]])}]
    for group, a, b in zip(rows["group"].to_pylist(), group_at, group_at[1:]):
        found.append({"part": part, "group": group, "code": _packed(code[a:b])})
    for to in np.flatnonzero(np.diff(starts)):
        here = order[starts[to] : starts[to + 1]]
        news = {"id": _packed(ids[here], np.uint64), "opened": _packed(opened[here]), "guests": _packed(guests[here])}
        found.append({"part": int(to), "from": part, **news, "asked": _packed(asked[here], np.bool_)})
    return found


def _meet(words: pa.Table, news: pa.Table) -> dict:
    """The state of a part's words: tables in all their pairs, and which words each part of pairs asks for."""
    news = news.sort_by("from")
    key, (id, starts) = _unpacked(words, "key", np.uint64)[0], _unpacked(news, "id", np.uint64)
    at, asked = np.searchsorted(key & _ID, id), _unpacked(news, "asked", np.bool_)[0]
    opened, guests = (_packed(np.bincount(at, _unpacked(news, c)[0], len(key)), np.int64) for c in ("opened", "guests"))
    size = np.diff(np.append(0, np.cumsum(asked))[starts])
    by = np.column_stack([news["from"].to_numpy(), size])
    return {c: words[c][0].as_py() for c in ("part", "key", "total", "size", "letters")} | {
        "first_opened": opened, "first_guests": guests, "opened": opened, "guests": guests, "asked_by": _packed(by, np.int64),
        "asked": _packed(at[asked]), "seats": _packed(np.ones(len(key))), "p": _packed(np.zeros(len(key)), float), "back": _packed(np.zeros(len(key)), float),
    }


def _chances(words: pa.Table | pa.RecordBatch, model: tuple) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each word of a part whatever precedes it, and the weight of a new table for it."""
    letters, seats, guests = model
    parent = (_STRENGTH + _DISCOUNT * seats) * _spelled(_spelling_of(words), letters)
    own = _unpacked(words, "guests", np.int64)[0] - _DISCOUNT * _unpacked(words, "seats")[0]
    return np.maximum((own + parent) / (_STRENGTH + guests), 1e-37), parent


def learn(vocabulary: DataFrame, merged: DataFrame, sweeps: int = 4, keep: int = 3) -> tuple[DataFrame, DataFrame, float]:
    """Seat the words of :func:`_merge_words` and the pairs of :func:`_merge_pairs` ``sweeps`` times and keep the last ``keep`` seatings.

    Returns a row for each part with (total, p, back) of its words: customers, the
    probability in the parent and the weight that the word's own restaurant leaves
    to the parent, both on average; a row for each part with (n, held) of its pairs
    met more than once: customers, and tables summed over the seatings kept; and
    the probability that a word is none of these.
    """
    spark, cells = vocabulary.sparkSession, _SYMBOLS**3
    told = merged.filter("`from` is not null").select("part", "from", "id", "opened", "guests", "asked")
    words = vocabulary.filter("letters is not null").select("part", "key", "total", "size", "letters")
    pairs = merged.filter("n is not null").select("part", "n", "before", "after", "held")
    word_rows, word_type = words.groupBy("part").cogroup(told.groupBy("part")), _arrow(_WORDS)
    words = stored(word_rows.applyInArrow(lambda words, news: pa.Table.from_pylist([_meet(words, news)], word_type), _WORDS), "words")
    pair_kinds = "part long, n binary, before binary, after binary, held binary, `from` long, opened binary, guests binary"
    pair_type, answer_type = _arrow(pair_kinds), _arrow("part long, `from` long, p binary, opened binary")

    def count(part):
        cell, word, _ = _letters(_spelling_of(part))
        seats = _unpacked(part, "seats")[0]
        return np.append(np.bincount(cell, seats[word], cells), [seats.sum(), _unpacked(part, "guests", np.int64)[0].sum()])

    for sweep in range(sweeps):
        total = _sum(words.select("size", "letters", "guests", "seats"), count, cells + 2)
        letters = seat_letters(total[:cells].reshape((_SYMBOLS,) * 3), sweep)
        model = spark.sparkContext.broadcast((letters, *total[cells:]))  # of fixed size
        kept = sweep >= sweeps - keep

        def answer(batches):
            for batch in batches:
                for part in (batch.slice(i, 1) for i in range(len(batch))):
                    p, opened = _chances(part, model.value)[0], _unpacked(part, "opened", np.int64)[0]
                    by, at = _unpacked(part, "asked_by", np.int64)[0].reshape(-1, 2), _unpacked(part, "asked")[0]
                    for to, here in zip(by[:, 0], np.split(at, np.cumsum(by[:, 1])[:-1])):
                        row = {"part": int(to), "from": part["part"][0].as_py(), "p": _packed(p[here], np.float32)}
                        yield pa.RecordBatch.from_pylist([row | {"opened": _packed(opened[here], np.int64)}], answer_type)

        def seat_pairs(pairs, answers):
            answers, part = answers.sort_by("from"), pairs["part"][0].as_py()
            (p, starts), (opened, _) = _unpacked(answers, "p", np.float32), _unpacked(answers, "opened", np.int64)
            (n, _), (before, _), (after, _) = _unpacked(pairs, "n", np.int64), _unpacked(pairs, "before"), _unpacked(pairs, "after")
            mass = (_STRENGTH + _DISCOUNT * opened[before]) * p[after]
            taken = tables(n, mass, mix(np.arange(len(n), dtype=np.uint64) + np.uint64(part << 32)), sweep)
            state = {c: pairs[c][0].as_py() for c in ("part", "n", "before", "after")}
            found = [state | {"held": _packed(_unpacked(pairs, "held")[0] + kept * taken)}]
            more = [np.bincount(side, taken - 1, len(p)) for side in (before, after)]
            for to, a, b in zip(answers["from"].to_pylist(), starts, starts[1:]):
                found.append({"part": to, "from": part, "opened": _packed(more[0][a:b], np.int64), "guests": _packed(more[1][a:b], np.int64)})
            return pa.Table.from_pylist(found, pair_type)

        def seat_words(words, news):
            news, at = news.sort_by("from"), _unpacked(words, "asked")[0]
            p, parent = _chances(words, model.value)
            new = words.to_pylist()[0]
            counts = {}
            for c in ("opened", "guests"):
                more = np.bincount(at, _unpacked(news, c, np.int64)[0], len(p))
                counts[c] = _unpacked(words, f"first_{c}", np.int64)[0] + more
                new[c] = _packed(counts[c], np.int64)
            new["seats"] = _packed(tables(counts["guests"], parent, _unpacked(words, "key", np.uint64)[0], sweep))
            if kept:
                for c, value in (("p", p), ("back", _STRENGTH + _DISCOUNT * counts["opened"])):
                    new[c] = _packed(_unpacked(words, c, float)[0] + value / keep, float)
            return pa.Table.from_pylist([new], word_type)

        asked = words.mapInArrow(answer, "part long, `from` long, p binary, opened binary")
        seated = pairs.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(seat_pairs, pair_kinds)
        seated = stored(seated, "pairs", replace=2 if sweep else 0)
        pairs = seated.filter("n is not null").select("part", "n", "before", "after", "held")
        news = seated.filter("n is null").select("part", "from", "opened", "guests")
        words = stored(words.groupBy("part").cogroup(news.groupBy("part")).applyInArrow(seat_words, _WORDS), "words", replace=2)
    known = _sum(words.select("p"), lambda part: _unpacked(part, "p", float)[0].sum(), 1)[0]
    return words.select("part", "total", "p", "back"), pairs.select("part", "n", "held"), 1 - known


def _arrow(kinds: str) -> pa.Schema:
    """The Arrow schema of columns given as for Spark."""
    fields = [field.strip().replace("`", "").split(" ") for field in kinds.split(",")]
    return pa.schema([(name, {"long": pa.int64(), "binary": pa.binary()}[kind]) for name, kind in fields])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """The keys of the distinct words in order, each token's word among them, the words themselves and each token's text.

    A text's end is a token too: an empty word, whose key is 0 and so comes first.
    """
    words = words_of(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first) + 1)
    at = np.arange(len(words.key)) + words.text_of
    key, start, end = np.zeros(len(text), np.uint64), np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
    key[at], start[at], end[at] = words.key, words.start, words.end
    own, first, word = np.unique(key, return_index=True, return_inverse=True)
    size = end[first] - start[first]
    offsets = np.append(0, np.cumsum(size))
    letters = words.data[np.repeat(start[first] - offsets[:-1], size) + np.arange(offsets[-1])]
    return own, word, _spelling(size, letters), text


def _pairs(own: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of the distinct pairs of a word and the next, and each token's pair with the word before it."""
    before = np.append(0, word)[: len(word)]  # a text begins after an end
    pair, at = np.unique(before * len(own) + word, return_inverse=True)
    return own[pair // len(own)] & _ID, own[pair % len(own)] & _ID, at


def score_texts(docs: DataFrame, group_bytes: int = 16 << 20, keep: int = 3) -> DataFrame:
    """Score (id, text, train) with a model learned from the rows where ``train`` is true.

    Returns id, train, n_tokens, n_known, train_tokens, base_score (single words
    with 0.5 added to each count) and score, both log10.  Null is an empty text,
    which is its end alone.  Rows are scored one by one, so repeated ids stay
    apart.  All words outside the vocabulary are one outcome, a new word, in
    both scores; without training rows there is no other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(size / group_bytes) or 1
    groups = docs.withColumn("group", F.pmod(F.xxhash64("id", "text"), F.lit(parts)))

    def merged(count: Callable, kinds: str, merge: Callable, merged_kinds: str, purpose: str) -> DataFrame:
        """Count in each group of texts, then over all groups in each part."""
        count_type, merged_type = _arrow(kinds), _arrow(merged_kinds)
        counted = groups.groupBy("group").applyInArrow(lambda rows: pa.Table.from_pylist(count(rows), count_type), kinds)
        found = counted.groupBy("part").applyInArrow(lambda rows: pa.Table.from_pylist(merge(rows), merged_type), merged_kinds)
        return stored(found, purpose)

    def count_words(rows: pa.Table) -> list[dict]:
        keys, spelling, counts = [], [], []
        for part in slices(rows.to_batches(), "text"):
            own, word, spelt, text = _tokens(part["text"])
            taught = part["train"].fill_null(False).to_numpy(zero_copy_only=False)[text]
            keys.append(own), spelling.append(spelt), counts.append(np.bincount(word, taught, len(own)))
        own, first, same = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        n, spelt, (order, starts) = np.bincount(same, np.concatenate(counts)), pa.concat_arrays(spelling), _by_part(_part_of(own, parts), parts)
        found = []
        for i, here in enumerate(np.split(order, starts[1:-1])):
            row = {"group": rows["group"][0].as_py(), "part": i, "key": _packed(own[here], np.uint64), "n": _packed(n[here])}
            found.append(row | _letters_of(spelt.take(pa.array(first[here]))))
        return found

    def count_pairs(rows: pa.Table) -> list[dict]:
        befores, afters, counts = [], [], []
        for part in slices(rows.to_batches(), "text"):
            own, word, _, text = _tokens(part["text"])
            taught = part["train"].fill_null(False).to_numpy(zero_copy_only=False)[text]
            before, after, pair = _pairs(own, word)
            befores.append(before), afters.append(after), counts.append(np.bincount(pair, taught, len(before)))
        before, after = np.concatenate(befores), np.concatenate(afters)
        pair, first, same = np.unique(_pair(before, after), return_index=True, return_inverse=True)
        before, after, n = before[first], after[first], np.bincount(same, np.concatenate(counts))
        order, starts = _by_part(_part_of(pair, parts), parts)
        found = []
        for i, here in enumerate(np.split(order, starts[1:-1])):
            ids, at = np.unique(np.concatenate([before[here], after[here]]), return_inverse=True)
            row = {"group": rows["group"][0].as_py(), "part": i, "id": _packed(ids, np.uint64), "times": _packed(n[here])}
            found.append(row | {"before": _packed(at[: len(here)]), "after": _packed(at[len(here) :])})
        return found

    kinds = "`group` long, part long, key binary, n binary, size binary, letters binary"
    vocabulary = merged(count_words, kinds, _merge_words, _VOCABULARY, "vocabulary")
    kinds = "`group` long, part long, id binary, before binary, after binary, times binary"
    pairs = merged(count_pairs, kinds, lambda rows: _merge_pairs(rows, parts), _PAIRS, "pairs")
    seated_words, seated_pairs, new = learn(vocabulary, pairs, keep=keep)

    def sizes(part):
        total = _unpacked(part, "total", np.int64)[0]
        return np.array([total.sum(), len(total)])

    tokens, types = (int(x) for x in _sum(seated_words.select("total"), sizes, 2))
    floor = tokens + 0.5 * (types + 1)

    def answers_of(asked: DataFrame, column: str, learned: DataFrame, values: Callable, kinds: str) -> DataFrame:
        """For each group and part, what ``values`` makes of the part's row, at the places in ``column``."""
        kinds = f"`group` long, part long, {kinds}"
        answer_type = _arrow(kinds)

        def answer(rows: pa.Table, learned: pa.Table) -> pa.Table:
            known, found = values(learned), []
            for row in (rows.slice(i, 1) for i in range(len(rows))):
                at = _unpacked(row, column)[0]
                own = {"group": row["group"][0].as_py(), "part": row["part"][0].as_py()}
                found.append(own | {name: _packed(value[at], value.dtype) for name, value in known.items()})
            return pa.Table.from_pylist(found, answer_type)

        asked = asked.filter("`group` is not null").select("group", "part", column)
        return asked.groupBy("part").cogroup(learned.groupBy("part")).applyInArrow(answer, kinds)

    def of_words(learned: pa.Table) -> dict:
        p, back = (np.append(x, _unpacked(learned, c, float)[0]).astype(np.float32) for c, x in (("p", new), ("back", _STRENGTH)))
        return {"total": np.append(0, _unpacked(learned, "total", np.int64)[0]), "p": p, "back": back}

    def of_pairs(learned: pa.Table) -> dict:
        own = _unpacked(learned, "n", np.int64)[0] - _DISCOUNT / keep * _unpacked(learned, "held")[0]
        return {"own": np.concatenate([[0, 1 - _DISCOUNT], own]).astype(np.float32)}

    answers = answers_of(vocabulary, "place", seated_words, of_words, "total binary, p binary, back binary").unionByName(
        answers_of(pairs, "code", seated_pairs, of_pairs, "own binary"), allowMissingColumns=True
    )

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        answers, seen, words, pairs = answers.sort_by("part"), [], [], []
        for part in slices(rows.to_batches(), "text"):
            own, word, _, text = _tokens(part["text"])
            before, after, at = _pairs(own, word)
            words.append(own), pairs.append(_pair(before, after)), seen.append((word, text, at, len(part)))
        (words, word_at), (pairs, pair_at) = (
            (own, np.split(same, np.cumsum([len(part) for part in keys])[:-1]))
            for keys in (words, pairs)
            for own, same in [np.unique(np.concatenate(keys), return_inverse=True)]
        )

        def given(name: str, kind: type, keys: np.ndarray) -> np.ndarray:
            """Answers come by part; put them in the order of the keys."""
            values = np.empty(len(keys), kind)
            values[_by_part(_part_of(keys, parts), parts)[0]] = _unpacked(answers, name, kind)[0]
            return values

        total, own_share = given("total", np.int64, words), given("own", np.float32, pairs)
        p, back = (given(c, np.float32, words) for c in ("p", "back"))
        out = []
        for (word, text, at, texts), here, pair in zip(seen, word_at, pair_at):
            before = np.append(0, word)[: len(word)]
            n, chance = total[here], own_share[pair][at].astype(float)
            chance = (chance + back[here][before].astype(float) * p[here][word]) / (_STRENGTH + n[before])
            values = (np.ones(len(text)), n[word] > 0, np.log10((n + 0.5) / floor)[word], np.log10(np.maximum(chance, 1e-300)))
            out.append(np.array([np.bincount(text, x, minlength=texts) for x in values]))
        size, known, base, scored = np.concatenate(out, axis=1)
        counts = {"n_tokens": size.astype(np.int64), "n_known": known.astype(np.int64), "train_tokens": np.full(len(size), tokens)}
        return pa.table({"id": rows["id"], "train": rows["train"], **counts, "base_score": base, "score": scored})

    schema = docs.select("id", "train").schema
    for name in ("n_tokens", "n_known", "train_tokens"):
        schema = schema.add(name, "long")
    schema = schema.add("base_score", "double").add("score", "double")
    return groups.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(score, schema)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document; those of id remainder 1 of 5 are held out of training."""
    docs = documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text", (remainder_of_id("doc_id", 5) != 1).alias("train"))
    return score_texts(docs).select(
        F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
