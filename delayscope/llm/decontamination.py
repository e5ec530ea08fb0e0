"""Benchmark passages in documents, reworded ones included.

A randomised singular value decomposition of passages, weighted by TF-IDF over
hashed word cells, gives a latent space. Windows of every document, about as
long as an item, whose cosine with the item is high are candidates. An item
counts as leaked if the longest common subsequence of words covers most of it
and also most of its answer.

A lookup of words audits the cosine and adds what it misses: so few of an item's
words may be missing that one of any larger set of them must stand in the
document, and the rarest such set of every item is looked up everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm import text as tx
from delayscope.operators.ordered import materialise

CELL_BITS = 13
#: Dimensions of the latent space for each binary digit of the number of items.
RANK = 16
#: Least cosine of a candidate window. A place that keeps COVERED of an item's words has about that cosine.
NEAR = 0.5
#: Windows begin and end at every GRID-th word of a text.
GRID = 4
#: About this many passages, chosen by hash, fit the space; all passages are searched.
FIT_PASSAGES = 16_000
FIT_TASKS = 2
#: Words of a passage, and of places of an item that are compared as one.
PASSAGE = 32
STEP = 8
#: Words besides half the item's own number that may stand between its words, before and behind any of them.
SLACK = 16
#: Items are searched in sets of this many.
ITEM_SET = 10_000
SHORTEST_ITEM = 5
COVERED = 0.65
#: Words looked at together.
PIECE = 1 << 19
#: Share of an item's words, at its end, that holds the answer where no question mark tells.
ANSWER = 0.25


class Items(NamedTuple):
    """Benchmark items with an index of the words to look up and one of all their words."""

    ids: np.ndarray
    words: list[np.ndarray]
    answer: list[int]
    vectors: np.ndarray
    #: Distinct words to look up; those from first[k] on are item and place of word k.
    sought: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    #: Distinct (item, word) keys and how often the item has the word.
    keys: np.ndarray
    times: np.ndarray


def _found(data: np.ndarray, offsets: np.ndarray) -> tuple[tx.Words, np.ndarray]:
    found = tx.words(tx.lower(data), offsets)
    return found, (found.hash >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _passages(doc: np.ndarray) -> np.ndarray:
    """First word of each passage within a text; a text ends its last one."""
    first = tx.segment_starts(doc)
    place = np.arange(len(doc)) - np.repeat(first, np.diff(np.append(first, len(doc))))
    return np.flatnonzero(place % PASSAGE == 0)


def _least(n: int) -> int:
    """Words of `n` that make up COVERED of them."""
    return next(k for k in range(int(n * COVERED), n + 1) if k / n >= COVERED)


def _pieces(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of entries whose sizes add up to about PIECE."""
    total, lo = np.cumsum(sizes), 0
    while lo < len(sizes):
        hi = max(int(np.searchsorted(total, total[lo] - sizes[lo] + PIECE, side="right")), lo + 1)
        yield slice(lo, hi)
        lo = hi


def _spread_out(first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(range, index) of every index in the ranges of `length` from `first` on."""
    owner = np.repeat(np.arange(len(first)), length)
    return owner, np.arange(len(owner)) + np.repeat(first - np.cumsum(length) + length, length)


def _keys(words: np.ndarray, item: np.ndarray) -> np.ndarray:
    return tx.mix(words + tx.mix(item.astype(np.uint64) + np.uint64(1)))


def _indexed(ids: list[int], words: list[np.ndarray], answer: list[int], vectors: np.ndarray, rare: list[np.ndarray]) -> Items:
    """Items with their indexes; `rare` is higher for words that fewer passages hold."""
    item, place = [], []
    for k, (own, tail) in enumerate(zip(words, answer)):
        # Both the item and its answer must be covered; the set that is seen less often is looked up.
        options = []
        for start in (0, tail):
            n = len(own) - start
            options.append(start + np.argsort(-rare[k][start:], kind="stable")[:n - _least(n) + 1])
        picked = min(options, key=lambda at: np.exp(-rare[k][at]).sum())
        item.append(np.full(len(picked), k))
        place.append(picked)
    item, place = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (item, place))
    word = np.array([words[k][at] for k, at in zip(item, place)], np.uint64)
    order = np.argsort(word, kind="stable")
    sought, first = np.unique(word[order], return_index=True)
    owner = np.repeat(np.arange(len(words)), [len(own) for own in words])
    keys, times = np.unique(_keys(np.concatenate([np.zeros(0, np.uint64), *words]), owner), return_counts=True)
    return Items(np.array(ids, np.int64), words, answer, vectors, sought, np.append(first, len(word)), item[order], place[order], keys, times)


def _survey(rate: float):
    """Count the passages that hold each cell, and pick passages by a hash of their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(1 << CELL_BITS, np.int64), 0
        picked = []
        for rows, data, offsets in tx.blocks(batches):
            found, cells = _found(data, offsets)
            if not len(cells):
                continue
            start = _passages(found.doc)
            passage = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(cells))))
            pairs = np.unique(passage << CELL_BITS | cells)
            total += np.bincount(pairs & ((1 << CELL_BITS) - 1), minlength=1 << CELL_BITS)
            n += len(start)
            chance = np.add.reduceat(found.hash, start)
            for k in np.flatnonzero(tx.mix(chance) < np.uint64(min(rate, 1) * (2**64 - 2**11))):
                end = start[k + 1] if k + 1 < len(start) else len(cells)
                picked.append(cells[start[k]:end].astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(["counts"] + ["passage"] * len(picked)), pa.array([n] + [0] * len(picked), pa.int64()),
             pa.array([total, *picked], pa.list_(pa.int64()))], names=["kind", "n", "cells"])

    return run


def _stepped(lists: list, idf: np.ndarray, start: np.ndarray) -> np.ndarray:
    """One step of the randomised decomposition, A' (A start), for passages given by their cells."""
    out = np.zeros_like(start)
    for lo in range(0, len(lists), 512):
        rows = np.zeros((len(lists[lo:lo + 512]), len(idf)), np.float32)
        for k, cells in enumerate(lists[lo:lo + 512]):
            np.add.at(rows[k], cells, 1)
        rows *= idf
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
        out += rows.T @ (rows @ start)
    return out


def _power(idf: np.ndarray, start: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros_like(start)
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                out += _stepped(batch.column("cells").slice(k, 512).to_pylist(), idf, start)
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()])], names=["part"])

    return run


def _common(item: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, int]:
    """Which words of the item lie on a longest common subsequence with `words`, and where in `words` it begins."""
    place = {w: 0 for w in item.tolist()}
    for k, w in enumerate(item.tolist()):
        place[w] |= 1 << k
    full = (1 << len(item)) - 1
    rows, state = [], full
    for w in words.tolist():
        match = state & place.get(w, 0)
        state = ((state + match) | (state - match)) & full
        rows.append(state)
    # A cleared bit raises the common length by one; walk back to the words that did it.
    hit, first = np.zeros(len(item), bool), 0
    k, i = len(rows) - 1, len(item) - 1
    length = [~r & full for r in rows]
    values = words.tolist()
    own = item.tolist()
    while k >= 0 and i >= 0:
        if own[i] == values[k]:
            hit[i], first = True, k
            i, k = i - 1, k - 1
        elif k and (length[k - 1] & ((2 << i) - 1)).bit_count() == (length[k] & ((2 << i) - 1)).bit_count():
            k -= 1
        else:
            i -= 1 if k or (length[k] & ((1 << i) - 1)) else i + 1
    return hit, first


def _near(found: tx.Words, cells: np.ndarray, table: np.ndarray, items: Items) -> Iterator[tuple[np.ndarray, ...]]:
    """(item, text, first word) of windows whose cosine with the item is at least NEAR."""
    top = tx.segment_starts(found.doc)
    count = np.diff(np.append(top, len(found.doc)))
    start = np.flatnonzero((np.arange(len(found.doc)) - np.repeat(top, count)) % GRID == 0)
    length = np.diff(np.append(start, len(found.doc)))
    total = np.zeros((len(start) + 1, table.shape[1]), np.float32)
    # The row behind the last cell is zero and stands for words past the end of a text.
    padded = np.stack([np.where(length > k, cells[np.minimum(start + k, len(cells) - 1)], len(table) - 1) for k in range(GRID)])
    for lo in range(0, len(start), 2048):
        for part in padded[:, lo:lo + 2048]:
            total[lo + 1:lo + 1 + len(part)] += table[part]
    np.cumsum(total, axis=0, out=total)
    text = found.doc[start]
    last = np.searchsorted(text, text, side="right")
    steps = np.ceil(np.array([len(own) for own in items.words]) / GRID)
    # Items of about one length share their windows.
    steps = np.rint(1.25 ** np.rint(np.log(steps) / np.log(1.25))).astype(np.int64)
    for size in np.unique(steps):
        own = np.flatnonzero(steps == size)
        begin = np.arange(0, len(start), max(size // 4, 1))
        window = total[np.minimum(begin + size, last[begin])] - total[begin]
        least = NEAR * np.sqrt(np.einsum("nd,nd->n", window, window))
        for lo in range(0, len(own), 256):
            some = own[lo:lo + 256]
            at, item = np.nonzero(window @ items.vectors[some].T > least[:, None])
            yield some[item], text[begin[at]], start[begin[at]]


def _sharing(found: tx.Words, items: Items) -> Iterator[tuple[np.ndarray, ...]]:
    """(item, text, first word) of places with one of the words looked up for the item."""
    at = np.minimum(np.searchsorted(items.sought, found.hash), len(items.sought) - 1)
    seen = np.flatnonzero(items.sought[at] == found.hash)
    at = at[seen]
    sizes = np.array([len(own) for own in items.words])
    count = items.first[at + 1] - items.first[at]
    for piece in _pieces(count):
        owner, probe = _spread_out(items.first[at[piece]], count[piece])
        word, item = seen[piece][owner], items.item[probe]
        # Where the item would start, in steps; one step is compared once.
        step = (word - items.place[probe]) // STEP + int(sizes.max())
        text = found.doc[word]
        _, one = np.unique((text * (len(found.doc) + 2 * int(sizes.max())) + step) * len(sizes) + item, return_index=True)
        yield item[one], text[one], (step[one] - int(sizes.max())) * STEP


def _places(found: tx.Words, items: Items, candidates: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[int, int, int]]:
    """(item, first word, past the last) of candidates with enough of its words in any order."""
    sizes = np.array([len(own) for own in items.words])
    least = np.array([_least(n) for n in sizes])
    for item, text, begin in candidates:
        slack = sizes[item] // 2 + SLACK
        top, bottom = np.searchsorted(found.doc, text), np.searchsorted(found.doc, text, side="right")
        lo = np.maximum(begin - slack, top)
        length = np.minimum(begin + STEP + sizes[item] + slack, bottom) - lo
        for part in _pieces(length):
            owner, near = _spread_out(lo[part], length[part])
            key = _keys(found.hash[near], item[part][owner])
            known = np.minimum(np.searchsorted(items.keys, key), len(items.keys) - 1)
            good = items.keys[known] == key
            pair = np.unique(owner[good] * len(items.keys) + known[good])
            shared = np.bincount(pair // len(items.keys), weights=items.times[pair % len(items.keys)], minlength=len(lo[part]))
            for k in np.flatnonzero(shared >= least[item[part]]) + part.start:
                yield int(item[k]), int(lo[k]), int(lo[k] + length[k])


def _search(table: np.ndarray, items: Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tx.blocks(batches):
            found, cells = _found(data, offsets)
            if not len(cells) or not len(items.ids):
                continue
            best: dict[tuple[int, int], tuple[int, float, bool]] = {}
            for by_cosine, candidates in ((True, _near(found, cells, table, items)), (False, _sharing(found, items))):
                for item, lo, hi in _places(found, items, candidates):
                    owner = int(found.doc[lo])
                    _, covered, before = best.get((owner, item), (0, 0.0, by_cosine))
                    if covered == 1:
                        continue
                    hit, first = _common(items.words[item], found.hash[lo:hi])
                    if hit.mean() >= COVERED and hit[items.answer[item]:].mean() >= COVERED and hit.mean() > covered:
                        best[owner, item] = (lo + first, float(hit.mean()), before)
            if best:
                owner, item = map(list, zip(*best))
                start, covered, by_cosine = map(np.array, zip(*best.values()))
                top, bottom = (np.searchsorted(found.doc, owner, side=side) for side in ("left", "right"))
                vectors = np.array([table[cells[lo:min(lo + len(items.words[k]), hi)]].sum(axis=0)
                                    for lo, hi, k in zip(start, bottom, item)])
                cosine = np.einsum("nd,nd->n", vectors, items.vectors[item]) / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(pa.array(owner)), pa.array(items.ids[item]), pa.array(start - top),
                     pa.array(cosine.astype(np.float64)), pa.array(covered), pa.array(by_cosine)],
                    names=["id", "item_id", "near_word", "cosine", "covered", "by_cosine"])

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per (document, benchmark item) found in it: id, item_id, near_word, cosine, covered, by_cosine.

    `covered` is the share of the item's words on a longest common subsequence
    that begins at word `near_word`; it must reach COVERED for the whole
    item and for its answer, the words after the last question mark or else
    the last quarter. All such places are found, whatever the number of items.
    `cosine` compares the place with the item in the latent space. `by_cosine`
    tells whether the cosine search found the leak; the share of such rows is
    its recall, and the lookup of words found the others. Repeated rows give
    repeated results. Null and blank texts match nothing, nor do items under SHORTEST_ITEM words. The
    benchmark is read to the driver, as the stated query set; it is searched in
    sets of bounded size.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    survey = materialise(source.select("text").mapInArrow(_survey(FIT_PASSAGES * 200 / max(size, 1)),
                                                          "kind string, n bigint, cells array<bigint>"))
    counts = survey.filter("kind = 'counts'").select("n", F.posexplode("cells"))
    held = np.zeros(1 << CELL_BITS)
    for row in counts.groupBy("pos").agg(F.sum("col").alias("held")).toLocalIterator():
        held[row.pos] = row.held
    passages = survey.filter("kind = 'counts'").agg(F.sum("n")).first()[0] or 0
    idf = np.log((1 + passages) / (1 + held)).astype(np.float32) + np.float32(0.01)

    queries = benchmark.select(F.col(item_col).cast("bigint").alias("id"), F.col(item_text_col).alias("text")).toArrow()
    ids, words, answer, parts = [], [], [], []
    for item, text in zip(queries.column("id").to_pylist(), queries.column("text").to_pylist()):
        raw = np.frombuffer((text or "").encode(), np.uint8)
        found, cells = _found(raw, np.array([0, len(raw)]))
        if len(cells) < SHORTEST_ITEM:
            continue
        question = (text or "").encode().rfind(b"?")
        tail = int(np.searchsorted(found.start, question)) if question >= 0 else len(cells)
        answer.append(tail if tail < len(cells) else int(len(cells) * (1 - ANSWER)))
        parts.append(cells)
        ids.append(item)
        words.append(found.hash)
    # The space holds the benchmark's own passages and those of the documents.
    start = np.random.default_rng(7).standard_normal((1 << CELL_BITS, RANK * max(len(ids).bit_length(), 8))).astype(np.float32)
    spread = sum(np.frombuffer(row.part, np.float32).reshape(start.shape).astype(np.float64) for row in
                 survey.filter("kind = 'passage'").coalesce(FIT_TASKS).mapInArrow(_power(idf, start), "part binary").toLocalIterator())
    spread = spread / max(np.abs(spread).max(), 1e-9)
    spread += _stepped(parts, idf, start)
    # With fewer passages than dimensions, random directions fill the basis.
    basis, energy, _ = np.linalg.svd(spread + 1e-6 * start, full_matrices=False)
    # Directions that most passages share, such as their language, count no more than the others.
    table = np.vstack([idf[:, None] * basis / np.sqrt(energy), np.zeros(len(energy))]).astype(np.float32)

    out = None
    for lo in range(0, max(len(ids), 1), ITEM_SET):
        some = slice(lo, lo + ITEM_SET)
        vectors = np.array([table[cells].sum(axis=0) for cells in parts[some]], np.float32).reshape(-1, table.shape[1])
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        items = _indexed(ids[some], words[some], answer[some], vectors, [idf[cells] for cells in parts[some]])
        part = source.mapInArrow(_search(table, items), "id bigint, item_id bigint, near_word bigint, cosine double, covered double, by_cosine boolean")
        out = part if out is None else out.unionByName(part)
    return out.withColumnRenamed("id", id_col)
