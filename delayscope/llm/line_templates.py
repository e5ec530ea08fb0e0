"""Recurring lines across documents, found by log templates.

A tree sorts lines by their number of words, with words that hold a digit
treated as variable. The lines of a leaf are compared word by word: those that
agree in all fixed words share a template, and so do longer lines that agree in
all but one stretch of up to a quarter of their words, such as a name. Templates
that recur in enough documents are boilerplate, and their lines are dropped.
Lines that are mostly variable, such as rows of numbers, have no template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm import text as tx
from delayscope.llm.store import stored

#: Shorter lines have no variable words.
SHORTEST = 4
#: Documents that make a template recur; lines of LONG words recur from two on.
DOCUMENTS = 5
LONG = 50
#: Words of a line that must be fixed.
FIXED_SHARE = 0.5
#: Parts of a line; two neighbouring ones may differ between lines of a template.
#: Lines with fewer words than parts must agree in all of them.
PARTS = 8


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first byte of every line, line, key and words of every template that a line fits).

    Words count as 0 for templates with a stretch that may differ.
    """
    edges = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1])
    found = tx.words(tx.lower(data), offsets)
    if not len(found.hash):
        return edges, np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    digits = np.concatenate(([0], np.cumsum((data >= 48) & (data <= 57))))
    line = np.searchsorted(edges, found.start, side="right") - 1
    first = tx.segment_starts(line)
    count = np.diff(np.append(first, len(line)))
    variable = (digits[found.end] > digits[found.start]) & np.repeat(count >= SHORTEST, count)
    word = np.where(variable, np.uint64(0), found.hash)
    place = (np.arange(len(line)) - np.repeat(first, count)).astype(np.uint64)
    # Sums of placed words: those of a line without a stretch are a difference.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(tx.mix(word + tx.mix(place + np.uint64(1))), dtype=np.uint64)))
    fixed = np.concatenate(([0], np.cumsum(~variable)))
    whole, n_fixed = sums[first + count] - sums[first], fixed[first + count] - fixed[first]
    own = np.flatnonzero(n_fixed >= FIXED_SHARE * count)
    lines, keys, counts = [line[first][own]], [tx.mix(whole[own] + count[own].astype(np.uint64))], [count[own]]
    for part in range(PARTS - 1):
        start, end = first + part * count // PARTS, first + (part + 2) * count // PARTS
        own = np.flatnonzero((count >= PARTS) & (n_fixed - (fixed[end] - fixed[start]) >= FIXED_SHARE * count))
        left = (whole - (sums[end] - sums[start]))[own]
        lines.append(line[first][own])
        keys.append(tx.mix(left + tx.mix(count[own].astype(np.uint64) * np.uint64(PARTS) + np.uint64(part))))
        counts.append(np.zeros(len(own), np.int64))
    return edges, np.concatenate(lines), np.concatenate(keys), np.concatenate(counts)


def _templates():
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tx.blocks(batches):
            edges, line, key, count = _lines(data, offsets)
            doc = np.searchsorted(offsets, edges[line], side="right") - 1
            order = np.lexsort((key, doc))
            doc, key, count = doc[order], key[order], count[order]
            # A line that is all of its text is a matter of whole documents.
            several = np.bincount(np.searchsorted(offsets, edges[edges < len(data)], side="right") - 1, minlength=rows.num_rows) > 1
            new = np.append(True, (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])) if len(doc) else np.zeros(0, bool)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(doc[new])), pa.array(key[new].view(np.int64)), pa.array((count[new] >= LONG) & several[doc[new]]),
                 pa.array(count[new] == 0)],
                names=["id", "template", "long", "varies"])

    return run


def _dropped():
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tx.blocks(batches):
            edges, line, key, _ = _lines(data, offsets)
            doc = np.searchsorted(offsets, edges[line], side="right") - 1
            lists = rows.column("templates")
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            known = tx.mix(lists.flatten().to_numpy().view(np.uint64)) + np.repeat(np.arange(len(counts)), counts).astype(np.uint64)
            out = np.unique(line[np.isin(tx.mix(key) + doc.astype(np.uint64), known)])
            ends = np.append(edges[1:], len(data))
            keep = np.ones(len(data), bool)
            for k in out:
                keep[edges[k]:ends[k]] = False
            gone = np.bincount(np.searchsorted(offsets, edges[out], side="right") - 1, minlength=rows.num_rows)
            total = np.bincount(np.searchsorted(offsets, edges[edges < len(data)], side="right") - 1, minlength=rows.num_rows)
            texts = rows.column("text").to_pylist()
            for k in np.flatnonzero(gone):
                lo, hi = offsets[k], offsets[k + 1]
                left = data[lo:hi][keep[lo:hi]].tobytes().decode()
                # The line break before a dropped last line goes with it.
                texts[k] = left[:-1] if not keep[hi - 1] and left.endswith("\n") else left
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(total.astype(np.int64)), pa.array(gone.astype(np.int64)), pa.array(texts, pa.string())],
                names=["id", "n_lines", "n_dropped", "text"])

    return run


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", documents: int = DOCUMENTS) -> DataFrame:
    """One row per document: id, n_lines, n_dropped, text without recurring lines.

    A template recurs if at least `documents` documents have a line of it, and
    such lines go everywhere. Of lines that only resemble each other, the one with
    the smallest id stays. Equal lines of LONG words or more recur from two
    documents on; below `documents`, the one with the smallest id keeps them, so
    no passage is lost, and so does a text that is nothing but that line. A
    document keeps its other lines as they are; a null text stays null with no
    lines. Ids must be unique; rows that repeat an id count as further documents.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    lines = stored(source.mapInArrow(_templates(), "id bigint, template bigint, long boolean, varies boolean"), "lines")
    recurring = (lines.groupBy("template").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"), F.max("long").alias("any_long"))
                      .filter((F.col("n") >= documents) | (F.col("any_long") & (F.col("n") > 1))))
    everywhere = (F.col("n") >= documents) & ~F.col("varies")
    own = (lines.join(recurring, "template").filter(everywhere | ((F.col("long") | F.col("varies")) & (F.col("id") > F.col("first"))))
                .groupBy("id").agg(F.collect_set("template").alias("templates")))
    return (source.join(own, "id", "left").mapInArrow(
        _dropped(), "id bigint, n_lines bigint, n_dropped bigint, text string").withColumnRenamed("id", id_col))
