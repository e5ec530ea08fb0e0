"""Repeated passages: removal of every byte that a long enough repeated string covers.

Suffixes are compared by fingerprints of their first bytes, block by block.
A difference cover (residues whose differences give every number modulo the
period) picks a sample of all text positions. Two equal strings longer than the
period always have sample positions at the same distance from their starts, so
a first round that ranks only the sample finds all regions that can take part
in a repeat. Long ties are settled next: regions are cut into segments where
their content says so, and of segments that are equal with all that follows
them for the length of a repeat, only one goes on. Last, the suffixes that are
left are sorted, one bucket at a time; those with equal keys are repeats.
Memory is bounded by a bucket and by a block of text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm import text as tx
from delayscope.llm.store import stored

#: Share of the repeat length that the cover may use as its period.
PERIOD_SHARE = 0.8
BLOCK = 2 << 20
#: Segments start where the hash of the next MARK bytes is a multiple of SEGMENT.
MARK, SEGMENT = 24, 192
#: Bytes of text behind one bucket of sample keys.
BUCKET_TEXT = 32 << 20
_BUCKET = "bucket int, ids binary, counts binary, places binary, keys binary"


def difference_cover(limit: int) -> tuple[int, np.ndarray]:
    """(period, residues): a perfect difference set for the largest q*q+q+1 <= limit, q prime.

    The residues are the exponents k for which x^k, in the field of q^3
    elements, lies in a fixed plane (Singer's construction).
    """
    q = max(p for p in range(2, limit) if p * p + p + 1 <= limit and all(p % d for d in range(2, p)))
    period = q * q + q + 1
    for a in range(q):
        for b in range(q):
            for c in range(1, q):
                # Powers of x modulo x^3 = a x^2 + b x + c, as (1, x, x^2) parts.
                part, seen = (0, 1, 0), [0]
                for k in range(1, period + 1):
                    if part[2] == 0 and k < period:
                        seen.append(k)
                    if part[1] == part[2] == 0:
                        break
                    part = (part[2] * c % q, (part[0] + part[2] * b) % q, (part[1] + part[2] * a) % q)
                differences = {(i - j) % period for i in seen for j in seen}
                if k == period and len(differences) == period:
                    return period, np.array(seen)
    raise ValueError(f"no difference cover up to {limit}")


def _pack(values: np.ndarray, size: int | None = None) -> bytes:
    """Integers as byte planes, which compress well where the upper bytes repeat; the lowest `size` if given."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.dtype.itemsize).T[:size]).tobytes()


def _unpack(raw: bytes, dtype: type, size: int | None = None) -> np.ndarray:
    planes = np.frombuffer(raw, np.uint8).reshape(size or np.dtype(dtype).itemsize, -1)
    out = np.zeros((planes.shape[1], np.dtype(dtype).itemsize), np.uint8)
    out[:, :len(planes)] = planes.T
    return out.reshape(-1).view(dtype)


def _key_bytes(kind: type) -> int:
    # Seven bytes and the bucket tell strings apart as well as is needed.
    return min(np.dtype(kind).itemsize, 7)


def _by_bucket(ids: np.ndarray, doc: np.ndarray, place: np.ndarray, key: np.ndarray, buckets: int, kind: type) -> pa.RecordBatch:
    """Fingerprints as rows (bucket, ids, counts, places, keys); `place` rises within each text."""
    bucket = ((key >> np.uint64(33)) % np.uint64(buckets)).astype(np.uint32)
    order = np.argsort(bucket, kind="stable")
    doc, place, key = doc[order], place[order].astype(np.uint32), key[order].astype(kind)
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    out = []
    for b in np.flatnonzero(np.diff(edges)):
        own = slice(edges[b], edges[b + 1])
        first = tx.segment_starts(doc[own])
        out.append((b, _pack(np.diff(ids[doc[own][first]], prepend=0)),
                    _pack(np.diff(np.append(first, edges[b + 1] - edges[b])).astype(np.uint32)),
                    _pack(np.diff(place[own], prepend=np.uint32(0))), _pack(key[own], _key_bytes(kind))))
    columns = list(zip(*out)) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
                                      names=["bucket", "ids", "counts", "places", "keys"])


def _positions(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """All positions that lie in some [first, last)."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last, -1)
    return np.flatnonzero(np.cumsum(change[:-1]) > 0)


def _keyed(buckets: int, length: int, kind: type, choose):
    """Rows (bucket, ids, counts, places, keys): fingerprints of the strings at chosen positions.

    `choose(rows, offsets, sums)` gives positions in the piece. The strings are
    `length` bytes long, or end where `choose` says if it gives ends as well.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tx.blocks(batches, limit=BLOCK):
            sums = tx.prefix_sums(data)
            at, end = choose(rows, offsets, sums), None
            if isinstance(at, tuple):
                at, end = at
            if not len(at):
                continue
            key = tx.span_hashes(sums, at, at + length if end is None else end)
            doc = np.searchsorted(offsets, at, side="right") - 1
            yield _by_bucket(rows.column("id").to_numpy(), doc, at - offsets[doc], key, buckets, kind)

    return run


def _shared_windows(buckets: int, size: int, step: int):
    """Fingerprints of runs of `size` words, one at least of any `step` that follow one another.

    The smallest of `step` fingerprints is taken, so equal passages give equal runs wherever they stand.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tx.blocks(batches, limit=BLOCK):
            found = tx.words(tx.lower(data), offsets)
            n = len(found.hash) - size - step + 2
            if n < 1:
                continue
            at = np.arange(n + step - 1)
            key = tx.span_hashes(tx.prefix_sums(found.hash), at, at + size)
            least = np.lib.stride_tricks.sliding_window_view(key, step).argmin(axis=1) + np.arange(n)
            whole = found.doc[:n] == found.doc[size + step - 2:]
            at = np.unique(least[whole])
            doc = found.doc[at]
            first = np.searchsorted(found.doc, np.arange(rows.num_rows))
            yield _by_bucket(rows.column("id").to_numpy(), doc, at - first[doc], key[at], buckets, np.uint32)

    return run


def _repeated(kind: type, across: bool = False):
    """Sort one bucket of fingerprints; give the positions whose fingerprint is not unique.

    With `across`, those that another text has too. Of each group of equal fingerprints one place is negative (-1 - position).
    """
    def run(table: pa.Table) -> pa.Table:
        column = {name: table.column(name).to_pylist() for name in ("ids", "counts", "places", "keys")}
        counts = np.concatenate([_unpack(x, np.uint32) for x in column["counts"]])
        ids = np.repeat(np.concatenate([np.cumsum(_unpack(x, np.int64)) for x in column["ids"]]), counts)
        places = np.concatenate([np.cumsum(_unpack(x, np.uint32), dtype=np.uint32) for x in column["places"]])
        keys = np.concatenate([_unpack(x, kind, _key_bytes(kind)) for x in column["keys"]])
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        lead = np.zeros(len(keys), bool)
        lead[order[np.append(True, ~same)]] = True
        if across:
            starts = np.flatnonzero(np.append(True, ~same))
            several = np.minimum.reduceat(ids[order], starts) != np.maximum.reduceat(ids[order], starts)
            twice[order] = np.repeat(several, np.diff(np.append(starts, len(keys))))
        ids, lead, places = ids[twice], lead[twice], places[twice].astype(np.int32)
        places = np.where(lead, -1 - places, places)
        order = np.argsort(ids, kind="stable")
        ids, places = ids[order], places[order]
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, np.int64)
        return pa.table({"id": pa.array(ids[first]),
                         "places": pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)).astype(np.int32)), pa.array(places))})

    return run


def _listed(rows: pa.RecordBatch, offsets: np.ndarray, name: str, leads: bool = True) -> np.ndarray:
    """The positions in a list column, counted from the start of the piece; null is an empty list."""
    column = rows.column(name)
    counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    places = column.flatten().to_numpy().astype(np.int64)
    start = np.repeat(offsets[:-1], counts)
    return np.where(places < 0, -1 - places, places)[leads | (places >= 0)] + start[leads | (places >= 0)]


def _segments(sums: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut the possible starts of each text into segments at places that its content decides."""
    size = np.diff(offsets)
    long = np.flatnonzero(size >= length)
    at = np.arange(max(0, len(sums) - MARK))
    at = at[tx.span_hashes(sums, at, at + MARK) % np.uint64(SEGMENT) == 0]
    doc = np.searchsorted(offsets, at, side="right") - 1
    at = at[(at + length <= offsets[doc + 1]) & (at + MARK <= offsets[doc + 1])]
    first = np.union1d(at, offsets[long])
    doc = np.searchsorted(offsets, first, side="right") - 1
    # Empty texts share an offset with the next text; the last of them owns the bytes.
    last = np.minimum(np.append(first[1:], np.iinfo(np.int64).max), offsets[doc + 1] - length + 1)
    return first, last


def _cut(length: int):
    """Remove the strings that start at `starts` or in the segments at `whole`; hash what is left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tx.blocks(batches):
            at = _listed(rows, offsets, "starts")
            first, last = _segments(tx.prefix_sums(data), offsets, length)
            full = np.searchsorted(first, _listed(rows, offsets, "whole"))
            gone = np.zeros(len(data) + 1, bool)
            gone[_positions(np.append(at, first[full]), np.append(at + length, last[full] + length - 1), len(data))] = True
            removed, spans, digests = [], [], []
            for lo, hi in zip(offsets[:-1], offsets[1:]):
                own = gone[lo:hi]
                removed.append(int(own.sum()))
                spans.append(int(np.count_nonzero(np.diff(own.astype(np.int8), prepend=0) == 1)))
                digests.append(hashlib.sha256(data[lo:hi][~own].tobytes()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
                names=["id", "n_removed", "n_spans", "digest"])

    return run


def _words_in_runs(size: int, step: int, least: int):
    """Words covered by the runs of `size` words at `places`, where at least `least` of them follow one another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = []
            for places in batch.column("shared"):
                at = places.values.to_numpy().astype(np.int64)
                at = np.sort(np.where(at < 0, -1 - at, at))
                ends = np.flatnonzero(np.append(np.diff(at) > step, True))
                length = at[ends] + size - at[np.append(0, ends[:-1] + 1)]
                counts.append(int(length[length >= least].sum()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64())], names=["id", "n_shared_words"])

    return run


def shared_passages(source: DataFrame, buckets: int, words: int = 51) -> DataFrame:
    """(id, n_shared_words): words in passages that another document has too, however they are spaced and cased.

    Every shared passage of `words` words counts; ones that are up to a quarter shorter may.
    """
    size, step = words * 2 // 5, words // 6
    windows = source.mapInArrow(_shared_windows(buckets, size, step), _BUCKET)
    found = windows.groupBy("bucket").applyInArrow(_repeated(np.uint32, across=True), "id bigint, places array<int>")
    return (found.groupBy("id").agg(F.flatten(F.collect_list("places")).alias("shared"))
                 .mapInArrow(_words_in_runs(size, step, words - 2 * (step - 1)), "id bigint, n_shared_words bigint"))


def repeated_passages(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans, kept_sha256, n_shared_words.

    Removed are all bytes covered by a string of `length` UTF-8 bytes that also
    starts anywhere else, in another document or the same one, overlaps
    included, judged on the input. `n_spans` counts the runs removed, and
    `kept_sha256` is the hash of what is left, put together. `n_shared_words`
    counts the words in passages of more than 50 words that another document
    holds too (see `shared_passages`), which may be shorter than `length` bytes. Null and shorter
    texts lose nothing. Ids must be whole numbers; rows that repeat an id and
    its text each count as a place of their own.
    """
    period, cover = difference_cover(int(length * PERIOD_SHARE))
    shortest = length - period + 1
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_TEXT)

    def sample(rows: pa.RecordBatch, offsets: np.ndarray, sums: np.ndarray) -> np.ndarray:
        size = np.diff(offsets)
        long = np.flatnonzero(size >= length)
        rounds = -(-size[long] // period)
        start = np.repeat(offsets[long], rounds)
        turn = np.arange(rounds.sum()) - np.repeat(np.cumsum(rounds) - rounds, rounds)
        at = ((start + turn * period)[:, None] + cover).ravel()
        return at[at + shortest <= np.repeat(np.repeat(offsets[long + 1], rounds), len(cover))]

    def suspects(rows: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
        """Starts from which a repeat can reach a repeated sample string."""
        at = _listed(rows, offsets, "places")
        doc = np.searchsorted(offsets, at, side="right") - 1
        first = np.maximum(at - period + 1, offsets[doc])
        last = np.maximum(np.minimum(at + 1, offsets[doc + 1] - length + 1), first)
        return _positions(first, last, int(offsets[-1]) + 1)

    def suspect_segments(rows: pa.RecordBatch, offsets: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, last = _segments(sums, offsets, length)
        used = np.unique(np.searchsorted(first, suspects(rows, offsets), side="right") - 1)
        return first[used], last[used] + length - 1

    def open_starts(rows: pa.RecordBatch, offsets: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Suspects, but for segments that repeat another one whole."""
        at = suspects(rows, offsets)
        first, _ = _segments(sums, offsets, length)
        copied = np.isin(first, _listed(rows, offsets, "whole", leads=False))
        return at[~copied[np.searchsorted(first, at, side="right") - 1]] if len(at) else at

    def places(keyed: DataFrame, kind: type, name: str) -> DataFrame:
        found = keyed.groupBy("bucket").applyInArrow(_repeated(kind), "id bigint, places array<int>")
        return found.groupBy("id").agg(F.flatten(F.collect_list("places")).alias(name))

    regions = places(source.mapInArrow(_keyed(buckets, shortest, np.uint32, sample), _BUCKET), np.uint32, "places")
    touched = stored(source.join(regions, "id"), "regions")
    segments = places(touched.mapInArrow(_keyed(buckets, length, np.uint64, suspect_segments), _BUCKET), np.uint64, "whole")
    touched = stored(touched.join(segments, "id", "left"), "segments")
    starts = places(touched.mapInArrow(_keyed(buckets, length, np.uint64, open_starts), _BUCKET), np.uint64, "starts")
    cut = (touched.select("id", "text", "whole").join(starts, "id", "left").filter("whole is not null or starts is not null")
                  .mapInArrow(_cut(length), "id bigint, n_removed bigint, n_spans bigint, digest string").distinct())
    whole = source.select("id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    none = F.lit(0).cast("bigint")
    shared = stored(shared_passages(source, buckets), "shared").distinct()
    return whole.join(cut, "id", "left").join(shared, "id", "left").select(
        F.col("id").alias(id_col), "n_bytes", F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("n_spans", none).alias("n_spans"), F.coalesce("digest", "whole").alias("kept_sha256"),
        F.coalesce("n_shared_words", none).alias("n_shared_words"))
