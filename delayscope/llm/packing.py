"""Training sequences of bounded length, packed from whole documents.

Pieces of documents are packed by length alone, so the plan is made from the
number of pieces of each length, whatever the size of the corpus. Pieces longer
than a third of a sequence stand at most twice in one: they are matched
greedily, each with the longest that fits beside it. Shorter pieces, longest
first, then go where they leave the smallest gap. The plan says which pieces of
a length, counted over all tasks, go to which sequences; every task looks up
its own.
"""

from __future__ import annotations

import os
import string
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from delayscope.llm import text as tx
from delayscope.llm.store import stored

#: A task forgets the words it knows once they have more ids than this.
REMEMBERED = 1 << 22
#: It also forgets the parts of words it knows once there are more than this.
REMEMBERED_PARTS = 1 << 19
#: Marks that end a token of letters before them.
END_MARKS = ".,;:!?#$&*%"
#: Bits of a piece's number among those of its length.
RANK_BITS = 48


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _word_encoder(definition: str) -> Callable[[list[bytes]], list[list[int]]]:
    """A function from words to the ids of each.

    Marks at the end of a word are tokens of their own and few words differ by
    them alone, so they are split off first. Plain letters go straight to the
    vocabulary where the tokenizer leaves them as they are.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    letters = string.ascii_lowercase
    plain = (tokenizer.pre_tokenizer.pre_tokenize_str(letters) == [(letters, (0, 26))]
             and tokenizer.normalizer.normalize_str(letters.upper()) == letters)

    known: dict[str, list[int]] = {}

    def encode(words: list[bytes]) -> list[list[int]]:
        if len(known) > REMEMBERED_PARTS:
            known.clear()
        split, new = [], {}
        # Words hold no white space, so all of them are decoded at once.
        for text in b"\n".join(words).decode().split("\n"):
            body = text.rstrip(END_MARKS) if plain else text
            if not body[-1:].lower().isalpha():
                body = text
            # A special token stands for itself in one spelling only.
            if plain and body.isascii() and "<" not in body:
                body = body.lower()
            marks = text[len(body):]
            split.append((body, marks))
            if body not in known:
                new[body] = None
            if marks not in known:
                new[marks] = None
        others = []
        for part in new:
            if plain and part.isascii() and part.isalpha():
                known[part] = [token.id for token in tokenizer.model.tokenize(part.lower())]
            elif part:
                others.append(part)
            else:
                known[part] = []
        known.update(zip(others, (found.ids for found in tokenizer.encode_batch_fast(others, add_special_tokens=False))))
        return [known[body] + known[marks] for body, marks in split]

    return encode


def encoder(definition: str) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]:
    """A function from UTF-8 texts to (all their ids, number of ids per text), without special tokens.

    The tokenizer must split texts at white space and drop it, so that the ids of a
    text are those of its words; each distinct word is then encoded once.
    """
    word_ids = _word_encoder(definition)
    # New words are numbered as they are met.
    numbers = defaultdict(count().__next__)
    # Ids of all known words in a row, and where those of each word end.
    flat, ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        nonlocal numbers, flat, ends
        if len(flat) > REMEMBERED:
            numbers = defaultdict(count().__next__)
            flat, ends = np.zeros(0, np.int32), np.zeros(1, np.int64)
        words = [text.split() for text in texts]
        word = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64)
        new = list(islice(reversed(numbers), len(numbers) - len(ends) + 1))[::-1]
        if new:
            found = word_ids(new)
            flat = np.concatenate([flat, np.fromiter(chain.from_iterable(found), np.int32)])
            ends = np.concatenate([ends, ends[-1] + np.cumsum([len(ids) for ids in found])])
        sizes = ends[word + 1] - ends[word]
        upto = np.concatenate(([0], np.cumsum(sizes)))
        ids = flat[np.arange(upto[-1]) + np.repeat(ends[word] - upto[:-1], sizes)]
        return ids, np.diff(upto[np.cumsum([0, *map(len, words)])])

    return encode


def _pieces(tokenizer: Broadcast, capacity: int, end_id: int):
    """Pieces of the texts of a task; `place` numbers those of one length within the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer.value)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for rows, data, offsets in tx.blocks(batches):
            raw = data.tobytes()
            plain, counts = encode([raw[a:b] for a, b in zip(offsets[:-1], offsets[1:])])
            ids = np.insert(plain, np.cumsum(counts), end_id).astype(np.int32)
            total = counts + 1
            n_pieces = -(-total // capacity)
            doc = np.repeat(np.arange(rows.num_rows), n_pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
            start = piece * capacity
            length = np.minimum(capacity, total[doc] - start)
            order = np.argsort(length, kind="stable")
            place = np.empty(len(doc), np.int64)
            place[order] = np.arange(len(doc)) - np.searchsorted(length[order], length[order])
            place += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            ends = np.concatenate(([0], np.cumsum(length)))
            little = ids.astype("<u4").tobytes()
            checksum = [zlib.crc32(little[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([
                rows.column("id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                pa.array(checksum, pa.int64()), pa.array(np.full(len(doc), task, np.int32)), pa.array(place),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))],
                names=["id", "piece", "start", "length", "checksum", "task", "place", "ids"])

    return run


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, given how many there are of each.

    Rows of (length, first piece, first sequence, pieces per sequence, offset):
    from its first piece on, up to the next row of that length, `pieces per
    sequence` of them stand in each sequence, from `offset` on.
    """
    left = {length: n for length, n in counts.items() if n}
    plan: list[tuple[int, int, int, int, int]] = []
    used = dict.fromkeys(left, 0)
    gaps: list[tuple[int, int, int]] = []
    sequences = 0

    def put(length: int, n: int, first: int, per_sequence: int, offset: int) -> None:
        plan.append((length, used[length], first, per_sequence, offset))
        used[length] += n
        left[length] -= n

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        at = bisect_right(large, capacity - length) - 1
        while at >= 0 and left[large[at]] < (2 if large[at] == length else 1):
            # A single piece cannot stand beside itself; used-up lengths go.
            if not left[large[at]]:
                large.pop(at)
            at -= 1
        other = large[at] if at >= 0 else 0
        n = left[length] if not other else left[length] // 2 if other == length else min(left[length], left[other])
        put(length, n, sequences, 1, 0)
        if other:
            put(other, n, sequences, 1, length)
        if length + other < capacity:
            insort(gaps, (capacity - length - other, sequences, n))
        sequences += n
    for length in sorted((length for length in left if left[length]), reverse=True):
        while left[length]:
            at = bisect_left(gaps, (length,))
            if at == len(gaps):
                n = -(-left[length] // (capacity // length))
                gaps.append((capacity, sequences, n))
                sequences += n
            gap, first, n = gaps.pop(at)
            fit = gap // length
            full = min(n, left[length] // fit)
            if full:
                put(length, full * fit, first, fit, capacity - gap)
                if gap > fit * length:
                    insort(gaps, (gap - fit * length, first, full))
            elif left[length]:
                full, some = 1, left[length]
                put(length, some, first, some, capacity - gap)
                insort(gaps, (gap - some * length, first, 1))
            if n > full:
                insort(gaps, (gap, first + full, n - full))
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, piece, start, length, checksum, sequence_id, offset, ids.

    Each text becomes its token ids and `end_id`; only longer ones than
    `capacity` are cut, into pieces of that length and a rest. `start` counts the
    ids before the piece in its document, `offset` those before it in its
    sequence. `checksum` is the CRC-32 of the ids as little-endian 32-bit
    numbers. `tokenizer` is the path of a definition whose tokens never span
    white space; only Spark's driver reads it.

    A null or empty text is `end_id` alone. Rows with null or repeated ids are
    packed like any other. An empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    light = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = light.select("id").schema
    for name, of in (("piece", "int"), ("start", "bigint"), ("length", "bigint"), ("checksum", "bigint"), ("task", "int"),
                     ("place", "bigint"), ("ids", "array<int>")):
        kind = kind.add(StructField(name, spark.createDataFrame([], f"x {of}").schema["x"].dataType))
    pieces = stored(light.mapInArrow(_pieces(definition, capacity, end_id), kind), "pieces")

    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    # One row per task in each window.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # At most one row per possible length.
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = packing_plan(counts, capacity)
    keys = (plan[:, 0] << RANK_BITS) | plan[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        row = plan[np.searchsorted(keys, (length << RANK_BITS) | rank, side="right") - 1]
        nth = rank - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + nth // row[:, 3], "offset": row[:, 4] + nth % row[:, 3] * length})

    return (pieces.join(before, ["task", "length"])
                  .withColumn("at", placed("length", F.col("place") + F.col("before")))
                  .select(F.col("id").alias(id_col), "piece", "start", "length", "checksum", "at.sequence_id", "at.offset", "ids"))


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of every sequence of `pack_documents`, ready to train on."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", F.flatten("parts.ids").alias("ids"))
