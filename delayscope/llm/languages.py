"""Languages of a document as a mixture, learned from labelled documents.

Every language is a table of byte-trigram log probabilities. The words of a
document are drawn from a mixture of languages; expectation-maximisation
estimates the proportions, and the language set is the one with the highest
likelihood after a penalty for each further language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm import text as tx

CELLS = 1 << 15
EM_STEPS = 8
#: Log-likelihood that each further language must gain, times log(1 + words).
PENALTY = 4.0
UNKNOWN = "und"

# ASCII letters and all bytes of other scripts count as letters; the rest separates words.
_LETTER = np.zeros(256, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


class LanguageModel(NamedTuple):
    languages: list[str]
    log_probs: np.ndarray


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters with two separators before each text, trigram cell ending at each, text starts."""
    letters = np.concatenate([np.insert(_LETTER[data], np.repeat(offsets[:-1], 2), 0), np.zeros(3, np.uint32)])
    code = letters.copy()
    code[1:] |= letters[:-1] << np.uint32(8)
    code[2:] |= letters[:-2] << np.uint32(16)
    cells = (code * np.uint32(2654435761)) >> np.uint32(17)
    return letters, cells, offsets + 2 * np.arange(len(offsets))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = defaultdict(lambda: np.zeros(CELLS, np.int64))
    for rows, data, offsets in tx.blocks(batches):
        letters, cells, starts = _trigrams(data, offsets)
        used = (letters > 0) | (np.concatenate(([0], letters[:-1])) > 0)
        names, which = np.unique(np.array(rows.column("lang").to_pylist(), object), return_inverse=True)
        owner = np.repeat(which, np.diff(np.append(starts[:-1], len(cells))))
        for k, name in enumerate(names):
            total[name] += np.bincount(cells[used & (owner == k)], minlength=CELLS)
    for name, counts in total.items():
        cell = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(cell), pa.string()), pa.array(cell.astype(np.int32)), pa.array(counts[cell])],
            names=["lang", "cell", "n"])


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of (text, lang); rows with a null in either are left out.

    The counts that reach the driver are bounded by languages x CELLS.
    """
    rows = (labelled.filter("text is not null and lang is not null").select("text", "lang")
                    .mapInArrow(_counts, "lang string, cell int, n bigint")
                    .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(rows.column("lang").to_pylist()))
    index = {name: k for k, name in enumerate(languages)}
    counts = np.full((len(languages), CELLS), 0.1)
    which = np.array([index[x] for x in rows.column("lang").to_pylist()], np.int64)
    counts[which, rows.column("cell").to_numpy()] += rows.column("n").to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _mixture(scores: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions (language, text) and log-likelihood per text.

    `scores` holds (language, word) log-likelihoods, words sorted by text,
    and `starts` the first word of each text.
    """
    count = np.diff(np.append(starts, scores.shape[1]))
    top = scores.max(axis=0)
    likelihood = np.exp(np.maximum(scores - top, -60))
    shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(EM_STEPS):
        part = likelihood * np.repeat(shares, count, axis=1)
        part /= np.maximum(part.sum(axis=0), 1e-30)
        shares = np.add.reduceat(part, starts, axis=1) / count
    total = np.log(np.maximum((likelihood * np.repeat(shares, count, axis=1)).sum(axis=0), 1e-30)) + top
    return shares, np.add.reduceat(total, starts, dtype=np.float64)


def _predict(model: LanguageModel):
    names = np.array([*model.languages, UNKNOWN], object)
    n_langs = len(model.languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in tx.blocks(batches):
            n_docs = rows.num_rows
            best, score, fit = np.full(n_docs, n_langs), np.zeros(n_docs), np.zeros(n_docs)
            chosen = np.full(n_docs, "", object)
            letters, cells, starts = _trigrams(data, offsets)
            inside = letters > 0
            first = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
            owner = np.searchsorted(starts, first, side="right") - 1
            # Bytes above 127 may be symbols: such texts count only if a letter is among them.
            ascii_letters = np.add.reduceat(np.append(inside & (letters < 128), 0), starts[:-1]) if n_docs else []
            for k in np.flatnonzero(np.asarray(ascii_letters) == 0):
                if not any(c.isalpha() for c in rows.column("text")[int(k)].as_py() or ""):
                    gone = owner != k
                    first, owner = first[gone], owner[gone]
            if n_langs and len(first):
                ends = np.flatnonzero(~inside & np.concatenate(([False], inside[:-1])))
                last = ends[np.searchsorted(ends, first)] + 1
                bounds = np.column_stack([first, last]).ravel()
                scores = np.stack([np.add.reduceat(np.append(table[cells], np.float32(0)), bounds)[::2]
                                   for table in model.log_probs])
                begins = tx.segment_starts(owner)
                docs, count = owner[begins], np.diff(np.append(begins, len(owner)))
                shares, most = _mixture(scores, begins, np.ones((n_langs, len(docs))))
                ranking = np.argsort(-shares, axis=0, kind="stable")
                smooth = (shares * count + 0.5) / (count + 0.5 * n_langs)
                single = np.add.reduceat(scores, begins, axis=1, dtype=np.float64)
                value, final = single.max(axis=0), np.zeros_like(shares)
                final[single.argmax(axis=0), np.arange(len(docs))] = 1
                penalty = PENALTY * np.log1p(count)
                for size in range(2, n_langs + 1):
                    # No set of this size can gain more than the mixture of all languages.
                    left = np.flatnonzero(most - penalty * (size - 1) > value)
                    if not len(left):
                        break
                    allowed = np.zeros((n_langs, len(left)))
                    np.put_along_axis(allowed, ranking[:size, left], 1.0, axis=0)
                    here = np.zeros(len(docs), bool)
                    here[left] = True
                    part, likelihood = _mixture(scores[:, np.repeat(here, count)],
                                                np.cumsum(count[left]) - count[left], allowed)
                    likelihood -= penalty[left] * (size - 1)
                    better = likelihood > value[left]
                    final[:, left[better]], value[left[better]] = part[:, better], likelihood[better]
                best[docs] = final.argmax(axis=0)
                score[docs] = np.clip(smooth[best[docs], np.arange(len(docs))], 0, 1)
                letters_of = np.bincount(owner, weights=last - first, minlength=n_docs)[docs]
                fit[docs] = value / letters_of
                for doc, row in zip(docs, final.T):
                    chosen[doc] = ",".join(names[k] for k in np.flatnonzero(row > 0.01))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(names[best], pa.string()), pa.array(score),
                 pa.array(chosen, pa.string()), pa.array(fit)],
                names=["id", "lang_pred", "score", "languages", "fit"])

    return run


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: id, lang_pred, score, languages, fit.

    `lang_pred` has the largest share of the words, `score` is that share
    (smoothed, so short texts score lower), `languages` lists the selected set
    and `fit` is the penalised log-likelihood per letter. A text that is null
    or has no letter, or any text under an empty model, gives `und`, score 0.
    Repeated rows each give a row; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_predict(model), f"id {kind}, lang_pred string, score double, languages string, fit double"
                             ).withColumnRenamed("id", id_col)
