"""Identify languages with string kernels.

Two texts are compared by the letter runs (1 to 4 bytes) that both contain,
counting presence only, normalised by how many each has.  The runs are kept
as they are, not hashed into a fixed number of flags, so a long text with a
rich vocabulary stays as distinct as a short one.  The kernel is approximated
from a bounded set of landmark texts (Nyström), and one kernel ridge
regression per language is fitted on a bounded sample.  What the regressions
say of a text is a sum over its runs, so each run of the landmarks gets one
weight per language and a text is scored by looking its runs up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantao.llm.textops import text_bytes, text_groups

RUN_BYTES = 4
UNKNOWN = "und"


def _letter_codes() -> np.ndarray:
    """Bytes of letters, A-Z folded; everything else is one gap."""
    codes = np.arange(256, dtype=np.uint32)
    codes[65:91] += 32
    codes[[b for b in range(128) if not chr(b).isalpha()]] = 32
    return codes


_LETTERS = _letter_codes()


def _different(keys: np.ndarray) -> np.ndarray:
    """Sorted keys without repeats."""
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def letter_runs(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """The different letter runs of each text, for groups of texts: first and last text, and sorted keys.

    A key is the text's number in its group (upper half) and the run's bytes, filled up with zeros.
    """
    for first, last in text_groups(bounds):
        low, high = int(bounds[first]), int(bounds[last])
        found = []
        for start in range(low, high, 1 << 20):
            stop = min(start + (1 << 20), high)
            at = np.clip(bounds[first:last + 1], start, stop)
            text = np.repeat(np.arange(last - first, dtype=np.uint64), np.diff(at))
            # Where a text ends, its last runs are filled up with zeros instead of the next text's letters.
            part = np.zeros(stop - start + RUN_BYTES - 1, dtype=np.uint32)
            seen = _LETTERS[data[start:min(stop + RUN_BYTES - 1, high)]]
            part[:len(seen)] = seen
            left = np.repeat(bounds[first + 1:last + 1], np.diff(at)) - np.arange(start, stop)
            run = part[:stop - start] << np.uint32(24)
            for i in range(1, RUN_BYTES):
                run |= np.where(left > i, part[i:i + stop - start], 0).astype(np.uint32) << np.uint32(24 - 8 * i)
            found.append(_different(text << np.uint64(32) | run))
        runs = _different(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        lengths = [runs]
        for i in range(1, RUN_BYTES):
            # Every shorter run begins a longer one.
            runs = _different(runs & ~np.uint64((1 << 8 * i) - 1))
            lengths.append(runs)
        yield first, last, _different(np.concatenate(lengths))


def _run_sums(data: np.ndarray, bounds: np.ndarray, runs: np.ndarray, columns: int,
              weight: Callable[[np.ndarray, int], np.ndarray]) -> np.ndarray:
    """Per text and column the sum of ``weight`` over the text's runs among ``runs``, by the root of how many it has."""
    out = np.zeros((len(bounds) - 1, columns))
    for first, last, keys in letter_runs(data, bounds):
        text, run = (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)
        sizes = np.sqrt(np.maximum(np.bincount(text, minlength=last - first), 1))
        if len(runs):
            at = np.minimum(np.searchsorted(runs, run), len(runs) - 1)
            known = runs[at] == run
            text, at = text[known], at[known]
            for i in range(columns):
                out[first:last, i] = np.bincount(text, weight(at, i), last - first) / sizes
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    runs: np.ndarray          # sorted runs of the landmarks
    weights: np.ndarray       # runs x languages

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return _run_sums(data, bounds, self.runs, len(self.languages), lambda at, i: self.weights[at, i])


class Landmarks:
    """The runs of all landmark texts, with one bit per run and landmark that has it."""

    def __init__(self, texts: list[np.ndarray]):
        self.runs = np.unique(np.concatenate(texts))
        self.roots = np.sqrt([max(len(own), 1) for own in texts])
        self.bits = np.zeros((len(self.runs), len(texts) + 7 >> 3), dtype=np.uint8)
        for i, own in enumerate(texts):
            self.bits[np.searchsorted(self.runs, own), i >> 3] |= np.uint8(1 << (i & 7))

    def having(self, at: np.ndarray, i: int) -> np.ndarray:
        return self.bits[at, i >> 3] >> np.uint8(i & 7) & np.uint8(1)

    def likeness(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The kernel of texts and landmarks."""
        return _run_sums(data, bounds, self.runs, len(self.roots), self.having) / self.roots

    def among(self) -> np.ndarray:
        """The kernel of the landmarks with each other."""
        n = len(self.roots)
        shared = [np.unpackbits(self.bits[self.having(slice(None), i) > 0], axis=1, count=n, bitorder="little")
                  .sum(axis=0, dtype=np.int64) for i in range(n)]
        return np.array(shared) / self.roots / self.roots[:, None]

    def run_weights(self, weights: np.ndarray) -> np.ndarray:
        """Weights per landmark and language as weights per run and language."""
        out = np.zeros((len(self.runs), weights.shape[1]), dtype=np.float32)
        for i, own in enumerate(weights / self.roots[:, None]):
            out[self.having(slice(None), i) > 0] += own.astype(np.float32)
        return out


def fit_language_model(labelled: DataFrame, per_language: int = 400, landmarks: int = 40,
                       ridge: float = 0.1) -> LanguageModel:
    """Fit on a sample of about ``per_language`` different texts of each language, one at least.

    ``labelled`` needs text and lang; rows without either are left out, and
    repeated texts count once.  The sample is drawn by a hash of the text, so it
    is the same on every run.
    About ``landmarks`` texts of each language become the landmarks.  The
    driver receives the runs of the landmarks, and of the other sampled texts
    only their likeness to each landmark.
    """
    rows = labelled.select("text", "lang").filter("text is not null and lang is not null")
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / float(1 << 52)
    texts = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n"),
                                     F.min(share).alias("least")).collect()
    if not texts:
        return LanguageModel([UNKNOWN], np.zeros(0, np.uint32), np.zeros((0, 1), np.float32))

    def sample(size: int) -> DataFrame:
        shares = F.create_map(*[F.lit(x) for r in texts for x in (r.lang, max(size / max(r.n, 1), r.least))])
        return rows.filter(share <= shares[F.col("lang")]).dropDuplicates(["lang", "text"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            own = [keys[a:b].astype(np.uint32).tobytes() for first, last, keys in letter_runs(data, bounds)
                   for a, b in pairwise(np.searchsorted(keys >> np.uint64(32), np.arange(last - first + 1)))]
            yield pa.record_batch({"lang": batch.column("lang"), "runs": pa.array(own, pa.binary())})

    chosen = sample(landmarks).mapInArrow(runs, "lang string, runs binary").collect()
    chosen = sorted((r.lang, bytes(r.runs)) for r in chosen)
    marks = Landmarks([np.frombuffer(own, np.uint32) for _, own in chosen])
    sent = labelled.sparkSession.sparkContext.broadcast(marks)

    def likeness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = sent.value.likeness(*text_bytes(batch.column("text")))
            yield pa.record_batch({"lang": batch.column("lang"), "near": pa.array(list(near), pa.list_(pa.float64()))})

    sampled = sample(per_language).mapInArrow(likeness, "lang string, near array<double>").collect()
    sampled.sort(key=lambda r: (r.lang, r.near))
    languages = sorted({r.lang for r in sampled})
    near = np.array([r.near for r in sampled])
    y = np.array([[1.0 if r.lang == lang else -1.0 for lang in languages] for r in sampled])
    values, vectors = np.linalg.eigh(marks.among())
    values = np.maximum(values, 1e-6 * values.max())
    root = vectors / np.sqrt(values) @ vectors.T
    mapped = near @ root
    balance = (1 / (y > 0).sum(axis=0))[(y > 0).argmax(axis=1)][:, None] * len(y) / len(languages)
    solved = np.linalg.solve(mapped.T @ (balance * mapped) + ridge * np.eye(len(chosen)), mapped.T @ (balance * y))
    return LanguageModel(languages, marks.runs, marks.run_weights(root @ solved))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text.

    Only doc_id and text are read.  A text that is null or has no letter gets
    ``und`` and score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                data, bounds = text_bytes(part.column("text"))
                scores = model.scores(data, bounds)
                best = scores.argmax(axis=1)
                spoken = np.array([any(map(str.isalpha, data[a:b].tobytes().decode()))
                                   for a, b in zip(bounds[:-1], bounds[1:])], dtype=bool)
                score = np.clip((scores[np.arange(len(best)), best] + 1) / 2, 0, 1)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "lang_pred": pa.array(np.where(spoken, np.array(model.languages, dtype=object)[best], UNKNOWN),
                                          pa.string()),
                    "score": pa.array(np.where(spoken, score, 0.0).astype(np.float64))})
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, lang_pred string, score double")
