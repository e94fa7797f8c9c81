"""Find secrets in texts: three rules, and a character network for what the rules miss.

Candidates are long unbroken runs with letters and digits. A convolutional network reads each with
its surroundings, a longer one in overlapping windows of which the likeliest counts: filters over
five characters, their strongest response before and inside the run, and a weighted sum of those.
It learns from labelled findings, and from the positive ones with what stands before harmless ones,
so that the run itself counts too. Without any, it learns from made-up credentials of many kinds, and from harmless runs
that resemble them, set between pieces of the texts. Its outputs are calibrated on findings kept
aside, and the threshold is the highest that still recalls RECALL of those.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.llm.credentials import examples
from procurelens.llm.staging import staged
from procurelens.llm.text import slices

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])[A-Za-z0-9+/_.=-]{12,}")

BEFORE, INSIDE, WIDTH, FILTERS = 24, 40, 5, 16
RECALL = 0.98
MAX_FINDINGS = 4000
CONTEXTS, CONTEXT_LENGTH = 1000, 64


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the rules' findings, leftmost and without overlap for each kind, in code points."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def window(text: str, start: int, at: int | None = None) -> str:
    """BEFORE characters ahead of a finding and INSIDE from ``at``, or else its start, filled up with zero characters."""
    ahead, at = text[max(0, start - BEFORE) : start], start if at is None else at
    return ahead.rjust(BEFORE, "\0") + text[at : at + INSIDE].ljust(INSIDE, "\0")


def window_starts(start: int, end: int) -> range:
    """Where the windows of a finding start: half of INSIDE apart, until one reaches its end."""
    return range(start, max(start + 1, end - INSIDE // 2), INSIDE // 2)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            spans, candidates, contexts = [], [], []
            for text in part["text"].to_pylist():
                own = rule_spans(text)
                contexts.append(text[len(text) // 2 :][:CONTEXT_LENGTH])
                spans.append([{"start": s, "kind": k, "end": e} for s, k, e in own])
                candidates.append(
                    [
                        {"start": m.start(), "end": m.end(), "window": window(text, m.start(), at), "known": any(s < min(m.end(), at + INSIDE) and e > at for s, _, e in own)}
                        for m in _CANDIDATE.finditer(text)
                        for at in window_starts(*m.span())
                    ]
                )
            yield pa.record_batch({"id": part["id"], "spans": pa.array(spans, _SPANS), "context": pa.array(contexts, pa.string()), "candidates": pa.array(candidates, _CANDIDATES)})


_SPANS = pa.list_(pa.struct({"start": pa.int64(), "kind": pa.int64(), "end": pa.int64()}))
_CANDIDATES = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "window": pa.string(), "known": pa.bool_()}))
_SPANS_SCHEMA = "spans array<struct<start: long, kind: long, end: long>>"
_SCHEMA = f"{_SPANS_SCHEMA}, context string, candidates array<struct<start: long, end: long, window: string, known: boolean>>"


class CharacterNetwork:
    """One convolution over characters, the strongest responses before and inside the finding, and a logistic output."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.filters = draw.normal(0, 0.3, (WIDTH, 128, FILTERS))
        self.weights, self.bias = draw.normal(0, 0.3, 2 * FILTERS), 0.0
        self.scale, self.shift, self.threshold = 1.0, 0.0, 0.5

    @staticmethod
    def codes(windows: list[str]) -> np.ndarray:
        return np.array([[min(ord(c), 127) for c in w] for w in windows], np.int64).reshape(-1, BEFORE + INSIDE)

    def _features(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = codes.shape[1] - WIDTH + 1
        response = sum(self.filters[k][codes[:, k : k + places]] for k in range(WIDTH))
        halves = response[:, :BEFORE], response[:, BEFORE:]
        where = np.concatenate([halves[0].argmax(1), BEFORE + halves[1].argmax(1)], 1)
        return np.tanh(np.concatenate([h.max(1) for h in halves], 1)), where

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return self._features(codes)[0] @ self.weights + self.bias

    def fit(self, codes: np.ndarray, labels: np.ndarray, rounds: int = 400, size: int = 256, rate: float = 0.05) -> CharacterNetwork:
        """Learn from three quarters of the findings; calibrate and set the threshold on the others."""
        draw = np.random.default_rng(2)
        moved, harmless = codes[labels > 0].copy(), codes[labels == 0, :BEFORE]
        if len(harmless):
            moved[:, :BEFORE] = harmless[draw.integers(len(harmless), size=len(moved))]
        codes, labels = np.concatenate([codes, moved]), np.concatenate([labels, np.ones(len(moved))])
        order = draw.permutation(len(codes))
        aside, used = order[: len(order) // 4], order[len(order) // 4 :]
        groups = [used[labels[used] == k] for k in (0, 1)]
        if not all(map(len, groups)) or not labels[aside].any() or labels[aside].all():
            self.threshold = np.inf
            return self
        for _ in range(rounds):
            rows = np.concatenate([draw.choice(g, size // 2) for g in groups])
            features, where = self._features(codes[rows])
            error = (1 / (1 + np.exp(-(features @ self.weights + self.bias))) - labels[rows]) / len(rows)
            back = error[:, None] * self.weights * (1 - features**2)
            self.weights -= 10 * rate * (features.T @ error)
            self.bias -= 10 * rate * error.sum()
            lane = np.tile(np.arange(FILTERS), 2)
            for k in range(WIDTH):
                np.subtract.at(self.filters[k], (np.take_along_axis(codes[rows], where + k, 1), lane), 10 * rate * back)
        kept = self.logits(codes[aside])
        for _ in range(500):  # Platt's calibration
            error = 1 / (1 + np.exp(-(self.scale * kept + self.shift))) - labels[aside]
            self.scale -= 0.1 * (error * kept).mean()
            self.shift -= 0.1 * error.mean()
        self.threshold = float(np.quantile(self.chances(codes[aside][labels[aside] > 0]), 1 - RECALL, method="lower"))
        return self

    def chances(self, codes: np.ndarray) -> np.ndarray:
        """The calibrated chance that each finding is a secret."""
        return 1 / (1 + np.exp(-(self.scale * self.logits(codes) + self.shift)))


def learn(findings: DataFrame) -> CharacterNetwork:
    """A network from labelled findings (window, label), MAX_FINDINGS of each label at most, drawn by a hash.

    Without findings of both labels it finds nothing.
    """
    order = F.xxhash64("window"), F.col("window")
    rows = [r for label in (True, False) for r in findings.filter(F.col("label") == label).select("window", "label").distinct().orderBy(*order).limit(MAX_FINDINGS).collect()]
    return CharacterNetwork().fit(CharacterNetwork.codes([r[0] for r in rows]), np.array([float(r[1]) for r in rows]))


def learn_made_up(contexts: list[str], **options) -> CharacterNetwork:
    """A network from made-up examples between pieces of text: MAX_FINDINGS credentials and as many harmless runs."""
    windows = [
        (window(before + run + after, len(before), at), float(secret))
        for before, run, after, secret in examples(contexts, 2 * MAX_FINDINGS, **options)
        for at in window_starts(len(before), len(before) + len(run))
    ]
    return CharacterNetwork().fit(CharacterNetwork.codes([w for w, _ in windows]), np.array([label for _, label in windows]))


def _contexts(scanned: DataFrame) -> list[str]:
    """CONTEXTS different pieces from the middle of texts at most, drawn by a hash."""
    pieces = scanned.select("context").filter("context != ''").distinct()
    return [r.context for r in pieces.orderBy(F.xxhash64("context"), "context").limit(CONTEXTS).collect()]


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and spans (start, kind as in KINDS, end; in code points, by start and kind) of every row.

    ``findings`` (window, label) are what the network learns from; without them, made-up credentials. A null text counts as empty; repeated rows are scanned each.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    scanned = staged(texts.mapInArrow(_scan, f"id {id_type}, {_SCHEMA}"), "candidates")
    network = learn_made_up(_contexts(scanned)) if findings is None else learn(findings)
    shared = spark.sparkContext.broadcast(network)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            spans = batch["spans"].to_pylist()
            asked = [(n, c) for n, own in enumerate(batch["candidates"].to_pylist()) for c in own if not c["known"]]
            likely = set()
            for at in range(0, len(asked), 1024):
                part = asked[at : at + 1024]
                for (n, c), chance in zip(part, model.chances(model.codes([c["window"] for _, c in part])), strict=True):
                    if chance >= model.threshold:
                        likely.add((n, c["start"], c["end"]))
            for n, start, end in likely:
                spans[n].append({"start": start, "kind": 3, "end": end})
            spans = [sorted(own, key=lambda s: (s["start"], s["kind"])) for own in spans]
            yield pa.record_batch({"id": batch["id"], "spans": pa.array(spans, _SPANS)})

    found = scanned.drop("context").mapInArrow(add, f"id {id_type}, {_SPANS_SCHEMA}")
    return found.withColumnRenamed("id", id_column)


def summary(found: DataFrame) -> DataFrame:
    """Counts by rule, a digest of the rules' spans and all spans as text, for each row of ``find_secrets``."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"].cast("int")), s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = {f"n_{name}": number(kind) for kind, name in enumerate(KINDS[:3])}
    rules = F.filter("spans", lambda s: s["kind"] < 3)
    return found.withColumns(counts | {"base_sha256": F.sha2(listed(rules), 256), "spans": listed(F.col("spans"))})
