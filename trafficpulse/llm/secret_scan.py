"""Secrets in texts: exact rules, and a character network for the rest.

Rules find assignments, access keys and long hex strings. Every other string
that could be a secret is a candidate; a small convolutional network over its
characters and those around it says how likely it is one; a long candidate is
seen part by part, and its likeliest part counts. The network learns from
labelled findings: all that the rules find, with the telling name before it
hidden half of the time, against all other candidates. Tasks learn from a share
of the findings each, and their networks are averaged."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficpulse.llm.common import in_slices, map_texts, stored

#: Rules in the order in which they are listed: pattern, group that must be long, least length.
RULES = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = [*RULES, "model"]
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
DIGIT = re.compile("[0-9]")
#: Findings in the share that a task learns from at once, half of them secrets.
SHARE_FINDINGS = 6_000
#: Passes over each share, and how often the networks are averaged meanwhile.
EPOCHS, ROUNDS = 12, 4
#: Steps of the score, for one unit, in which findings are counted to set the threshold.
SCORE_STEPS = 100
#: Characters seen before, inside and after a candidate.
BEFORE, INSIDE, AFTER = 24, 40, 8
#: Characters between the parts in which a longer candidate is seen.
STEP = 8
WIDTH, FILTERS = 5, 24


def _classes() -> np.ndarray:
    """Character class of each code point below 128: one for each lower-case
    letter, for capitals in and beyond A-F, digits, and groups of signs."""
    table = np.zeros(128, np.uint8)
    table[97:123] = np.arange(1, 27)
    table[65:71], table[71:91], table[48:58] = 27, 28, 29
    for at, signs in enumerate((" \t", "\n\r", "\"'`", "=:", "+/", "_-", ".,;!?", "@#$%&*|<>", "()[]{}\\~^")):
        table[[ord(c) for c in signs]] = 30 + at
    return table


CLASSES = _classes()
N_CLASSES = int(CLASSES.max()) + 2  # the last for everything beyond ASCII


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the rules find, in order."""
    spans = []
    for kind, (pattern, group, least) in enumerate(RULES.values()):
        if kind == 1 and "AKIA" not in text:
            continue
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(spans)


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Strings of 16 or more key characters with a digit among them."""
    return [m.span() for m in CANDIDATE.finditer(text) if DIGIT.search(text, *m.span())]


class Overlaps:
    """Finds the spans of a text that touch a stretch of it, without going through all."""

    def __init__(self, spans: list[tuple[int, int, int]]):
        self.spans = spans
        self.starts = [start for start, _, _ in spans]
        self.reach = list(accumulate((end for _, _, end in spans), max))

    def __call__(self, start: int, end: int) -> list[tuple[int, int]]:
        near = self.spans[bisect_right(self.reach, start) : bisect_left(self.starts, end)]
        return [(s, e) for s, _, e in near if start < e]


def windows(text: str, start: int, end: int, hide: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Character classes of each part of INSIDE characters of a candidate,
    between what stands before and after the candidate, and where the parts start.

    The parts are STEP characters apart and the last ends with the candidate,
    so none of its characters goes unseen. ``hide`` leaves out what stands
    before the candidate."""
    before = "" if hide else text[max(0, start - BEFORE) : start]
    shown = before.rjust(BEFORE, "\0") + text[start:end].ljust(INSIDE, "\0") + text[end : end + AFTER].ljust(AFTER, "\0")
    codes = np.frombuffer(shown.encode("utf-32-le", "replace"), "<u4")
    classes = np.where(codes < 128, CLASSES[np.minimum(codes, 127)], N_CLASSES - 1).astype(np.uint8)
    last = max(0, end - start - INSIDE)
    at = np.append(np.arange(0, last, STEP), last)
    parts = np.lib.stride_tricks.sliding_window_view(classes[BEFORE:-AFTER], INSIDE)[at]
    around = np.broadcast_to(classes[:BEFORE], (len(at), BEFORE)), np.broadcast_to(classes[-AFTER:], (len(at), AFTER))
    return np.hstack([around[0], parts, around[1]]), start + at


@dataclass
class CharacterNetwork:
    """One convolution over character classes, the maximum of each filter, and
    a logistic layer; calibrated, with the threshold that keeps the recall."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seen = np.eye(N_CLASSES, dtype=np.float32)[windows]
        patches = np.lib.stride_tricks.sliding_window_view(seen, WIDTH, axis=1).reshape(len(windows), -1, N_CLASSES * WIDTH)
        out = patches @ self.filters + self.bias
        best = out.argmax(1)
        return patches, best, np.maximum(np.take_along_axis(out, best[:, None], 1)[:, 0], 0)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        parts = [self._convolve(windows[i : i + 512])[2] @ self.weights + self.offset for i in range(0, len(windows), 512)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def probability(self, windows: np.ndarray) -> np.ndarray:
        a, b = self.scale
        return 1 / (1 + np.exp(-np.clip(a * self.logits(windows) + b, -30, 30)))


    def parameters(self) -> np.ndarray:
        return np.concatenate([self.filters.ravel(), self.bias, self.weights, [self.offset]]).astype(np.float64)

    @classmethod
    def of(cls, parameters: np.ndarray) -> CharacterNetwork:
        filters, bias, weights, offset = np.split(parameters.astype(np.float32), np.cumsum([N_CLASSES * WIDTH * FILTERS, FILTERS, FILTERS]))
        return cls(filters.reshape(-1, FILTERS), bias, weights, float(offset[0]))


def new_network(rng: np.random.Generator) -> CharacterNetwork:
    return CharacterNetwork(
        rng.normal(0, 0.1, (N_CLASSES * WIDTH, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), rng.normal(0, 0.3, FILTERS).astype(np.float32)
    )


def improve(net: CharacterNetwork, windows: np.ndarray, labels: np.ndarray, epochs: range, rng: np.random.Generator) -> None:
    """Fit the network to the findings in some of its epochs; both labels weigh the same."""
    balance = len(labels) / np.maximum(1, 2 * np.bincount(labels, minlength=2))
    for epoch in epochs:
        rate = 0.5 * 0.85**epoch
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
            patches, best, pooled = net._convolve(windows[batch])
            score = 1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.offset, -30, 30)))
            wrong = ((score - labels[batch]) * balance[labels[batch]] / max(1, len(batch))).astype(np.float32)
            back = wrong[:, None] * net.weights * (pooled > 0)
            chosen = patches[np.arange(len(batch))[:, None], best]
            net.weights -= rate * (pooled.T @ wrong)
            net.offset -= rate * float(wrong.sum())
            net.filters -= rate * np.einsum("nf,nfc->cf", back, chosen)
            net.bias -= rate * back.sum(0)


def calibrate(net: CharacterNetwork, logits: np.ndarray, labels: np.ndarray, counts: np.ndarray, least_recall: float = 0.98) -> None:
    """Scale the scores to probabilities, and take the highest threshold that
    still finds ``least_recall`` of the secrets. ``counts`` says how many findings have each score."""
    a, b = 1.0, 0.0
    for _ in range(200):  # logistic fit of two numbers
        error = (1 / (1 + np.exp(-np.clip(a * logits + b, -30, 30))) - labels) * counts / max(1, counts.sum())
        a, b = a - 0.05 * float((error * logits).sum()), b - 0.5 * float(error.sum())
    net.scale = (a, b)
    found = 1 / (1 + np.exp(-np.clip(a * logits[labels == 1] + b, -30, 30)))
    order = np.argsort(found)
    missed = np.cumsum(counts[labels == 1][order])
    net.threshold = float(found[order][np.searchsorted(missed, int((1 - least_recall) * missed[-1]), side="right")]) if len(missed) else 0.5


def train_network(windows: np.ndarray, labels: np.ndarray, least_recall: float = 0.98, epochs: int = EPOCHS, seed: int = 7) -> CharacterNetwork:
    """Fit on two thirds of findings that one process holds, and calibrate on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    fit, rest = order[: 2 * len(order) // 3], order[2 * len(order) // 3 :]
    net = new_network(rng)
    improve(net, windows[fit], labels[fit], range(epochs), rng)
    calibrate(net, net.logits(windows[rest]), labels[rest], np.ones(len(rest)), least_recall)
    return net


def labelled_findings(text: str) -> list[tuple[bytes, int]]:
    """Windows of a text's candidates with 1 for those that a rule covers.

    Of a long candidate, parts that hold a rule's span or lie inside it count as
    secrets and parts without any as others; those that cut a span teach nothing."""
    overlaps = Overlaps(rule_spans(text))
    found = []
    for i, (start, end) in enumerate(candidate_spans(text)):
        near = [(max(s, start), min(e, end)) for s, e in overlaps(start, end)]
        for seen, at in zip(*windows(text, start, end, hide=bool((start + i) % 2))):
            to = min(at + INSIDE, end)
            touched = [(s, e) for s, e in near if s < to and at < e]
            if not touched or any(at <= s and e <= to or s <= at and to <= e for s, e in touched):
                found.append((seen.tobytes(), int(bool(touched))))
    return found


def _stacked(found: list[bytes] | pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(found), np.uint8).reshape(len(found), -1)


def learn_from(docs: DataFrame, findings: int = SHARE_FINDINGS, seed: int = 7) -> CharacterNetwork | None:
    """The network, from all findings in the texts; None if these hold no secret
    or nothing else that looks like one.

    Two thirds are dealt into shares of about ``findings``, so a task holds no
    more of them however many there are. Each share has as many secrets as
    others: the rarer label goes to several shares. All networks start alike
    and are averaged after every round. The last third sets the threshold; with
    few findings of a label, all of them do both."""
    found = map_texts(docs, [], lambda texts: [([{"window": w, "label": y} for w, y in labelled_findings(t)],) for t in texts], "found array<struct<window:binary,label:int>>")
    seen = stored(found.select(F.inline("found")).distinct(), "findings")
    sizes = {r.label: r["count"] for r in seen.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    drawn = F.xxhash64("window")
    few = min(sizes.values()) < 30
    fit, rest = (seen, seen) if few else (seen.where(F.pmod(drawn, F.lit(3)) != 0), seen.where(F.pmod(drawn, F.lit(3)) == 0))
    half = max(1, findings // 2)
    shares = -(-max(sizes.values()) // half)
    copies = F.when(F.col("label") == 1, min(shares, max(1, shares * half // sizes[1]))).otherwise(min(shares, max(1, shares * half // sizes[0])))
    dealt = fit.withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).select(F.pmod(F.shiftright(drawn, 8) + F.col("copy"), F.lit(shares)).alias("share"), "window", "label")
    lessons = stored(dealt, "lessons")

    net = new_network(np.random.default_rng(seed))
    for epochs in np.array_split(np.arange(EPOCHS), ROUNDS):
        net = _averaged(lessons, net.parameters(), range(epochs[0], epochs[-1] + 1), seed)

    def score(batches):
        for batch in in_slices(batches):
            steps = np.floor(np.clip(net.logits(_stacked(batch.column(0).to_pylist())), -100, 100) * SCORE_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column(1)], names=["step", "label"])

    scored = rest.select("window", "label").mapInArrow(score, "step bigint, label int").groupBy("step", "label").count().orderBy("step", "label").collect()
    steps, labels, counts = np.array(scored, np.int64).reshape(-1, 3).T
    calibrate(net, steps / SCORE_STEPS, labels, counts)
    return net


def _averaged(lessons: DataFrame, parameters: np.ndarray, epochs: range, seed: int) -> CharacterNetwork:
    """The mean of the networks that the shares make of one in these epochs."""

    def learn(share: pd.DataFrame) -> pd.DataFrame:
        share, net = share.sort_values(["window", "label"]), CharacterNetwork.of(parameters)
        improve(net, _stacked(share["window"]), share["label"].to_numpy(np.int64), epochs, np.random.default_rng([seed, epochs.start]))
        return pd.DataFrame({"parameters": [net.parameters()]})

    learned = lessons.groupBy("share").applyInPandas(learn, "parameters array<double>").select(F.posexplode("parameters").alias("at", "value"))
    mean = learned.groupBy("at").agg(F.round(F.avg("value"), 7).alias("value")).orderBy("at").collect()
    return CharacterNetwork.of(np.array([r.value for r in mean]))


def all_spans(texts: list[str], network: CharacterNetwork | None) -> list[list[tuple[int, int, int]]]:
    """Per text (start, kind, end) of the rules' spans and of the candidates
    beside them that the network takes for secrets."""
    spans = [rule_spans(t) for t in texts]
    if network is None:
        return spans
    overlaps = map(Overlaps, spans)
    open_ = [(i, start, end) for i, (text, touched) in enumerate(zip(texts, overlaps)) for start, end in candidate_spans(text) if not touched(start, end)]
    for at in range(0, len(open_), 512):
        some = open_[at : at + 512]
        parts = [windows(texts[i], start, end)[0] for i, start, end in some]
        first = np.cumsum([0, *map(len, parts[:-1])])
        for (i, start, end), p in zip(some, np.maximum.reduceat(network.probability(np.concatenate(parts)), first)):
            if p >= network.threshold:
                spans[i].append((start, len(RULES), end))
    return [sorted(s) for s in spans]


def find_secrets(docs: DataFrame, network: CharacterNetwork | None = None) -> DataFrame:
    """doc_id and ``secrets``, an array of (kind, start, end) in order of start
    for every whole text; positions count code points, the end is exclusive.

    Kinds are assign, access and hex for the rules and model for what the
    network adds (nothing without one). Null and empty texts hold no secrets;
    repeated rows are scanned alike; an empty table gives no rows."""

    def scan(texts):
        return [([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in found],) for found in all_spans(texts, network)]

    return map_texts(docs, ["doc_id"], scan, "secrets array<struct<kind:string,start:int,end:int>>")
