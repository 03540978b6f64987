"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad; what speaks for either are measures of the line and
of the lines before and after it, and the labels of neighbouring lines pull
each other along. Forward and backward passes give each line's probability of
being good, and a document's score is their mean, weighted by line length."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficpulse.llm.common import map_texts

CAPITALS, DIGITS, SIGNS, STOPS = bytes(range(65, 91)), b"0123456789", b"#*$%&|<>@^~_=+{}[]\\/", b".,;:!?"
#: Labelled documents that the model learns from at most.
TRAINING_DOCUMENTS = 3_000
#: Scores from which on a document counts as good.
GOOD = 0.3
MEASURES = 9


def line_measures(line: str) -> tuple[float, ...]:
    """Length, word length, word variety, and shares of kinds of characters."""
    data = line.encode()
    words = data.split()
    size, n = len(data) or 1, len(words) or 1

    def share(chars: bytes) -> float:
        return 1 - len(data.translate(None, chars)) / size if data else 0.0

    return (
        min(size, 2000) ** 0.5 / 20,
        min(len(data) / n, 20) / 10,
        len(set(words)) / n ** 0.8 if words else 0.0,
        share(CAPITALS),
        share(DIGITS),
        min(share(SIGNS) * 8, 1.0),
        share(STOPS),
        float(len(set(words)) * 3 < len(words)),
        1.0,
    )


def text_lines(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Measures of each non-blank line with those of its neighbours, and line lengths."""
    lines = [line for line in text.split("\n") if line.strip()] or [""]
    own = np.array([line_measures(line) for line in lines], np.float32)
    around = np.zeros((len(lines) + 2, MEASURES), np.float32)
    around[1:-1] = own
    return np.hstack([own, around[:-2], around[2:]]), np.array([len(line) or 1 for line in lines], np.float32)


def _softplus_sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.logaddexp(a, b)


@dataclass
class LineField:
    """Weights for a good line, and the pull between neighbouring labels."""

    weights: np.ndarray
    pull: np.ndarray

    def marginals(self, score: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward over a batch of documents.

        ``score`` (documents, lines) speaks for good lines; lines beyond a
        document's ``length`` are padding. Returns each line's probability of
        being good, and of each pair of labels between neighbours, summed."""
        n, longest = score.shape
        state = np.stack([np.zeros_like(score), score], 2)
        ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = state[:, 0]
        for t in range(1, longest):
            ahead[:, t] = _softplus_sum(ahead[:, t - 1, :1] + self.pull[0], ahead[:, t - 1, 1:] + self.pull[1]) + state[:, t]
        for t in range(longest - 2, -1, -1):
            after = state[:, t + 1] + behind[:, t + 1]
            inside = (t + 1 < length)[:, None]
            behind[:, t] = np.where(inside, _softplus_sum(after[:, :1] + self.pull[:, 0], after[:, 1:] + self.pull[:, 1]), 0)
        joint = ahead + behind
        total = _softplus_sum(joint[:, :, 0], joint[:, :, 1])
        good = np.exp(joint[:, :, 1] - total)
        pairs = np.zeros((2, 2))
        for t in range(longest - 1):
            inside = t + 1 < length
            for a in (0, 1):
                for b in (0, 1):
                    pair = ahead[:, t, a] + self.pull[a, b] + state[:, t + 1, b] + behind[:, t + 1, b] - total[:, t]
                    pairs[a, b] += np.exp(pair[inside]).sum()
        return good, pairs

    def scores(self, texts: list[str]) -> list[float]:
        """Length-weighted share of good lines in each text."""
        found = [text_lines(t) for t in texts]
        scores = [0.0] * len(texts)
        for batch in _batches([len(sizes) for _, sizes in found]):
            padded, length = _pad([found[i][0] @ self.weights for i in batch])
            good, _ = self.marginals(padded, length)
            for row, i in enumerate(batch):
                sizes = found[i][1]
                scores[i] = float(np.clip(good[row, : len(sizes)] @ sizes / sizes.sum(), 0, 1))
        return scores


def _batches(lengths: list[int], cells: int = 50_000) -> list[list[int]]:
    """Documents of like length together, so that padding stays small."""
    batches, batch = [], []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__):
        if batch and (len(batch) + 1) * lengths[i] > cells:
            batches.append(batch)
            batch = []
        batch.append(i)
    return [*batches, batch] if batch else batches


def _pad(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    length = np.array([len(r) for r in rows])
    padded = np.zeros((len(rows), length.max()))
    for i, row in enumerate(rows):
        padded[i, : len(row)] = row
    return padded, length


def train_field(documents: list[np.ndarray], labels: list[int], rounds: int = 150, rate: float = 0.15, decay: float = 1e-3) -> LineField:
    """Maximum likelihood with each line labelled like its document.

    Gradient steps with per-weight rates; every document counts alike, so long
    ones don't drown short ones."""
    field = LineField(np.zeros(3 * MEASURES), np.zeros((2, 2)))
    batches = _batches([len(d) for d in documents])
    moments = [np.zeros(3 * MEASURES + 4), np.zeros(3 * MEASURES + 4)]
    for step in range(1, rounds + 1):
        gradient = np.zeros(3 * MEASURES + 4)
        for batch in batches:
            padded, length = _pad([documents[i] @ field.weights for i in batch])
            good, pairs = field.marginals(padded, length)
            for row, i in enumerate(batch):
                gradient[: 3 * MEASURES] += (labels[i] - good[row, : length[row]]) @ documents[i] / length[row]
            true = np.zeros((2, 2))
            for i in batch:
                true[labels[i], labels[i]] += len(documents[i]) - 1
            gradient[3 * MEASURES :] += (true - pairs).ravel() / max(1.0, length.mean())
        gradient = gradient / len(documents)
        gradient[: 3 * MEASURES] -= decay * field.weights
        gradient[3 * MEASURES :] -= 0.05 * field.pull.ravel()
        moments = [0.9 * moments[0] + 0.1 * gradient, 0.99 * moments[1] + 0.01 * gradient**2]
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-6)
        field.weights = field.weights + move[: 3 * MEASURES]
        field.pull = field.pull + move[3 * MEASURES :].reshape(2, 2)
    return field


def held_out(doc_id) -> F.Column:
    """A fifth of the documents, by their id alone, from which nothing is learnt."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learn_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineField:
    """The field, from at most ``documents`` labelled documents outside the held-out fifth.

    Repeated labels of a document count once, the lowest; nulls don't count.
    Without both kinds of label every line is as likely good as bad."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)  # a bounded number of ids, safe to send to every task
    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = map_texts(picked, ["doc_id", "quality"], lambda texts: [(text_lines(t)[0].tobytes(),) for t in texts], "lines binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.lines))
    if len({r.quality for r in rows}) < 2:
        return LineField(np.zeros(3 * MEASURES), np.zeros((2, 2)))
    return train_field([np.frombuffer(r.lines, np.float32).reshape(-1, 3 * MEASURES) for r in rows], [r.quality for r in rows])


def score_quality(docs: DataFrame, field: LineField, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``score``, from 0 (bad) to 1 (good), of every whole text.

    Null and empty texts are scored as one empty line; repeated rows score
    alike; an empty table gives no rows."""
    return map_texts(docs, list(keep), lambda texts: [(s,) for s in field.scores(texts)], "score double")
