"""Quality rules whose limits follow the corpus.

Each measure of a text is compared with what is usual for its language and
source. Quantile sketches hold the distributions; they merge, so one pass over
all documents gives them for every group, and small groups borrow the merged
sketch of their language or of the whole corpus."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficpulse.llm.common import map_texts, stored

SPACES, SYMBOLS, CAPITALS = b" \t\n\r\x0b\x0c", b"#*$%&|<>", bytes(range(65, 91))

#: Measures, each a share of n_words, and the least spread that counts as usual.
MEASURES = {
    "word_chars": 0.4,
    "n_symbols": 0.05,
    "n_dup_lines": 0.01,
    "n_repeat_words": 0.08,
    "n_capitals": 0.15,
}
#: Spreads (between the quartiles) beyond a quartile at which a text is an outlier.
REACH = 5.0
#: Weight of what is usual in the wider group, in documents of the group itself.
GROUP_DOCUMENTS = 200


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a 3-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, inside = Counter(windows), bytearray(len(words))
    for i, window in enumerate(windows):
        if found[window] > 1:
            inside[i : i + 3] = b"\1\1\1"
    return sum(inside)


def measure(text: str) -> tuple[int, int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]

    def count(chars: bytes) -> int:
        return len(data) - len(data.translate(None, chars))

    return len(words), len(text) - count(SPACES), count(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words), count(CAPITALS)


def text_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the measures of every whole text (null: empty)."""
    return map_texts(
        docs, keep, lambda texts: [measure(t) for t in texts],
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long",
    )


def group_limits(measured: DataFrame, reach: float = REACH, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """For each lang and source: the lowest and highest usual value of every
    measure, as columns low_NAME and high_NAME.

    The quartiles of a group are blended with those of its language, and these
    with those of all texts. The wider group weighs as much as
    ``group_documents`` documents, so its say fades smoothly as a group grows."""
    sketches = [F.kll_sketch_agg_double(F.try_divide(m, "n_words")).alias(m) for m in MEASURES]
    groups = stored(measured.where("n_words > 0").groupBy("lang", "source").agg(F.count("*").alias("n"), *sketches), "quality-sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    langs = groups.groupBy("lang").agg(*merged)
    everything = groups.agg(*merged)
    levels = (
        groups.alias("own")
        .join(langs.alias("lang"), F.col("own.lang").eqNullSafe(F.col("lang.lang")))
        .crossJoin(F.broadcast(everything).alias("all"))  # one row
    )

    def quantile(name: str, at: float):
        own, lang, every = (F.kll_sketch_get_quantile_double(F.col(f"{level}.{name}"), F.lit(at)) for level in ("own", "lang", "all"))
        return blended("own", own, blended("lang", lang, every))

    def blended(level: str, value, wider):
        return (F.col(f"{level}.n") * value + group_documents * wider) / (F.col(f"{level}.n") + group_documents)

    limits = []
    for name, least in MEASURES.items():
        low, high = quantile(name, 0.25), quantile(name, 0.75)
        spread = reach * F.greatest(high - low, F.lit(least))
        limits += [(low - spread).alias(f"low_{name}"), (high + spread).alias(f"high_{name}")]
    return levels.select(F.col("own.lang").alias("lang"), F.col("own.source").alias("source"), *limits)


def judge_documents(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """doc_id, the measures, base_failed and kept for every document.

    base_failed: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated 3-word windows. Of the
    rest, a document is kept unless a measure lies outside its group's limits.
    Null texts count as empty and fail; null languages and sources are groups
    of their own; repeated rows are judged alike; an empty table gives no rows."""
    measured = stored(text_measures(docs, ["doc_id", "lang", "source"]), "quality-measures")
    limits = stored(group_limits(measured), "quality-limits").alias("g")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    usual = F.lit(True)
    for name in MEASURES:
        share = F.try_divide(name, "n_words")
        usual = usual & share.between(F.col(f"low_{name}"), F.col(f"high_{name}"))
    return (
        measured.alias("d")
        .join(limits, F.col("d.lang").eqNullSafe(F.col("g.lang")) & F.col("d.source").eqNullSafe(F.col("g.source")), "left")
        .select("doc_id", "n_words", *MEASURES, failed.alias("base_failed"), (~failed & F.coalesce(usual, F.lit(False))).alias("kept"))
    )
