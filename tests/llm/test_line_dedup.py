from __future__ import annotations

import random

from trafficpulse.llm.line_dedup import drop_repeated_lines


def brute_force(docs: list[tuple[int, str]], run_words: int) -> dict[int, str]:
    """Every run of every length, compared with every earlier one."""
    texts = [(i, t.split("\n")) for i, t in sorted(docs)]
    seen, out = {}, {}
    runs = []
    for d, (_, lines) in enumerate(texts):
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                key = tuple(lines[a:b])
                first = seen.setdefault(key, (d, a))
                if first != (d, a) and sum(len(line.split()) for line in key) >= run_words:
                    runs.append((d, a, b))
    for d, (i, lines) in enumerate(texts):
        gone = {at for e, a, b in runs if e == d for at in range(a, b)}
        out[i] = "\n".join(line for at, line in enumerate(lines) if at not in gone)
    return out


def test_equals_comparing_all_runs(spark):
    draw = random.Random(5)
    letters = ["a b", "c", "d e f", "", "g h i j k l", "m n"]
    docs = []
    for i in range(40):
        docs.append((i, "\n".join(draw.choice(letters) for _ in range(draw.randrange(1, 9)))))
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), run_words=5).collect()
    assert {r.doc_id: r.text for r in found} == brute_force(docs, 5)


def test_odd_rows(spark):
    line = "one line of quite enough words"
    rows = [(1, line, "x", 9), (1, line, "x", 9), (2, None, "y", 8), (3, "", None, 7), (None, line, "z", 6), (4, f"{line}\nnew", "z", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, lines_dropped int")
    found = drop_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "runs", "lines_dropped"]
    got = sorted(((r.doc_id, r.text, r.runs, r.lines_dropped) for r in found.collect()), key=str)
    want = [(1, "", "x", 1), (1, "", "x", 1), (2, None, "y", 0), (3, "", None, 0), (None, line, "z", 0), (4, "new", "z", 1)]
    assert got == sorted(want, key=str)
    assert drop_repeated_lines(docs.limit(0)).count() == 0
