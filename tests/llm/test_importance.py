"""The importance draw against a plain version, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from paddock.llm import importance

COLUMNS = "doc_id long, text string, row string, score string, rank int, segment int"
WORDS = "river Stone green éclair 7 window's paper_light garden MUSIC winter".split()


def features(text: str | None) -> tuple[int, list[int]]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def expected(rows: list[tuple], target: list[str | None]) -> list[tuple]:
    s, t = (Counter(b for text in texts for b in features(text)[1])
            for texts in ([text for _, text in rows], target))
    total = math.log((s.total() + 10_000) / (t.total() + 10_000))
    scored = []
    for doc_id, text in rows:
        words, own = features(text)
        gains = [math.floor(1000 * (math.log((t[b] + 1) / (s[b] + 1)) + total)) for b in own]
        weight = sum(gains) // max(1, len(gains))
        name = "7:" + ("" if doc_id is None else str(doc_id))
        h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        scored.append((doc_id, len(own), weight, weight + noise, words >= 20))
    able = sorted((-score, math.inf if doc_id is None else doc_id, n)
                  for n, (doc_id, _, _, score, long) in enumerate(scored) if long)
    ranks = {n: rank for rank, (_, _, n) in enumerate(able[:25 * len(able) // 100], 1)}
    return [(*row[:4], ranks.get(n)) for n, row in enumerate(scored)]


@pytest.mark.parametrize("parts", [1, 7])
def test_draw_matches_a_plain_version(spark, parts):
    draw = random.Random(3)
    prose = lambda: " ".join(draw.choices(WORDS, k=draw.randint(0, 60)))
    rows = [(n, prose()) for n in range(300)]
    rows += [(None, None), (400, ""), (401, "Å" * 9000 + " b" * 9000), (402, None)]
    target = [prose() for _ in range(5)] + [None, ""]
    documents = spark.createDataFrame([(*row, "x", "y", 5, 6) for row in rows], COLUMNS)
    found = importance.draw_documents(documents.repartition(parts), spark.createDataFrame(
        [(text,) for text in target], "text string")).collect()
    order = lambda row: str(row[0])
    assert sorted(map(tuple, found), key=order) == sorted(expected(rows, target), key=order)


def test_ranks_stay_exact_when_most_rows_are_alike(spark):
    text = "word " * 30
    rows = [(5, text)] * 200 + [(None, text)] * 100 + [(n, text) for n in range(10, 60)]
    found = importance.draw_documents(spark.createDataFrame(rows, "doc_id long, text string"),
                                      spark.createDataFrame([], "text string"), percent=90)
    ranked = sorted((r.rank, -r.score, math.inf if r.doc_id is None else r.doc_id)
                    for r in found.collect() if r.rank)
    assert [rank for rank, _, _ in ranked] == list(range(1, 316))
    assert [key for _, *key in ranked] == sorted(key for _, *key in ranked)


def test_empty_tables_give_an_empty_draw(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw_documents(nothing, nothing).collect() == []
