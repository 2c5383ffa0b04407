"""Importance resampling against a plain computation.  All texts are made up for the tests."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from orderpulse.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [None, "", " .,! ", "One", "one TWO", "A b c d, e-f_g. " * 6, "the cat sat on the mat " * 4, "ünï Çödé É1 straße 日本 " * 7,
         "x" * 5000 + " y " + "z" * 70 + " end", " ".join(str(i * i) for i in range(3000)), "a\x00b\x7fc\x85d e f" * 5]


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]).encode() for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def buckets(texts):
    return np.bincount([zlib.crc32(f) % 10000 for t in texts for f in features(t)[1]], minlength=10000).tolist()


@pytest.mark.parametrize("block", [1 << 18, 7])
def test_runs_have_their_own_crc(monkeypatch, block):
    """Small blocks cut long texts in several places."""
    monkeypatch.setattr(importance, "BLOCK", block)
    data = [None if t is None else t.encode() for t in TEXTS]
    got = [sorted(b for text, bucket, _ in importance.runs(data) for b in bucket[text == i].tolist())
           for i in range(len(TEXTS))]
    assert got == [sorted(zlib.crc32(f) % 10000 for f in features(t)[1]) for t in TEXTS]


def test_resampling(spark):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS * 9)] + [(5, TEXTS[5], 0), (None, TEXTS[6], 0)]
    target = ["The cat sat, the cat ran", None, "1 4 9 16"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank int").repartition(3)
    got = importance.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()
    s, t = buckets([r[1] for r in rows]), buckets(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10000) / ((a + 1) * (sum(t) + 10000)))) for a, b in zip(s, t)]
    want = []
    for i, text, _ in rows:
        words, found = features(text)
        weight = sum(gain[zlib.crc32(f) % 10000] for f in found)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append([i, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2 ** 32))), None])
    order = sorted((w for w in want if w[1] >= 20), key=lambda w: (-w[4], -1 if w[0] is None else w[0]))
    for rank, row in enumerate(order[:len(order) * 20 // 100], 1):
        row[5] = rank
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string")
    assert importance.resampled(none, some).count() == 0
    assert importance.resampled(some, none, percent=100).first().rank == 1
