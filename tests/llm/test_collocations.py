"""Collocations against counts of every phrase."""

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from strata.llm import collocations as module
from strata.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_counting_all(rows, least, top):
    words, counts = Counter(), defaultdict(Counter)
    for language, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[language or "und"] += len(found)
            for size in (1, 2, 3):
                counts[language or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for language, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * count[q]}
        scored = []
        for p, a in often.items():
            if p not in inner:
                score, k = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((language, rank, p.decode(), -a, left, right, words[language], -score))
    return sorted(out)


def test_phrases_equal_a_count_of_all(spark, monkeypatch):
    # Made-up sentences; small limits give several slices and many tasks' counts to add up.
    monkeypatch.setattr(module, "SLICE_BYTES", 20_000)
    monkeypatch.setattr(module, "COUNTED_BYTES", 5_000)
    chance = random.Random(3)
    names = ["New York", "état de siège", "by and large", "ad hoc"]
    plain = [f"w{i}" for i in range(60)]
    rows = [(None, None), ("en", ""), ("en", " .,\t;\n"), ("xx", "one\x0btwo\x00 three")]
    for _ in range(600):
        words = [chance.choice(names if chance.random() < 0.2 else plain) + chance.choice(["", "", "", ".", " ,", "\t"]) for _ in range(30)]
        rows.append((chance.choice(["en", "en", "fr", None]), " ".join(words)))
    rows += rows[-20:]
    docs = spark.createDataFrame([(a, b, 0, "x") for a, b in rows], "lang string, text string, count int, phrase string")
    for least, top in ((10, 2000), (3, 50)):
        found = sorted(map(tuple, collocations(docs, least=least, top=top).collect()))
        assert found and found == by_counting_all(rows, least, top)
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs.where("lang = 'xx'")).count() == 0


def test_very_many_parts_of_a_slice_add_up_in_proportion():
    # Made-up phrases, counted in 16,000 places.  Adding the parts one by one took 11 s of work, at once 0.3 s.
    part = module._pack("en", pa.array([b"a b", b"a", b"b"]), np.array([1, 2, 3]), 1)
    parts = pa.Table.from_batches([part] * 16_000)
    start = time.process_time()
    found = module._adder(10)(parts).to_pylist()
    assert time.process_time() - start < 4
    assert {r["phrase"]: r["count"] for r in found} == {"a b": 16_000, "a": 32_000, "b": 48_000, None: 80_000}
