"""Fingerprints, their links and their classes against comparisons of all pairs."""

import random

import xxhash

from strata.llm.fingerprints import fingerprint, fingerprint_duplicates, near_prints


def plain_fingerprint(text):
    words = [w for w in text.lower().replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_take_the_majority_of_each_bit():
    chance = random.Random(5)
    for words in (0, 1, 2, 3, 4, 5, 60):
        text = "  ".join(chance.choice(["Ab", "c\nD", "naïve", "x1"]) for _ in range(words))
        assert fingerprint(text) == plain_fingerprint(text)


def test_each_near_pair_is_found_once(spark):
    chance = random.Random(7)
    prints = {0, 1 << 63, (1 << 64) - 1}
    for _ in range(40):
        centre = chance.getrandbits(64)
        for _ in range(20):
            other = centre
            for _ in range(chance.randrange(5)):
                other ^= 1 << chance.randrange(64)
            prints.add(other)
    signed = sorted(x - (x >> 63 << 64) for x in prints)
    found = [tuple(r) for r in near_prints(spark.createDataFrame([(x,) for x in signed], "p long")).collect()]
    near = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    assert sorted(found) == near


def test_classes_hold_all_texts_that_links_reach(spark):
    # Made-up texts: a long one with small edits, copies, and texts without words.
    chance = random.Random(9)
    long = [f"w{chance.randrange(400)}" for _ in range(600)]
    rows = [(900, " ".join(long)), (None, " ".join(long)), (7, None), (5, " \t"), (5, ""), (None, "alone"), (1, "Two words")]
    for i in range(60):
        edited = list(long)
        edited[chance.randrange(600)] = "changed"
        rows.append((100 + i, " ".join(edited)))
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows], "doc_id long, text string, print int")
    found = fingerprint_duplicates(docs).collect()

    prints = [plain_fingerprint(t.replace("\t", " ") if t else "") for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = [(rows[i][0], f"{prints[i]:016x}", least[group[i]]) for i in range(len(rows))]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert fingerprint_duplicates(docs.limit(0)).count() == 0
