"""Operators on whole documents against plain Python versions, on small made-up texts."""

import random
import re
import zlib
from collections import Counter

import pytest

from strata.llm.components import components
from strata.llm.near_duplicates import near_duplicates
from strata.llm.quality_rules import PASSES, RULES, judge_quality, learn_votes
from strata.llm.sharding import balanced_runs, best_fit_decreasing, shard_documents

WORDS = [a + b for a in "ka lo mi ne ru sa ti vo".split() for b in "ber dan fel gor hul jim".split()]


def made_up_documents() -> list[tuple]:
    """Random words, near and exact copies, repeated rows, and nulls and empty texts."""
    rng = random.Random(5)
    texts: list = [" ".join(rng.choices(WORDS, k=rng.randint(1, 90))) for _ in range(60)]
    for text in texts[:30]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append("\t".join(words).upper())
    texts += [texts[3]] * 12 + [None, "", " \n\t", "one", "ONE", "a b c d", "x y", "ÄÖ " * 400, "." * 5000]
    rng.shuffle(texts)
    return [(i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string").repartition(3)


def _words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def _shingles(text):
    w = _words(text)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {i: _shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == {i: root(i) for i in sets}
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_near_duplicates_of_odd_tables(spark):
    kind = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], kind)).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (9, "A  B")], kind)
    found = sorted(((r.doc_id or 0), r.component_id, r.kept) for r in near_duplicates(odd).collect())
    assert found == [(0, None, True), (7, 7, True), (7, 7, True), (9, 7, False)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 91), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components(links, "a", "b").collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}


def test_text_measures_equal_plain_python(docs, rows):
    def measure(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if times[w] > 1:
                covered.update(range(i, i + 5))
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)

    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    for i, text in rows:
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measure(text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_quality_rules_reject_made_up_junk_and_keep_prose(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choices(WORDS, k=60)).capitalize() + "." for _ in range(80)]
    marked = [" ".join(w + "&&&" for w in rng.choices(WORDS, k=60)) for _ in range(8)]
    shouted = [" ".join(w.upper() + "!!" for w in rng.choices(WORDS, k=60)) for _ in range(8)]
    table = spark.createDataFrame(list(enumerate(good + marked + shouted)), "doc_id long, text string")
    kept = {r.doc_id for r in judge_quality(table).where("kept").collect()}
    assert kept == set(range(80))
    assert judge_quality(table.limit(0)).count() == 0


def test_one_unreliable_rule_rejects_no_good_text(spark):
    # Texts made up for the test.  Many good ones repeat a line; the rule against that learns to weigh little.
    rng = random.Random(4)
    prose = lambda: " ".join(rng.choices(WORDS, k=60)).capitalize() + "."
    repeating = [f"{prose()}\nkaber.\nkaber." for _ in range(25)]
    junk = [" ".join(w + "&&&" for w in rng.choices(WORDS, k=60)) for _ in range(10)]
    texts = repeating + [prose() for _ in range(60)] + junk
    found = judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(85))
    assert all(r.n_dup_lines == 1 for r in found if r.doc_id < 25)
    assert all(abs(r.quality - 0.5) > 0.2 for r in found)


def test_vote_accuracies_equal_plain_estimates(spark):
    rng = random.Random(9)
    rules, votes = list(RULES), []
    for _ in range(400):
        good = rng.random() < 0.7
        votes.append(tuple(rng.choices([1, 0, -1], [8, 1, 0.3] if good else [5, 1, 4])[0] for _ in rules))
    counts = Counter(votes)
    model = learn_votes(spark.createDataFrame([(*v, n) for v, n in counts.items()], ", ".join(f"{r} int" for r in rules) + ", n long"))
    share, on_good, on_bad = 0.8, [0.98] * len(rules), [0.2] * len(rules)
    for _ in range(PASSES):
        judged = []
        for v in votes:
            good, bad = share, 1 - share
            for x, g, b in zip(v, on_good, on_bad):
                good *= {1: g, 0: 1, -1: 1 - g}[x]
                bad *= {1: 1 - b, 0: 1, -1: b}[x]
            judged.append(good / (good + bad))
        part = lambda i, vote, sure: sum(p for v, p in zip(votes, sure) if v[i] == vote)
        wrong = [1 - p for p in judged]
        on_good = [(part(i, 1, judged) + 9.8) / (part(i, 1, judged) + part(i, -1, judged) + 10) for i in range(len(rules))]
        on_bad = [(part(i, -1, wrong) + 2) / (part(i, 1, wrong) + part(i, -1, wrong) + 10) for i in range(len(rules))]
        share = (sum(judged) + 8) / (len(votes) + 10)
    assert model.good_share == pytest.approx(share)
    assert list(model.right_on_good.values()) == pytest.approx(on_good)
    assert list(model.right_on_bad.values()) == pytest.approx(on_bad)


def test_best_fit_decreasing_takes_the_tightest_bin():
    sizes = [7, 6, 5, 3, 3, 2, 1]
    bins: list[int] = []
    for size in sizes:
        fitting = [i for i, room in enumerate(bins) if room >= size]
        if fitting:
            bins[min(fitting, key=lambda i: (bins[i], i))] -= size
        else:
            bins.append(10 - size)
    runs = best_fit_decreasing(sorted(Counter(sizes).items(), reverse=True), 10)
    filled = Counter()
    for size, groups, number in runs:
        filled[number] += size * groups
    assert [10 - filled[i] for i in range(len(bins))] == bins


def test_large_groups_get_shards_of_their_own():
    runs = balanced_runs([(1000, 1), (10, 30)], 4)
    filled = Counter()
    for size, groups, shard in runs:
        filled[shard] += size * groups
    assert filled == {0: 1000, 1: 100, 2: 100, 3: 100}


def test_shards_hold_all_rows_with_gapless_slots(docs, rows):
    found = shard_documents(docs, 5).collect()
    assert sorted(r.doc_id for r in found) == [i for i, _ in rows]
    texts = dict(rows)
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data))
    by_shard: dict = {}
    for r in found:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert len({(texts[r.doc_id] or "", r.shard) for r in found}) == len({t or "" for t in texts.values()})
    assert shard_documents(docs.limit(0), 5).count() == 0
