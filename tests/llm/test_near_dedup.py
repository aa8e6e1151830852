import random
import re

import numpy as np

from storepulse.llm.near_dedup import NearDuplicates, estimate, near_duplicates, sketch

RNG = random.Random(5)
WORDS = [f"w{i}" for i in range(3000)]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def edited(text, share):
    return " ".join(RNG.choice(WORDS) if RNG.random() < share else w for w in text.split(" "))


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_force(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def test_groups_equal_a_comparison_of_all_pairs(documents):
    rows = [(i, prose(RNG.choice([1, 2, 3, 5, 20, 200]))) for i in range(60)]
    base = prose(150)
    rows += [(100 + i, edited(base, 0.02)) for i in range(60)]  # a large group, some of it linked only through others
    rows += [(200, base), (201, base.upper() + " \t"), (202, None), (203, ""), (204, " \n "), (205, "One"), (206, "one"), (207, "été ÉTÉ"), (208, "été ÉTÉ")]
    rows += [(300, prose(60_000))]
    rows += [(301, rows[-1][1] + " end")]
    for how in (NearDuplicates(3, 85), NearDuplicates()):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(rows), how).collect()}
        assert got == brute_force(rows, how.shingle_words, how.percent)


def test_link_to_one_member_of_a_large_group_is_found(documents):
    # Light copies change other words of the original than heavy ones, so a
    # heavy copy reaches the threshold only with the original.
    base = [f"b{i}" for i in range(600)]

    def copy(name, places):
        return " ".join(f"{name}-{i}" if i in places else w for i, w in enumerate(base))

    rows = [(0, " ".join(base))]
    rows += [(i, copy(f"light{i}", RNG.sample(range(0, 300), 5))) for i in range(1, 301)]
    rows += [(i, copy(f"heavy{i}", range(303 + i % 7, 590, 20))) for i in range(1001, 1013)]
    want = brute_force(rows, 3, 85)
    assert {c for _, c in want.values()} == {0}
    for block in (1000, 40):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(rows), NearDuplicates(3, 85, block=block)).collect()}
        assert got == want


def test_repeated_rows_and_empty_table(documents):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f")]
    got = near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in got) == [(1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates(documents([])).collect() == []


def test_estimate_is_corrected_for_chance():
    rng = np.random.default_rng(3)
    shared, own = rng.integers(0, 2**63, 3000, np.uint64) * 2, lambda: rng.integers(0, 2**63, 1000, np.uint64) * 2
    a, b = (np.unique(np.concatenate((shared, own()))) for _ in range(2))
    left, right = (np.stack([sketch(x, 2048)]) for x in (a, b))
    value, used = estimate(left, right, np.array([len(a)]), np.array([len(b)]))
    assert abs(value[0] - 0.6) < 0.05 and used[0] > 1500
    unrelated = np.stack([sketch(np.unique(rng.integers(0, 2**64, 4000, np.uint64)), 2048)])
    assert estimate(left, unrelated, np.array([4000]), np.array([4000]))[0][0] < 0.01
