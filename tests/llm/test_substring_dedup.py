import hashlib
import random
from collections import Counter

import pytest

from storepulse.llm.substring_dedup import RepeatedPassages, remove_repeats


def brute_force(rows, length):
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(d[p : p + length] for d in data.values() for p in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for p in range(len(d) - length + 1):
            if seen[d[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        left = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[i] = (len(d), sum(gone), spans, hashlib.sha256(left).hexdigest())
    return out


@pytest.mark.parametrize("length", [40, 200])
def test_removed_bytes_equal_a_count_of_all_strings(documents, length):
    rng = random.Random(length)
    prose = lambda n: "".join(rng.choice("abcdefg é\n") for _ in range(n))
    shared = [prose(n) for n in (length - 1, length, length + 1, 700)]
    rows = [(i, prose(rng.randrange(900)) + rng.choice(shared) + prose(rng.randrange(300))) for i in range(60)]
    rows += [(100, rows[0][1]), (101, rows[0][1]), (102, rows[1][1][3:]), (103, shared[3][: length + 20] + "X" + shared[3][-length:])]
    rows += [(200, None), (201, ""), (202, "a" * 3000), (203, "ab" * 700), (204, "short"), (205, "short"), (206, "\0" * length + prose(50)), (207, "\0" * length + "z")]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(documents(rows), RepeatedPassages(length, shard_bytes=20_000)).collect()}
    assert got == brute_force(rows, length)


def test_remaining_text_and_long_documents(documents):
    rng = random.Random(1)
    long = "".join(rng.choices("abcdefgh ", k=2_500_000))
    rows = [(1, long), (2, "start " + long[2_000_000:2_000_500] + " end"), (3, "é" * 150 + "left")]
    got = {r.doc_id: r for r in remove_repeats(documents(rows)).collect()}
    assert (got[1].n_removed, got[1].n_spans) == (500, 1) and got[1].text == long[:2_000_000] + long[2_000_500:]
    assert got[2].text == "start  end"
    assert got[3].text == "left"


def test_empty_table(documents):
    assert remove_repeats(documents([])).collect() == []
