import numpy as np
import pytest

from storepulse.llm.suffix_array import common_prefixes, suffix_array

CASES = [b"", b"a", b"banana", b"aaaaaaaa", b"abababab", b"mississippi", b"zyxabc" * 30, bytes(range(256)) * 2]


@pytest.mark.parametrize("seed", range(30))
def test_order_and_prefixes_equal_sorted_suffixes(seed):
    rng = np.random.default_rng(seed)
    data = CASES[seed] if seed < len(CASES) else bytes(rng.integers(0, rng.choice([1, 2, 4, 250]), rng.integers(1, 400)).astype(np.uint8))
    text = np.append(np.frombuffer(data, np.uint8).astype(np.uint16) + 1, 0)
    order = suffix_array(text)
    assert order.tolist() == sorted(range(len(data) + 1), key=lambda i: data[i:])

    limit = 11
    starts = [i for i in order.tolist() if i + limit <= len(data)]
    shared = lambda i, j: next((k for k in range(limit) if data[i + k] != data[j + k]), limit)
    got = common_prefixes(np.frombuffer(data, np.uint8), np.array(starts, int), limit)
    for i in starts:
        assert got[i] == max((shared(i, j) for j in starts if j != i), default=0)


def test_limited_depth_keeps_long_matches_together():
    part = bytes(np.random.default_rng(1).integers(97, 122, 300).astype(np.uint8))
    data = part + b"-" + part + b"+" + part
    text = np.append(np.frombuffer(data, np.uint8).astype(np.uint16) + 1, 0)
    order = suffix_array(text, depth=20)
    assert [data[i : i + 20] for i in order] == sorted(data[i : i + 20] for i in order)
