import random
import re

import numpy as np
import pytest

from storepulse.llm import tagger
from storepulse.llm.pii import KINDS, TaggerSettings, find, learn, listed, luhn, pattern_spans

# All names, numbers and addresses below are made up for the test.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    """The patterns as they are defined, with each match checked after it."""
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None, "card": 13 <= len(digits) <= 19 and luhn(digits or "1"), "phone": 9 <= len(digits) <= 15}
            if good[kind]:
                out.append((kind, *m.span()))
    return out


def test_spans_equal_the_plain_patterns():
    rng = random.Random(8)
    parts = ["a@b.c", "@x.y", "1.2.3.4", "256.1.1.1", ".5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-1234", "+12", "é", " ", "..", "-", "@", "0001", "x.y@z-1.co.uk"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert pattern_spans(text) == plain(text), text


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    p, chars, tags = tagger.fresh(3), rng.integers(0, 129, (2, 5)), rng.integers(0, 3, (2, 5))
    grad = tagger.loss(p, chars, tags)[1]
    for name, values in p.items():
        for _ in range(4):
            at = (int(chars[0, 0]), 0) if name == "embedding" else tuple(rng.integers(0, n) for n in values.shape)
            value = values[at]
            ends = []
            for step in (1e-5, -1e-5):
                values[at] = value + step
                ends.append(tagger.loss(p, chars, tags)[0])
            values[at] = value
            assert grad[name][at] == pytest.approx((ends[0] - ends[1]) / 2e-5, abs=1e-6), name


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        number = "".join(rng.choices("0123456789", k=15))
        card = next(number + d for d in "0123456789" if luhn(number + d))
        phone = f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        datum = rng.choice([f"user.{rng.randrange(99)}@mail{i % 9}.example.com", ".".join(str(rng.randrange(256)) for _ in range(4)), card, phone, f"in {rng.randrange(1900, 2030)}"])
        words = lambda: " ".join("".join(rng.choices("aeioustrn", k=rng.randrange(1, 9))) for _ in range(9))
        rows.append((i, f"{words()} {datum} {words()}"))
    return learn(spark.createDataFrame(rows, "doc_id long, text string"))


def test_other_spellings_are_added_and_usual_ones_stay(documents, model):
    texts = [f"please call ({200 + i}) 555-{1000 + 7 * i} after noon" for i in range(40)] + [f"or write to jane.{i} (at) mail{i % 9}.example.com today" for i in range(40)]
    got = find(documents(list(enumerate(texts))), model).collect()
    assert sum(bool(r.spans) for r in got) >= 0.8 * len(texts)
    clean = ["nothing here " * 9, "in 1999 and 2004 we sold 12500 of 3.5 kg", "token = 24be64439e3e49cf46b2d7c9", "", None, "x" * 300_000 + " a@b.co"]
    usual = [*clean, "mail a@b.co or +1 (555) 010-1234 from 10.0.0.1", "1" * 50_000 + " +" * 5000]
    for r in find(documents(list(enumerate(usual))), model).collect():
        own = plain(usual[r.doc_id] or "") if r.doc_id not in (5, 7) else pattern_spans(usual[r.doc_id])
        assert r.spans == listed(own)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == s[0] for s in own) for k in KINDS]


def test_empty_table_and_nothing_to_learn(documents):
    assert learn(documents([(1, "none"), (2, None)])) is None
    assert find(documents([]), None).collect() == []
    assert [r.spans for r in find(documents([(1, "a@b.co"), (1, "a@b.co")]), None).collect()] == ["email:0:6"] * 2


def test_copies_of_a_text_do_not_crowd_out_other_examples(documents):
    # Made up; the copies alone would fill the sample and hold nothing to learn.
    copies = [(i, "Licence 2.0 applies") for i in range(300)]
    rest = [(1000 + i, f"mail user{i}@example.org now") for i in range(5)]
    assert learn(documents(copies + rest), TaggerSettings(examples=6, copies=1)) is not None
