"""Personal data in documents: emails, IP addresses, card and phone numbers.

Patterns find the usual spellings exactly.  A character tagger, trained on
what the patterns find and on the same data respelled, looks for the rest
around every digit and at sign.  Its windows overlap; their scores are merged
into one sequence per stretch of text before the best tags are chosen.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tagger import Parameters, best_tags, codes, emissions, fit

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number is tried where it begins, so long runs of digits are read once.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT_OR_AT = re.compile(r"[0-9@]")

# What a span found by the tagger must look like, whatever its separators.
SPELLINGS = {
    "email": re.compile(r"[\w.%+-]+ ?(?:@|\(at\)|\[at\]) ?[\w-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]+)+"),
    "ip": re.compile(r"[0-9]{1,3}(?: ?\. ?[0-9]{1,3}){3}"),
    "card": re.compile(r"[0-9]{4}(?:[ ./_-]{1,2}[0-9]{2,6}){2,4}"),
    "phone": re.compile(r"(?:00[0-9]{1,3}[ ./-]?)?\(?[0-9]{2,4}\)?(?:[ ./-]{1,2}[0-9]{2,4}){2,4}"),
}
TRIGGER = re.compile(r"[0-9@]|[(\[]at[)\]]")


@dataclass(frozen=True)
class TaggerSettings:
    """Windows of ``width`` characters start every ``width // 2``; a stretch
    reaches ``margin`` characters to each side of a digit or at sign.
    ``examples`` bounds the labelled spans that training reads, each of which
    is shown in ``copies`` spellings and places."""

    width: int = 48
    margin: int = 32
    examples: int = 1500
    copies: int = 4


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def valid(kind: str, text: str) -> bool:
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in re.split(r"[ .]+", text))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans in the usual spelling, leftmost first and without overlaps
    within a kind, ordered by kind and start."""
    out, last = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            out.append(("email", start, m.end()))
            last = m.end()
    for kind, pattern in (("ip", ADDRESS), ("card", CARD), ("phone", PHONE)):
        out += [(kind, *m.span()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return out


def listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def respelled(kind: str, text: str, rng: random.Random) -> str:
    """The same datum as people also write it."""
    if kind == "email":
        at, dot = rng.choice([("@", "."), (" (at) ", "."), ("[at]", "[dot]"), (" @ ", ".")])
        name, _, host = text.partition("@")
        return name + at + host.replace(".", dot)
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "phone":
        sep = rng.choice(" .-/")
        return rng.choice([text, f"({digits[-10:-7]}) {digits[-7:-4]}{sep}{digits[-4:]}", sep.join((digits[-10:-7], digits[-7:-4], digits[-4:]))])
    if kind == "card":
        return rng.choice([text, rng.choice(["  ", ".", "/", "_"]).join(re.findall(".{1,4}", digits))])
    return rng.choice([text, text.replace(".", " . ")])


def examples(texts: list[tuple[str, str]], how: TaggerSettings) -> tuple[np.ndarray, np.ndarray]:
    """Windows and tags from ``(text, kind or "")``: a piece of text with the
    datum between two line feeds, or without any."""
    rng, chars, tags = random.Random(0), [], []
    for text, kind in texts * how.copies:
        before, datum, after = text.split("\n") if kind else (text, "", "")
        datum = respelled(kind, datum, rng) if kind else ""
        shift = rng.randrange(how.width)
        whole = " " * how.width + before + datum + after + " " * how.width
        start = max(0, how.width + len(before) - shift)
        own = np.zeros(len(whole), np.int64)
        own[how.width + len(before) : how.width + len(before) + len(datum)] = KINDS.index(kind) + 1 if kind else 0
        window = whole[start : start + how.width].ljust(how.width)
        chars.append(codes(window))
        tags.append(np.append(own, np.zeros(how.width, np.int64))[start : start + how.width])
    return np.array(chars), np.array(tags)


def learn(docs: DataFrame, how: TaggerSettings = TaggerSettings()) -> Parameters | None:
    """Train the tagger on spans that the patterns label in ``docs``.

    The driver gets at most ``how.examples`` different short pieces of text,
    chosen by a hash; None if the documents hold no personal data to learn from."""
    room = how.width

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                if text and (any_digit := DIGIT_OR_AT.search(text)):
                    flat = text.replace("\n", " ")
                    found = pattern_spans(text)
                    rows += [(f"{flat[max(0, a - room) : a]}\n{flat[a:b]}\n{flat[b : b + room]}", k) for k, a, b in found if b - a < room]
                    at = any_digit.start()
                    if not any(a - room < at < b + room for _, a, b in found):
                        rows.append((flat[max(0, at - room) : at + room], ""))
            yield pd.DataFrame(rows, columns=["piece", "kind"], dtype=object)

    different = docs.select("text").mapInPandas(pieces, "piece string, kind string").distinct()
    found = different.orderBy(F.xxhash64("piece", "kind"), "piece", "kind").limit(how.examples).collect()
    if not any(r.kind for r in found):
        return None
    return fit(*examples([(r.piece, r.kind) for r in found], how), len(KINDS) + 1)


def stretches(text: str, margin: int) -> list[tuple[int, int]]:
    """Parts of the text that lie near a digit or at sign."""
    out: list[tuple[int, int]] = []
    for m in TRIGGER.finditer(text):
        a, b = max(0, m.start() - margin), min(len(text), m.end() + margin)
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], b)
        else:
            out.append((a, b))
    return out


def tagged_spans(texts: list[str], model: Parameters, how: TaggerSettings) -> list[list[Span]]:
    """Spans that the tagger sees in each text and that are valid data."""
    parts = [(i, a, b) for i, text in enumerate(texts) for a, b in stretches(text, how.margin)]
    half = how.width // 2
    weight = np.minimum(np.arange(1, how.width + 1), np.arange(how.width, 0, -1))[:, None]
    out: list[list[Span]] = [[] for _ in texts]
    windows = [(n, s) for n, (_, a, b) in enumerate(parts) for s in range(0, max(1, b - a - half), half)]
    total = [np.zeros((b - a + 2 * how.width, len(KINDS) + 1)) for _, a, b in parts]
    share = [np.full((len(t), 1), 1e-9) for t in total]
    for at in range(0, len(windows), 2000):
        some = windows[at : at + 2000]
        chars = np.stack([codes(texts[parts[n][0]][parts[n][1] + s : min(parts[n][1] + s + how.width, parts[n][2])].ljust(how.width)) for n, s in some])
        for (n, s), scores in zip(some, emissions(model, chars), strict=True):
            total[n][s : s + how.width] += weight * scores
            share[n][s : s + how.width] += weight
    for (i, a, b), scores, weights in zip(parts, total, share, strict=True):
        tags = best_tags((scores / weights)[: b - a], model["moves"])
        edge = np.flatnonzero(np.diff(tags, prepend=0, append=0))
        for first, last in zip(edge, edge[1:], strict=False):
            if tags[first]:
                kind, piece = KINDS[tags[first] - 1], texts[i][a + first : a + last]
                m = SPELLINGS[kind].search(piece)  # the tagger can be a few characters off
                if m and valid(kind, m[0]):
                    start, end = a + int(first) + m.start(), a + int(first) + m.end()
                    if not re.search(r"\w", texts[i][max(0, start - 1) : start] + texts[i][end : end + 1]):
                        out[i].append((kind, start, end))
    return out


def find(docs: DataFrame, model: Parameters | None, how: TaggerSettings = TaggerSettings()) -> DataFrame:
    """Personal data in the whole of each text of ``docs`` (``doc_id``, ``text``).

    Returns one row per document: ``doc_id``, how many spans of each kind the
    patterns find, ``base_sha256`` of these spans' list, and ``spans``, all
    spans with those that the tagger adds, as ``kind:start:end`` in
    characters.  An added span never overlaps one of the patterns.  A NULL
    text counts as empty; an empty table returns no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch["text"]]
            busy = [i for i, t in enumerate(texts) if TRIGGER.search(t)]
            base = {i: pattern_spans(texts[i]) for i in busy}
            more = dict(zip(busy, tagged_spans([texts[i] for i in busy], shared.value, how), strict=True)) if shared.value else {}
            rows = []
            for i, doc in enumerate(batch["doc_id"]):
                own = base.get(i, [])
                added = [s for s in more.get(i, []) if not any(s[1] < b and a < s[2] for _, a, b in own)]
                counts = [sum(k == kind for k, _, _ in own) for kind in KINDS]
                rows.append((doc, *counts, hashlib.sha256(listed(own).encode()).hexdigest(), listed(own + added)))
            yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInPandas(search, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
