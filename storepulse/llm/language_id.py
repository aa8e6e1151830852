"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over the characters of
words.  All n-grams are kept as sorted 64-bit hashes with one column per
language, so scoring a batch is a few binary searches over its distinct
n-grams.  A text gets the language with the lowest cross-entropy per
character, and is rejected when even that is higher than texts of the
language ever reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.words import scramble

LETTERS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageSettings:
    """``order``: characters in an n-gram.  ``sample_docs``: labelled
    documents that training reads per language, drawn by a hash of their id.
    ``tolerance``: a text is rejected when its cross-entropy exceeds the
    highest that a labelled document of the language has by this factor."""

    order: int = 4
    discount: float = 0.75
    sample_docs: int = 1000
    tolerance: float = 1.25


def letter_runs(text: str) -> list[str]:
    """The text's words in lower case: its longest runs of letters.

    Numerals such as ½, ² or Ⅷ match the expression, but are no letters.
    Only texts that have some are searched for them, as an expression that
    leaves them out takes ten times as long."""
    found = LETTERS.findall(text.lower())
    if "".join(found).isalpha():
        return found
    return [run for word in found for run in "".join(c if c.isalpha() else " " for c in word).split()]


def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all words, each word closed by a space, and where each
    word begins."""
    data = np.frombuffer((" ".join(words) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.flatnonzero(data == 32)
    return data, np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends


def grams(data: np.ndarray, begins: np.ndarray, order: int) -> list[np.ndarray]:
    """For n = 1..order, the hash of the n characters that end at each
    position.  Before its first letter a word has spaces only."""
    age = np.arange(len(data)) - np.repeat(begins, np.diff(np.append(begins, len(data))))
    out, total = [], np.zeros(len(data), np.uint64)
    for back in range(order):
        char = np.full(len(data), 32, np.uint64)
        inside = np.flatnonzero(age >= back)
        char[inside] = data[inside - back]
        total = total + scramble(char + np.uint64(back << 40))
        out.append(total)
    return out


def contexts(grams_of: list[np.ndarray], data: np.ndarray) -> list[np.ndarray]:
    """The hash of what precedes the last character, for each n."""
    last = scramble(data)
    return [g - last for g in grams_of]


@dataclass
class CharacterModels:
    """For n = 1..order: sorted n-gram hashes with the discounted share of
    each, and sorted context hashes with the weight given to shorter
    contexts; both have one column per language."""

    languages: list[str]
    order: int
    shares: list[tuple[np.ndarray, np.ndarray]]
    weights: list[tuple[np.ndarray, np.ndarray]]
    characters: int
    limits: np.ndarray

    def word_losses(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Loss (nats) of each word under each language, and its length."""
        data, begins = encode(words)
        found = grams(data, begins, self.order)
        _, first, back = np.unique(found[-1], return_index=True, return_inverse=True)
        before = contexts(found, data)
        chance = np.full((len(first), len(self.languages)), 1 / self.characters)
        for n in range(self.order):
            share, weight = _look_up(*self.shares[n], found[n][first], 0), _look_up(*self.weights[n], before[n][first], 1)
            chance = share + weight * chance
        loss = -np.log(chance)[back]
        return np.add.reduceat(loss, begins, axis=0), np.diff(np.append(begins, len(data)))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], missing)


def _columns(parts: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
    """Merge each language's sorted keys and values into one table."""
    keys = np.unique(np.concatenate([k for k, _ in parts]))
    table = np.full((len(keys), len(parts)), missing, float)
    for i, (own, values) in enumerate(parts):
        table[np.searchsorted(keys, own), i] = values
    return keys, table


def train(counts: dict[str, dict[str, int]], how: LanguageSettings) -> CharacterModels:
    """Models from how often each language uses each word.

    The longest n-grams count their uses; shorter ones count the different
    characters that come before them."""
    if not counts:
        return CharacterModels([], how.order, [], [], 0, np.zeros(0))
    shares, weights = [[] for _ in range(how.order)], [[] for _ in range(how.order)]
    characters = len({c for words in counts.values() for w in words for c in w}) + 1
    for words in counts.values():
        data, begins = encode(list(words))
        uses = np.repeat(np.fromiter(words.values(), float, len(words)), np.diff(np.append(begins, len(data))))
        found = grams(data, begins, how.order)
        before = contexts(found, data)
        for n in range(how.order):
            if n + 1 < how.order:  # each longer n-gram once
                _, once = np.unique(found[n + 1], return_index=True)
                number = np.ones(len(once))
            else:
                once, number = np.arange(len(data)), uses
            keys, first, back = np.unique(found[n][once], return_index=True, return_inverse=True)
            count = np.bincount(back, number)
            context, group = np.unique(before[n][once][first], return_inverse=True)
            total, kinds = np.bincount(group, count), np.bincount(group)
            shares[n].append((keys, (count - how.discount) / total[group]))
            weights[n].append((context, how.discount * kinds / total))
    return CharacterModels(
        list(counts), how.order, [_columns(x, 0) for x in shares], [_columns(x, 1) for x in weights], characters, np.full(len(counts), np.inf)
    )


def cross_entropies(texts: pd.Series, models: CharacterModels) -> tuple[np.ndarray, np.ndarray]:
    """Loss per character of each text under each language, and the number
    of characters; texts without letters have 0."""
    found = [letter_runs(t) if isinstance(t, str) else [] for t in texts]
    sizes = np.array([len(w) for w in found], int)
    total, length = np.zeros((len(texts), len(models.languages))), np.zeros(len(texts))
    if sizes.sum():
        codes, distinct = pd.factorize(np.array([w for words in found for w in words], object))
        loss, chars = models.word_losses(list(distinct))
        some = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[some]
        length[some] = np.add.reduceat(chars[codes], starts)
        for i in range(len(models.languages)):
            total[some, i] = np.add.reduceat(loss[codes, i], starts)
    return total / np.maximum(length, 1)[:, None], length


def _slices(batches: Iterator[pd.DataFrame], chars: int = 2_000_000) -> Iterator[pd.DataFrame]:
    for batch in batches:
        size = batch["text"].str.len().fillna(0).cumsum() // chars
        yield from (part for _, part in batch.groupby(size, sort=False))


def learn(labelled: DataFrame, how: LanguageSettings = LanguageSettings()) -> CharacterModels:
    """Models for the languages in ``labelled`` (``doc_id``, ``text``,
    ``lang``).  Rows without text or language are left out; if none is left,
    the models know no language.

    Spark counts the words of the sampled documents; the driver gets one row
    per word and language of that bounded sample."""
    rows = labelled.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    per_language = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not per_language:
        return train({}, how)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for lang, n in per_language.items() for x in (lang, how.sample_docs / n)])
    sample = rows.filter(draw < share[F.col("lang")])
    if sample.isEmpty():
        sample = rows

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            for lang, part in batch.groupby("lang"):
                words = Counter(w for text in part["text"] for w in letter_runs(text))
                if words:
                    yield pd.DataFrame({"lang": lang, "word": list(words), "uses": list(words.values())})

    counts: dict[str, dict[str, int]] = {}
    for r in sample.mapInPandas(count, "lang string, word string, uses long").groupBy("lang", "word").agg(F.sum("uses").alias("uses")).sort("lang", "word").toLocalIterator():
        counts.setdefault(r.lang, {})[r.word] = r.uses
    models = train(counts, how)
    if not counts:
        return models

    def highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            loss, length = cross_entropies(batch["text"], models)
            own = np.array([models.languages.index(x) if x in models.languages else 0 for x in batch["lang"]])
            yield pd.DataFrame({"lang": batch["lang"], "loss": loss[np.arange(len(batch)), own]})[length > 0]

    top = {r.lang: r.loss for r in sample.mapInPandas(highest, "lang string, loss double").groupBy("lang").agg(F.max("loss").alias("loss")).collect()}
    models.limits = np.array([top[x] * how.tolerance for x in models.languages])
    return models


def identify(docs: DataFrame, models: CharacterModels) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected`` added, for the
    whole of each ``text``.

    ``score`` is the language's probability when the models' losses over up
    to 20 characters are taken as evidence.  A text that is NULL or has no
    letter is ``und`` with score 0 and is rejected; so is one that fits no
    language, though it keeps the nearest one as ``lang_pred``.  Ties go to
    the language first in code-point order.  Models that know no language reject every
    text as ``und``.  An empty table gives no rows.
    """
    if not models.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "rejected": F.lit(True)})
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for texts in batches:
            parts = []
            for part in _slices([texts.rename("text").to_frame()]):
                loss, length = cross_entropies(part["text"], known)
                best = loss.argmin(1)
                lowest = loss.min(1)
                score = 1 / np.exp((lowest[:, None] - loss) * np.minimum(length, 20)[:, None]).sum(1)
                none = length == 0
                parts.append(pd.DataFrame({"lang_pred": names[np.where(none, -1, best)], "score": np.where(none, 0, score), "rejected": none | (lowest > known.limits[best])}, part.index))
            yield pd.concat(parts) if parts else pd.DataFrame({"lang_pred": [], "score": [], "rejected": []})

    said = F.pandas_udf(predict, "lang_pred string, score double, rejected boolean")
    return docs.withColumn("_said", said("text")).withColumns({c: F.col(f"_said.{c}") for c in ("lang_pred", "score", "rejected")}).drop("_said")
