"""Toxicity scores from weak supervision.

Many crude voters look at a text: one for every insulting word stem found
with the help of labelled documents, one for every suspicious pattern, and
one that calls a text clean if it has none of the stems.  Otherwise a voter
that finds nothing abstains.
A generative model of their votes estimates how often each of them is right
and which of them merely repeat each other, and so gives every document a
probability of being toxic.  With these, stems are counted again over all
documents, labelled or not, and a linear classifier learns to weigh them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import stored

WORD = re.compile(r"[^\W\d_]{3,}")
STEM_LETTERS = (4, 5, 6, 7, 8, 10)
# Voters with a higher correlation than this depend on each other.
DEPENDENT = 0.25
# Signs of anger or of hidden swearing.
PATTERNS = {
    "repeated marks": ("!!!", "???", "?!?", "!?!"),
    "masked letters": ("**", "##", "$$", "@#", "#@"),
    "drawn-out letters": ("aaaa", "eeee", "iiii", "oooo", "uuuu"),
}
KNOWN_WORDS = 1_000_000  # that a task remembers


@dataclass(frozen=True)
class Settings:
    """``most_stems`` is the largest number of stems in the models, the most
    significant first; ``rounds`` are those of the label model; ``penalty``
    keeps the classifier's weights small."""

    most_stems: int = 500
    rounds: int = 8
    penalty: float = 1e-5


@dataclass(frozen=True)
class Voters:
    """Stems and patterns, and what each vote adds to the log odds of being
    toxic.  The last voters are the one that finds no stem, and the labels
    toxic and clean."""

    stems: tuple[str, ...]
    base: float
    weights: np.ndarray

    @property
    def size(self) -> int:
        """Number of voters besides the two labels."""
        return len(self.stems) + len(PATTERNS) + 1

    def probability(self, votes: list[int]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.base + self.weights[votes].sum(), -30, 30))))


class Reader:
    """Collects the votes on one text after another.  Whether a word has a
    known stem is looked up once per task, not once per text."""

    def __init__(self, voters: Voters):
        self.voters, self.numbers = voters, {stem: i for i, stem in enumerate(voters.stems)}
        self.seen: set[str] = set()
        self.telling: set[str] = set()
        self.stems: dict[str, set[int]] = {}

    def votes(self, words: set[str], text: str, toxic: float | None = None) -> list[int]:
        """Numbers of the voters that don't abstain."""
        if len(self.seen) > KNOWN_WORDS:
            self.seen, self.telling, self.stems = set(), set(), {}
        if new := words - self.seen:
            self.seen |= new
            for word in new:
                if stems := {self.numbers[w[:n]] for w in WORD.findall(word) for n in STEM_LETTERS if w[:n] in self.numbers}:
                    self.stems[word] = stems
                    self.telling.add(word)
        found = sorted(set().union(*(self.stems[w] for w in words & self.telling)))
        size = self.voters.size
        patterns = [i for i, marks in enumerate(PATTERNS.values(), len(self.numbers)) if any(m in text for m in marks)]
        label = [] if pd.isna(toxic) else [size + (0 if toxic else 1)]
        return found + patterns + ([] if found else [size - 1]) + label


def words_of(text: str) -> set[str]:
    """Distinct words, with the signs around them; whoever looks into a word
    finds its letters, but only once per word."""
    return set(text.lower().split())


def _texts(batch: pd.DataFrame) -> Iterator[tuple[str, float]]:
    """Text and label of each row; a missing text is empty."""
    return zip((t if isinstance(t, str) else "" for t in batch["text"]), batch["toxic"])


def _significant(docs: DataFrame, voters: Voters | None, how: Settings) -> tuple[str, ...]:
    """Stems that toxic documents use more often than chance allows, given
    how many stems there are; of stems that begin alike, the most telling.
    A document is as toxic as ``voters`` find it, or its label says."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(voters) if voters else None
        for batch in batches:
            uses: Counter[str] = Counter()
            toxic_uses: dict[str, float] = defaultdict(float)
            for text, toxic in _texts(batch):
                words = words_of(text)
                uses.update(words)
                p = voters.probability(reader.votes(words, text, toxic)) if reader else toxic
                if p > 0.01:
                    for word in words:
                        toxic_uses[word] += p
            yield pd.DataFrame({"word": list(uses), "toxic": [toxic_uses.get(w, 0.0) for w in uses], "docs": list(uses.values())})

    sums = [F.sum(c).cast("double").alias(c) for c in ("toxic", "docs")]
    words = docs.select("text", "toxic").mapInPandas(count, "word string, toxic double, docs double").groupBy("word").agg(*sums)
    letters = F.explode(F.array_distinct(F.regexp_extract_all("word", F.lit(r"(\p{L}{3,})")))).alias("word")
    beginnings = F.array_distinct(F.array(*[F.substring("word", 1, n) for n in STEM_LETTERS]))
    counts = stored(words.select(letters, "toxic", "docs").select(F.explode(beginnings).alias("stem"), "toxic", "docs").groupBy("stem").agg(*sums), "stem-counts")
    total = counts.agg(*sums).first()
    if not total.docs or not 0 < total.toxic < total.docs:
        return ()
    share = total.toxic / total.docs
    clean = F.col("docs") - F.col("toxic")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / (F.col("docs") * expected))).otherwise(0.0)
    surprise = 2 * (part(F.col("toxic"), share) + part(clean, 1 - share))
    telling = counts.filter((F.col("toxic") > 2 * share * F.col("docs")) & (surprise > 2 * float(np.log(counts.count()))))
    chosen: list[str] = []
    # A few strings per insult come to the driver, the strongest first.
    for (stem,) in telling.orderBy(surprise.desc(), "stem").limit(how.most_stems * 20).select("stem").collect():
        if len(chosen) < how.most_stems and not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    return tuple(chosen)


def _label_model(docs: DataFrame, words: tuple[str, ...], how: Settings) -> Voters:
    """Estimate the voters' accuracies and correlations.

    Whether a document is toxic is unknown; labels are votes like others, as
    annotators err too.  Each round rates all documents with the present
    estimates and then counts anew, for each kind of document, how often
    voters agree.  Voters that agree more than their accuracy explains share
    their weight."""
    weights = np.zeros(len(words) + len(PATTERNS) + 3)
    weights[-2:] = 3, -3  # the first round trusts the labels alone
    voters = Voters(words, -2.0, weights)
    size = voters.size

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(voters)
        for batch in batches:
            yield pd.DataFrame({"votes": [reader.votes(words_of(t), t, y) for t, y in _texts(batch)]})

    seen = stored(docs.select("text", "toxic").mapInPandas(vote, "votes array<int>").groupBy("votes").agg(F.count("*").alias("docs")), "votes")
    for _ in range(how.rounds):

        def agree(batches: Iterator[pd.DataFrame], voters: Voters = voters) -> Iterator[pd.DataFrame]:
            for batch in batches:
                sums = np.zeros((2, size + 3, size + 3))  # the last row counts documents
                for votes, docs in zip(batch["votes"], batch["docs"]):
                    at, p = [*votes, size + 2], voters.probability(list(votes))
                    sums[0][np.ix_(at, at)] += p * docs
                    sums[1][np.ix_(at, at)] += (1 - p) * docs
                a, b = np.nonzero(sums.sum(0))
                yield pd.DataFrame({"a": a, "b": b, "toxic": sums[0, a, b], "clean": sums[1, a, b]})

        pairs = seen.mapInPandas(agree, "a int, b int, toxic double, clean double").groupBy("a", "b").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toPandas()
        both = np.zeros((2, size + 3, size + 3))
        both[0, pairs["a"], pairs["b"]], both[1, pairs["a"], pairs["b"]] = pairs["toxic"], pairs["clean"]
        docs_of = both[:, -1, -1]
        if not docs_of.sum():
            break
        votes_of = np.diagonal(both, axis1=1, axis2=2)[:, :-1]
        asked = np.repeat(docs_of[:, None], size + 2, 1)
        asked[:, size:] = votes_of[:, size:].sum(1, keepdims=True)
        toxic, clean = (votes_of + 0.1) / (asked + 0.2)
        # Correlation of voters among documents of the same kind.
        single = votes_of[:, :size]
        shared = (both[:, :size, :size] - single[:, :, None] * single[:, None, :] / np.maximum(docs_of, 1)[:, None, None]).sum(0)
        spread = np.sqrt(np.maximum(np.diag(shared), 1e-9))
        together = shared / np.outer(spread, spread)
        repeats = np.append(np.where(together > DEPENDENT, np.minimum(together, 1), 0).sum(1), [1, 1])
        share = np.clip(docs_of[0] / docs_of.sum(), 1e-4, 0.5)
        voters = Voters(words, float(np.log(share / (1 - share))), np.log(toxic / clean) / np.maximum(repeats, 1))
    return voters


def learn(docs: DataFrame, how: Settings = Settings()) -> Voters:
    """A linear classifier learnt from ``docs`` (``text``, ``toxic``: 1, 0 or NULL if unlabelled).

    All documents count.  Without labels of both kinds no stem is known, and
    only the patterns vote.  Repeated documents count as often as they occur.
    """
    labelled = _significant(docs.filter("toxic IS NOT NULL"), None, how)
    voters = _label_model(docs, labelled, how)
    words = _significant(docs, voters, how)
    features = Voters(words, -5.0, np.zeros(len(words) + len(PATTERNS) + 3))
    width = features.size

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, rater = Reader(features), Reader(voters)
        for batch in batches:
            rows = []
            for text, toxic in _texts(batch):
                words = words_of(text)
                rows.append((reader.votes(words, text), voters.probability(rater.votes(words, text, toxic))))
            yield pd.DataFrame(rows, columns=["found", "toxic"])

    # Documents with the same features are one example of each kind.
    alike = docs.select("text", "toxic").mapInPandas(describe, "found array<int>, toxic double").groupBy("found").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    flags = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.array_contains("found", i).cast("double"))
    kinds = F.explode(F.array(*[F.struct(F.lit(y).alias("label"), F.col(c).alias("weight")) for y, c in ((1.0, "toxic"), (0.0, "clean"))]))
    examples = stored(alike.select("found", kinds.alias("kind")).select("found", "kind.*").filter("weight > 0"), "toxicity-examples")
    if examples.agg(F.count_distinct("label")).first()[0] < 2:
        return features
    fitted = LogisticRegression(regParam=how.penalty, standardization=False, weightCol="weight", maxIter=100).fit(examples.withColumn("features", array_to_vector(flags)))
    return replace(features, base=float(fitted.intercept), weights=np.append(fitted.coefficients.toArray(), [0.0, 0.0]))


def score(docs: DataFrame, model: Voters, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``docs`` (``text`` and the columns ``keep``) with ``score``, between 0
    and 1: how likely the whole text is toxic.  An empty or NULL text has the
    score of a text without any voter's findings."""

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(model)
        for texts in batches:
            known = (t if isinstance(t, str) else "" for t in texts)
            yield pd.Series([model.probability(reader.votes(words_of(t), t)) for t in known], dtype="float64")

    return docs.select(*keep, rate("text").alias("score"))
