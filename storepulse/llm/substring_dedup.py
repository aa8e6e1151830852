"""Removal of long passages that occur more than once.

Equal strings of ``length`` bytes hold the same smallest hash of 16
consecutive bytes, first at the same place.  Neighbouring strings that share
that place form a segment, and only segments whose hash occurs again can hold repeated
strings.  These are grouped by hash, and a suffix array over each group
finds exactly which strings occur twice.  No text is compared with all
others, and nothing depends on where a passage lies in its document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.marks import marked, marks
from storepulse.llm.suffix_array import common_prefixes, neighbour_prefixes, packed, suffix_array
from storepulse.llm.words import chunks, scramble, span_hashes
from storepulse.session import stored

GRAM = 16


@dataclass(frozen=True)
class RepeatedPassages:
    """``length``: bytes that have to repeat.  ``shard_bytes``: about how
    much text one suffix array covers; a group of segments with one hash is
    never divided.  ``across``: only strings that occur in different texts
    count as repeated."""

    length: int = 200
    shard_bytes: int = 2_000_000
    across: bool = False


def segments(group: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text, first start, number of starts, smallest hash, content hash, bytes
    of the whole group) of every segment.  A segment covers each of its
    starts' strings in full."""
    data = np.frombuffer(b"".join(group) + bytes(GRAM + 8), np.uint8)
    sizes = np.array([len(t) for t in group])
    ends = np.cumsum(sizes)
    total = int(ends[-1])
    text = np.repeat(np.arange(len(group)), np.maximum(sizes - length + 1, 0))
    before = ends - sizes
    kept = np.maximum(sizes - length + 1, 0)
    start = np.arange(kept.sum()) + np.repeat(before - (np.cumsum(kept) - kept), kept)
    eight = packed(data)
    smallest = gram = scramble(eight[: total + 1] ^ scramble(eight[8 : total + 9]))
    width, span = length - GRAM + 1, 1
    while span < width:  # minimum over the next `span` places, doubled until it spans the width
        step = min(span, width - span)
        smallest = np.minimum(smallest[:-step], smallest[step:]) if len(smallest) > step else smallest
        span += step
    own = smallest[start] if len(start) else np.zeros(0, np.uint64)
    # A new segment begins with another smallest hash, or another place of the same one.
    passed = gram[start[:-1]] == own[:-1]
    first = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | passed | (text[1:] != text[:-1])))) if len(own) else np.zeros(0, int)
    number = np.diff(np.append(first, len(own)))
    begin = start[first]
    content = span_hashes(data, begin, begin + number + length - 1)
    return text[first], begin - before[text[first]], number, own[first].view(np.int64), content.view(np.int64), begin, data


def _hashes(batches: Iterator[pd.DataFrame], how: RepeatedPassages) -> Iterator[pd.DataFrame]:
    for batch in batches:
        scope = batch["scope"].to_numpy()
        for offset, group in chunks(batch["text"], lower=False):
            text, _, _, key, content, _, _ = segments(group, how.length)
            key = key ^ scope[offset + text]
            yield pd.DataFrame({"key": key, "content": content, "uses": 1}).groupby(["key", "content"], as_index=False, sort=False).sum()


def _suspects(batches: Iterator[pd.DataFrame], how: RepeatedPassages, repeated: np.ndarray, varied: np.ndarray) -> Iterator[pd.DataFrame]:
    """Segments whose hash repeats.  Where contents differ, the first segment
    with each content in a batch brings its bytes."""
    for batch in batches:
        ids, scope = batch["doc_id"].to_numpy(), batch["scope"].to_numpy()
        for offset, group in chunks(batch["text"], lower=False):
            text, begin, number, key, content, at, data = segments(group, how.length)
            key = key ^ scope[offset + text]
            some = np.flatnonzero(marked(repeated, key))
            out = pd.DataFrame({"doc_id": ids[offset + text[some]], "begin": begin[some], "number": number[some], "key": key[some], "content": content[some]})
            bring = ~out.duplicated(["key", "content"]).to_numpy() & marked(varied, key[some])
            out["bytes"] = [data[a : a + n + how.length - 1].tobytes() if b else None for a, n, b in zip(at[some], number[some], bring, strict=True)]
            yield out


def repeated_ranges(found: pd.DataFrame, how: RepeatedPassages) -> list[list[tuple[int, int]]]:
    """For distinct segments, the byte ranges covered by strings that occur
    at more than one of all segments' starts (or in more than one text)."""
    parts, length = list(found["bytes"]), how.length
    numbers = found["number"].to_numpy(np.int64)
    sizes = np.array([len(p) for p in parts])
    data = np.frombuffer(b"\0".join(parts), np.uint8)
    text = data.astype(np.uint16) + 2
    begins = np.cumsum(sizes + 1) - sizes - 1
    text[begins[1:] - 1] = 1
    own = np.zeros(len(data) + 1, bool)
    starts = np.repeat(begins, numbers) + np.arange(numbers.sum()) - np.repeat(np.cumsum(numbers) - numbers, numbers)
    own[starts] = True
    order = suffix_array(np.append(text, 0).astype(np.uint16), length)
    order = order[own[order]]
    if how.across:
        first = np.flatnonzero(np.append(True, neighbour_prefixes(data, order, length) < length))  # of equal strings
        texts = np.zeros((2, len(data)), np.int64)
        texts[:, starts] = np.repeat(found[["lowest", "highest"]].to_numpy().T, numbers, axis=1)
        several = np.minimum.reduceat(texts[0, order], first) < np.maximum.reduceat(texts[1, order], first)
        own[order] = np.repeat(several, np.diff(np.append(first, len(order))))
        twice = own[starts]
    else:
        twice = (common_prefixes(data, order, length)[starts] >= length) | np.repeat(found["uses"].to_numpy() > 1, numbers)
    out, at = [], 0
    for n in numbers:
        edge = np.flatnonzero(np.diff(twice[at : at + n].astype(np.int8), prepend=0, append=0))
        out.append([(int(a), int(b) + length - 1) for a, b in edge.reshape(-1, 2)])
        at += n
    return out


def _decide(batches: Iterator[pd.DataFrame], how: RepeatedPassages) -> Iterator[pd.DataFrame]:
    """Ranges of repeated bytes for each distinct segment; rows come sorted
    by key and content, and a shard ends where a key does."""

    def shard(found: pd.DataFrame) -> pd.DataFrame:
        found = found.reset_index(drop=True)
        kinds = found.groupby("key")["content"].transform("size").to_numpy()
        whole = found["lowest"] < found["highest"] if how.across else found["uses"] > 1
        found["ranges"] = [[(0, int(n) + how.length - 1)] if again else [] for n, again in zip(found["number"], whole, strict=True)]
        varied = np.flatnonzero(kinds > 1)
        if len(varied):
            ranges = repeated_ranges(found.iloc[varied], how)
            found["ranges"] = found["ranges"].where(kinds == 1, pd.Series(dict(zip(varied, ranges, strict=True)), dtype=object))
        rows = [(k, c, a, b) for k, c, r in zip(found["key"], found["content"], found["ranges"], strict=True) for a, b in r]
        return pd.DataFrame(rows, columns=["key", "content", "first", "last"])

    waiting: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        waiting.append(batch)
        size += int(batch["bytes"].str.len().sum()) + 50 * len(batch)
        if size >= how.shard_bytes:
            rows = pd.concat(waiting, ignore_index=True)
            done = rows["key"] != rows["key"].iloc[-1]
            if done.any():
                yield shard(rows[done])
                rows = rows[~done]
            waiting, size = [rows], int(rows["bytes"].str.len().sum())
    if waiting:
        yield shard(pd.concat(waiting, ignore_index=True))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, ranges in batch.itertuples(index=False):
            data, kept, at, removed, spans = (text or "").encode(), [], 0, 0, 0
            for begin, end in sorted((r["begin"], r["end"]) for r in (ranges if ranges is not None else ())):
                if begin > at or not spans:
                    kept.append(data[at:begin])
                    spans += 1
                    removed += end - begin
                else:
                    removed += max(0, end - at)
                at = max(at, end)
            left = b"".join(kept) + data[at:]
            rows.append((doc, len(data), removed, spans, hashlib.sha256(left).hexdigest(), left.decode(errors="ignore")))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])


def repeats(texts: DataFrame, how: RepeatedPassages) -> DataFrame:
    """Where ``texts`` (``doc_id``, ``text``, ``scope``) repeat: ``doc_id``
    and ``ranges``, an array of ``(begin, end)`` in bytes.  Only texts of the
    same ``scope``, a hash, are compared."""
    spark = texts.sparkSession
    keys = stored(
        texts.mapInPandas(lambda rows: _hashes(rows, how), "key long, content long, uses long")
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"), (F.min("content") != F.max("content")).alias("varied"))
        .filter("uses > 1"),
        "repeated-keys",
    )
    repeated, varied = (spark.sparkContext.broadcast(marks(k, F.col("key"))) for k in (keys, keys.filter("varied")))
    suspects = stored(
        texts.mapInPandas(
            lambda rows: _suspects(rows, how, repeated.value, varied.value), "doc_id long, begin int, number int, key long, content long, bytes binary"
        ),
        "suspect-segments",
    )
    brought = suspects.groupBy("key", "content").agg(F.first("number").alias("number"), F.count("*").alias("uses"), F.max("bytes").alias("bytes"), F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"))
    tasks = int((suspects.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) // (4 * how.shard_bytes)) + 1
    decided = stored(
        brought.repartition(max(tasks, spark.sparkContext.defaultParallelism), "key").sortWithinPartitions("key", "content").mapInPandas(
            lambda rows: _decide(rows, how), "key long, content long, first int, last int"
        ),
        "repeated-ranges",
    )
    return (
        suspects.select("doc_id", "begin", "key", "content")
        .join(decided, ["key", "content"])
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct((F.col("begin") + F.col("first")).alias("begin"), (F.col("begin") + F.col("last")).alias("end"))).alias("ranges"))
    )


def remove_repeats(docs: DataFrame, how: RepeatedPassages = RepeatedPassages()) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without passages that occur twice.

    Every byte goes that lies in a string of ``how.length`` UTF-8 bytes which
    also starts somewhere else, in another document or the same one; strings
    are judged on the texts as given, so all copies go.  Returns one row per
    document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs), ``kept_sha256`` (of the remaining bytes) and ``text`` (what is
    left, without characters that were cut apart).  A NULL text counts as
    empty; shorter texts stay as they are.  ``doc_id`` must be unique.  An
    empty table returns no rows.
    """
    texts = docs.select("doc_id", "text")
    ranges = repeats(texts.withColumn("scope", F.lit(0).cast("long")), how)
    return texts.join(ranges, "doc_id", "left").mapInPandas(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
