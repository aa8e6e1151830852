"""Repair of the turn structure of conversations.

A conversation should open with an optional system message and go on with
pairs of user and assistant messages.  Messages are kept, given another role
or deleted, and empty ones inserted, at the least total cost.  The choices
form a lattice: how many rows are dealt with, and whose turn came last.  Two
searches cross it from both ends until they meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.numbering import numbered
from storepulse.session import stored

VISIBLE = r"[^\x20\x09-\x0D]"
# Rows of a conversation that one search covers; longer ones take several.
SPAN = 256
# Neighbouring spans that are joined in one step.
JOINED = 16

# Whose turn came last: nobody's, the system's, the user's, the assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
COMPLETE = (START, ASSISTANT)
NEXT = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER,
}
RETITLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1

Found = tuple[int, str]


def _steps(rows: str) -> list[list[tuple[int, int, int, int, str]]]:
    """Edits at each row as ``(state, rows used, next state, cost, edit)``.

    ``rows`` has a letter per message: the initial of its role, upper-case
    if the text breaks off; ``-`` if it has to be deleted."""
    inserts = [(q, 0, r, INSERT, "I") for (q, role), r in NEXT.items() if role != "s"]
    out = []
    for row in rows:
        edits = inserts + [(q, 1, q, DELETE, "D") for q in STATES]
        if row != "-":
            extra = UNFINISHED * row.isupper()
            edits += [(q, 1, r, extra, "K") for (q, role), r in NEXT.items() if role == row.lower()]
            edits += [(q, 1, r, RETITLE + extra, "R") for (q, role), r in NEXT.items() if role != "s"]
        out.append(edits)
    return [*out, inserts]


def cheapest(rows: str, entry: int = START, exits: tuple[int, ...] = COMPLETE) -> Found | None:
    """Cost and edits that lead from ``entry`` to one of ``exits``.

    Of equally cheap ways the one whose edits come first in ASCII order is
    taken.  Each side visits nodes by cost, then by rows used: as only edits
    that use a row can be free, all equally cheap ways to a node are known
    when it is visited.  No way to a node is the beginning of another equally
    cheap one, so the first way to each node is enough."""
    n, steps = len(rows), _steps(rows)
    ways: tuple[dict, dict] = ({(0, entry): (0, "")}, {(n, q): (0, "") for q in exits})
    heaps = ([(0, 0, entry)], [(0, 0, q) for q in exits])
    done: tuple[set, set] = (set(), set())
    best = min((0 for node in ways[0] if node in ways[1]), default=None)
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, used, state = heappop(heaps[side])
        node = (n - used if side else used, state)
        if node in done[side]:
            continue
        done[side].add(node)
        audit = ways[side][node][1]
        at = node[0]
        if side:
            edges = [(at, q, c, e) for q, rows_used, r, c, e in steps[at] if not rows_used and r == state]
            edges += [(at - 1, q, c, e) for q, rows_used, r, c, e in steps[at - 1] if rows_used and r == state] if at else []
        else:
            edges = [(at + rows_used, r, c, e) for q, rows_used, r, c, e in steps[at] if q == state]
        for place, other, extra, edit in edges:
            way = (cost + extra, edit + audit if side else audit + edit)
            old = ways[side].get((place, other))
            if old is None or way < old:
                ways[side][place, other] = way
                heappush(heaps[side], (way[0], n - place if side else place, other))
                across = ways[1 - side].get((place, other))
                if across and (best is None or way[0] + across[0] < best):
                    best = way[0] + across[0]
    met = [(a[0] + b[0], a[1] + b[1]) for node, a in ways[0].items() if (b := ways[1].get(node))]
    return min(met, default=None)


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cheapest ways through every span, from each state to each other where
    the conversation goes on before or after it."""
    for batch in batches:
        out = []
        for conv, span, spans, rows in zip(batch["conv_id"], batch["span"], batch["spans"], batch["rows"]):
            ends = [COMPLETE] if span == spans - 1 else [(q,) for q in STATES]
            for entry in STATES if span else (START,):
                for exits in ends:
                    if found := cheapest(rows, entry, exits):
                        out.append((conv, span, entry, exits[0], *found))
        yield pd.DataFrame(out, columns=["conv_id", "span", "entry", "exit", "cost", "audit"])


def _join_spans(ways: pd.DataFrame, joined: int) -> pd.DataFrame:
    """Cheapest ways through neighbouring spans of one conversation."""
    total: dict[tuple[int, int], Found] | None = None
    for _, part in ways.sort_values("span").groupby("span"):
        own = {(a, b): (c, e) for a, b, c, e in zip(part["entry"], part["exit"], part["cost"], part["audit"])}
        if total is None:
            total = own
            continue
        longer: dict[tuple[int, int], Found] = {}
        for (a, b), (cost, audit) in total.items():
            for (c, d), (more, rest) in own.items():
                if b == c and ((a, d) not in longer or (cost + more, audit + rest) < longer[a, d]):
                    longer[a, d] = (cost + more, audit + rest)
        total = longer
    first = ways.iloc[0]
    return pd.DataFrame(
        [(first["conv_id"], first["span"] // joined, *ends, *found) for ends, found in total.items()],
        columns=["conv_id", "span", "entry", "exit", "cost", "audit"],
    )


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of each repaired conversation, from rows sorted by
    conversation, its edits before its messages.  Texts are hashed as they
    pass, so a conversation of any length takes little memory."""
    conv, written = None, None
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.audit is not None:  # a conversation begins
                if written:
                    out.append((conv, written.finish()))
                conv, written = row.conv_id, _Writer(row.audit)
            else:
                written.add(row.role, row.text)
        yield pd.DataFrame(out, columns=["conv_id", "repaired_sha256"])
    if written:
        yield pd.DataFrame([(conv, written.finish())], columns=["conv_id", "repaired_sha256"])


class _Writer:
    """Applies edits to messages that arrive one by one."""

    def __init__(self, audit: str):
        self.audit, self.at, self.messages, self.hash = audit, 0, 0, hashlib.sha256()
        # A system message makes the number of messages odd.
        self.opening = (len(audit) - audit.count("D")) % 2

    def write(self, role: str | None, text: str) -> None:
        role = role or ("user", "assistant")[(self.messages - self.opening) % 2]
        self.hash.update((("\n" if self.messages else "") + f"{role}:{text}").encode())
        self.messages += 1

    def inserts(self) -> None:
        while self.at < len(self.audit) and self.audit[self.at] == "I":
            self.write(None, "")
            self.at += 1

    def add(self, role: str, text: str) -> None:
        self.inserts()
        edit, self.at = self.audit[self.at], self.at + 1
        if edit != "D":
            self.write(role if edit == "K" else None, text)

    def finish(self) -> str:
        self.inserts()
        return self.hash.hexdigest()


def repair(messages: DataFrame, conversations: DataFrame | None = None, span_rows: int = SPAN, joined: int = JOINED) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``messages``
    (``conv_id``, ``turn``, ``role``, ``text``).

    Messages follow each other by ``turn``, NULL first; equal turns by role,
    then by a digest.  Each message has at most one fault: ``blank`` (no
    visible character), ``duplicate`` (role and text occurred earlier),
    ``truncated`` (doesn't end in ``.``, ``!`` or ``?``).  Blank and duplicate
    messages are deleted.  ``gaps`` counts turn numbers missing between the
    first and the last, ``illegal`` neighbours whose roles may not follow
    each other.  ``cost`` and ``audit`` give the cheapest edits in order
    (``K``\\ eep, ``R``\\ ename the role, ``D``\\ elete, ``I``\\ nsert), and
    ``repaired_sha256`` the digest of the result as lines of ``role:text``.

    A conversation that only ``conversations`` (``conv_id``) lists has no
    messages: zeros and an empty result.  A NULL role is none of the known
    ones, a NULL text is blank, and messages without ``conv_id`` are left out.
    Long conversations are searched in spans of ``span_rows`` on many tasks,
    and the results of ``joined`` spans combined at a time; only the final
    digest reads a conversation in order, without holding it.
    """
    digest = F.sha2(F.concat_ws(":", F.octet_length("role").cast("string"), "role", "text").cast("binary"), 256)
    rows = messages.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("digest", digest)
    last = F.regexp_extract("text", rf"({VISIBLE})[\x20\x09-\x0D]*\z", 1)
    short = rows.select("conv_id", "turn", "role", "digest", last.alias("last")).withColumn("role", F.substring("role", 1, 9))
    placed = stored(numbered(short, "conv_id", ["turn", "role", "digest"]), "message-places")
    first = placed.groupBy(F.col("conv_id").alias("_conv"), F.col("digest").alias("_digest")).agg(F.min("position").alias("first"))
    fault = (
        F.when(F.col("last") == "", "blank").when(F.col("position") > F.col("first"), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    judged = stored(
        placed.join(first, (F.col("conv_id") == F.col("_conv")) & (F.col("digest") == F.col("_digest"))).select(
            "conv_id", "turn", "position", "group_rows", F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"), fault.alias("fault")
        ),
        "message-faults",
    )
    counts = judged.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")],
    )

    # The first row of a span also closes the span before, for its neighbours.
    span = F.floor(F.col("position") / span_rows)
    spans = F.when((F.col("position") % span_rows == 0) & (span > 0), F.array(span, span - 1)).otherwise(F.array(span))
    known = F.col("initial").isin("s", "u", "a")
    letter = (
        F.when(F.col("fault").isin("blank", "duplicate"), "-")
        .when(~known, F.when(F.col("fault").isNull(), "x").otherwise("X"))
        .otherwise(F.when(F.col("fault").isNull(), F.col("initial")).otherwise(F.upper("initial")))
    )
    members = F.sort_array(F.collect_list(F.struct("position", "letter", "initial")))
    grouped = judged.select("conv_id", "position", "group_rows", "initial", letter.alias("letter"), F.explode(spans).alias("span")).groupBy("conv_id", "span").agg(
        members.alias("members"), F.ceil(F.max("group_rows") / span_rows).alias("spans")
    )
    initials = F.array_join("members.initial", "")
    legal = F.array(F.lit("su"), F.lit("ua"), F.lit("au"))
    neighbours = F.transform(F.sequence(F.lit(1), F.greatest(F.size("members") - 1, F.lit(1))), lambda i: F.substr(F.col("initials"), i, F.lit(2)))
    parts = stored(
        grouped.withColumn("initials", initials).select(
            "conv_id", "span", "spans",
            F.array_join(F.slice("members.letter", 1, span_rows), "").alias("rows"),
            F.when(F.size("members") > 1, F.size(F.filter(neighbours, lambda two: ~F.array_contains(legal, two)))).otherwise(0).alias("illegal"),
        ),
        "message-spans",
    )
    ways_schema = "conv_id long, span long, entry int, exit int, cost long, audit string"
    ways = parts.mapInPandas(_search, ways_schema)
    most = parts.agg(F.max("spans")).first()[0] or 1
    while most > 1:
        above = F.floor(F.col("span") / joined)
        ways = stored(ways, "span-ways").groupBy("conv_id", above).applyInPandas(lambda part: _join_spans(part, joined), ways_schema)
        most = -(-most // joined)
    found = stored(ways.select("conv_id", "cost", "audit"), "repairs")

    nothing = F.lit(None).cast("string")
    lines = rows.select("conv_id", "turn", F.substring("role", 1, 9).alias("short"), "digest", "role", "text", nothing.alias("audit"), F.lit(1).alias("line")).unionByName(
        found.select("conv_id", F.lit(None).cast("long").alias("turn"), nothing.alias("short"), nothing.alias("digest"), nothing.alias("role"), nothing.alias("text"), "audit", F.lit(0).alias("line"))
    )
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "line", "turn", "short", "digest").select("conv_id", "role", "text", "audit")
    repaired = ordered.mapInPandas(_repaired, "conv_id long, repaired_sha256 string")
    illegal = parts.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"))
    out = counts.join(illegal, "conv_id").join(found, "conv_id").join(repaired, "conv_id")
    if conversations is not None:
        out = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct().join(out, "conv_id", "left")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return out.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
