"""Repair of damaged conversations: the cheapest edits that make the speakers take turns.

A conversation is whole when it is empty, or has an opening system turn or none and then user and
assistant in turn.  Turns may be kept, given to the other speaker or deleted, and empty ones inserted.
The cheapest row of edits is found by a depth-first search that leaves a branch when even the least cost
of the turns that follow, or a cheaper way to the same point, shows that it cannot win.

Conversations of any length are searched in parallel: all turns are sorted over the cluster and cut into
short segments, each segment is solved for every way to enter and leave it, and only these costs are put
together in order.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import written

TURNS_AT_ONCE = 32  # turns in a segment
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5  # costs; CUT_OFF for an incomplete turn that stays
SPACE = r"\x20\x09-\x0D"
ROLES = {"u": "user", "a": "assistant"}

# Who spoke last: nobody, the system, the user or the assistant; and who may speak then.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
WHOLE = (START, ASSISTANT)


@functools.lru_cache(maxsize=1 << 16)
def cheapest(turns: str, start: int, end: int) -> tuple[int, str] | None:
    """The least cost of leading ``turns`` from state ``start`` to ``end``, and its edits (K, R, D, I; the
    first in ASCII order of equally cheap ones).  None if there is no way.

    ``turns`` has a letter for each turn: s, u or a for its speaker and x for any other, in upper case where
    the text is cut off.
    """
    bound = [0] * (len(turns) + 1)  # the least that the turns from here on cost
    for at in range(len(turns) - 1, -1, -1):
        bound[at] = bound[at + 1] + (DELETE if turns[at].isupper() else REROLE if turns[at] == "x" else 0)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        at, state, cost, edits = stack.pop()
        if best and (cost + bound[at], edits) > (best[0], best[1][:len(edits)]):
            continue
        if reached.get((at, state), (cost + 1, "")) <= (cost, edits):
            continue
        reached[at, state] = cost, edits
        if at == len(turns) and state == end:
            best = min(best or (cost, edits), (cost, edits))
            continue
        after = AFTER[NEXT[state]]
        ways = [(at, after, cost + INSERT, edits + "I")] if end >= USER else []
        if at < len(turns):
            who, stays = turns[at].lower(), CUT_OFF * turns[at].isupper()
            ways.append((at + 1, state, cost + DELETE, edits + "D"))
            if who == NEXT[state] or (who == "s" and state == START):
                ways.append((at + 1, AFTER[who], cost + KEEP + stays, edits + "K"))
            if who != NEXT[state]:
                ways.append((at + 1, after, cost + REROLE + stays, edits + "R"))
        # the most promising way is followed first; system and start cannot be reached from later states
        stack += sorted((w for w in ways if w[1] <= end or end >= USER), key=lambda w: (w[2] + bound[w[0]], w[3]), reverse=True)
    return best


def _with_deletions(edits: str, letters: str) -> str:
    """``edits`` with a D for each turn that must go (``-`` in ``letters``), before any insertion there."""
    if "-" not in letters:
        return edits
    out, rest = [], iter(letters)
    turn = next(rest, "")
    for edit in edits:
        while turn == "-":
            out.append("D")
            turn = next(rest, "")
        out.append(edit)
        if edit != "I":
            turn = next(rest, "")
    return "".join(out) + "D" * ((turn == "-") + sum(1 for _ in rest))


def _faulty(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Each different row once: conv, turn, role, text, n (copies), blank, again (said before), cut."""
    spoken = df.select(df[conversation].alias("conv"), df[turn].alias("turn"),
                       *[F.coalesce(df[c], F.lit(" ")).alias(name) for c, name in ((role, "role"), (text, "text"))])
    once = spoken.groupBy("conv", "turn", "role", "text").agg(F.count("*").alias("n")).withColumns(
        {"one": F.xxhash64("text"), "two": F.xxhash64(F.lit(1), "text"), "when": F.coalesce(F.col("turn").cast("long"), F.lit(-1 << 63))})
    first = (once.groupBy("conv", "role", "one", "two").agg(F.min("when").alias("first"), F.count("*").alias("times")).where("times > 1")
             .select(*[F.col(c).alias(f"_{c}") for c in ("conv", "role", "one", "two")], "first"))
    same = functools.reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("conv", "role", "one", "two")])
    return once.join(first, same, "left").select(
        "conv", "turn", "role", "text", "n", (~F.col("text").rlike(f"[^{SPACE}]")).alias("blank"),
        F.coalesce(F.col("when") > F.col("first"), F.lit(False)).alias("again"), (~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")).alias("cut"))


SEGMENT = ("conv {conv}, segment long, turns array<struct<role:string,text:string,n:long>>, letters string, first long, last long, distinct long, "
           "opens string, closes string, blank long, duplicate long, truncated long, illegal long, ways array<struct<start:int,end:int,cost:long,edits:string>>")


def _segment(number: int, rows: list, starts: bool, ends: bool) -> tuple:
    """One row of SEGMENT for neighbouring turns of one conversation, solved for every start and end that
    it can have (``starts`` and ``ends``: whether the conversation does so here)."""
    letters, initials, blank, duplicate, truncated, illegal = [], [], 0, 0, 0, 0
    for r in rows:
        initials.append(r.role[:1])
        gone = r.blank or r.again
        blank, duplicate = blank + r.n * r.blank, duplicate + (0 if r.blank else r.n - 1 + r.again)
        truncated += r.cut and not gone
        letter = r.role[:1] if r.role[:1] in AFTER else "x"
        letters.append(("-" if gone else letter.upper() if r.cut else letter) + "-" * (r.n - 1))
        illegal += r.n - 1  # nobody follows themselves
    illegal += sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    letters = "".join(letters)
    asked = letters.replace("-", "")
    ways = [{"start": a, "end": b, "cost": found[0] + DELETE * letters.count("-"), "edits": _with_deletions(found[1], letters)}
            for a in ((START,) if starts else range(4)) for b in (WHOLE if ends else range(4)) if (found := cheapest(asked, a, b))]
    turns = [None if pd.isna(r.turn) else int(r.turn) for r in rows]
    there = [t for t in turns if t is not None]
    return (rows[0].conv, number, [{"role": r.role, "text": r.text, "n": r.n} for r in rows], letters, there[0] if there else None, there[-1] if there else None,
            len(set(there)), initials[0], initials[-1], blank, duplicate, truncated, illegal, ways)


def _segments(faulty: DataFrame) -> DataFrame:
    """All turns in order, in segments numbered in order."""
    names = [c.split()[0] for c in SEGMENT.split(", ")]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, starts = [], False  # the first conversation here may have started in an earlier partition
        for batch in batches:
            made = []
            for row in batch.itertuples(index=False):
                other = waiting and row.conv != waiting[0].conv and not (pd.isna(row.conv) and pd.isna(waiting[0].conv))
                if other or len(waiting) == TURNS_AT_ONCE:
                    made.append(_segment(int(waiting[0].place), waiting, starts, bool(other)))
                    waiting, starts = [], bool(other)
                waiting.append(row)
            yield pd.DataFrame(made, columns=names)
        if waiting:
            yield pd.DataFrame([_segment(int(waiting[0].place), waiting, starts, False)], columns=names)

    # rows that agree so far share a task; what follows in their texts orders them there
    placed = (faulty.withColumn("head", F.substring("text", 1, 32)).repartitionByRange("conv", "turn", "role", "head")
              .sortWithinPartitions("conv", "turn", "role", "head", "text").drop("head").withColumn("place", F.monotonically_increasing_id()))
    return placed.mapInPandas(cut, SEGMENT.format(conv=faulty.schema["conv"].dataType.simpleString()))


REPORT = ("conv {conv}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "parts array<struct<segment:long,start:int,edits:string>>")


def _put_together(segments: list) -> tuple:
    """One row of REPORT from a conversation's segments, in order."""
    live: dict[int, tuple[int, str]] = {START: (0, "")}
    back, distinct, illegal, before = [], 0, 0, None
    for s in segments:
        reached: dict[int, tuple[int, str]] = {}
        came = {}
        for way in s.ways:
            if way["start"] in live:
                cost, edits = live[way["start"]]
                found = cost + way["cost"], edits + way["edits"]
                if way["end"] not in reached or found < reached[way["end"]]:
                    reached[way["end"]], came[way["end"]] = found, (way["start"], way["edits"])
        live = reached
        back.append(came)
        distinct += s.distinct - bool(before and s.distinct and s.first == before.last)
        illegal += s.illegal + bool(before and before.closes + s.opens not in ("su", "ua", "au"))
        before = s
    cost, audit, state = min((*live[end], end) for end in WHOLE if end in live)
    parts = []
    for s, came in zip(reversed(segments), reversed(back)):
        state, edits = came[state]
        parts.append({"segment": s.segment, "start": state, "edits": edits})
    turns = [int(t) for s in segments for t in (s.first, s.last) if not pd.isna(t)]
    gaps = max(turns) - min(turns) + 1 - distinct if turns else 0
    return (segments[0].conv, gaps, sum(s.blank for s in segments), sum(s.duplicate for s in segments),
            sum(s.truncated for s in segments), illegal, cost, audit, parts)


def _by_conversation(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[object, Iterator]]:
    """Neighbouring rows of each conversation of a sorted partition."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    return groupby(rows, key=lambda r: None if pd.isna(r.conv) else r.conv)


def _reports(segments: DataFrame) -> DataFrame:
    names = [c.split()[0] for c in REPORT.split(", ")]

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = []
        for _, rows in _by_conversation(batches):
            made.append(_put_together(list(rows)))
            if len(made) == 1024:
                yield pd.DataFrame(made, columns=names)
                made = []
        yield pd.DataFrame(made, columns=names)

    costs = segments.drop("turns", "letters").repartition("conv").sortWithinPartitions("conv", "segment")
    return costs.mapInPandas(solved, REPORT.format(conv=segments.schema["conv"].dataType.simpleString()))


def _edited(segments: DataFrame, reports: DataFrame) -> DataFrame:
    """Per segment: conv, segment, and its repaired turns."""
    chosen = reports.select(F.col("conv").alias("_conv"), F.explode("parts").alias("part")).select("_conv", "part.*")
    joined = segments.select("conv", F.col("segment").alias("_segment"), "turns", "letters").join(
        chosen, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("_segment") == F.col("segment")))

    def applied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            repaired = []
            for row in batch.itertuples(index=False):
                state, out = row.start, []
                turns = ((t["role"], t["text"]) for t in row.turns for _ in range(t["n"]))
                for edit in row.edits:
                    role, text = ("", "") if edit == "I" else next(turns)
                    if edit != "D":
                        role = role if edit == "K" else ROLES[NEXT[state]]
                        state = AFTER[role[0]]
                        out.append({"role": role, "text": text})
                repaired.append(out)
            yield batch[["conv", "segment"]].assign(turns=repaired)

    kind = segments.schema["conv"].dataType.simpleString()
    return joined.select("conv", "segment", "turns", "letters", "start", "edits").mapInPandas(
        applied, f"conv {kind}, segment long, turns array<struct<role:string,text:string>>")


def repaired(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Two tables: a report on each conversation, and its repaired turns.

    The report has ``conversation``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated`` (turns whose first fault that is), ``illegal`` (neighbours that may not follow each
    other), ``cost`` and ``audit``, the edits in order.  The turns have ``conversation``, ``segment``
    (ascending in order) and ``turns``, an array of role and text.

    Turns are taken by number, NULL first, then by role and text.  A NULL role or text counts as one space,
    and NULL is a conversation like any other.  Blank turns and repeats of an earlier turn (its role and
    text) are always deleted.  An empty table gives two empty ones.
    """
    segments = written(_segments(_faulty(df, conversation, turn, role, text)), "conversation-segments")
    reports = written(_reports(segments), "conversation-reports")
    named = {"conv": conversation}
    return reports.drop("parts").withColumnsRenamed(named), _edited(segments, reports).withColumnsRenamed(named)


def digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 (hex) of each conversation as lines of ``role:text``, in ``repaired_sha256``; ``turns`` as
    :func:`repaired` gives them.  Each conversation is read as a stream, so none is held whole."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = []
        for conv, rows in _by_conversation(batches):
            found, between = hashlib.sha256(), b""
            for row in rows:
                if row.lines is not None:
                    found.update(between + row.lines.encode())
                    between = b"\n"
            made.append((conv, found.hexdigest()))
            if len(made) == 4096:
                yield pd.DataFrame(made, columns=["conv", "repaired_sha256"])
                made = []
        yield pd.DataFrame(made, columns=["conv", "repaired_sha256"])

    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    said = turns.select(F.col(conversation).alias("conv"), "segment", F.when(F.size("turns") > 0, lines).alias("lines"))
    kind = said.schema["conv"].dataType.simpleString()
    return said.repartition("conv").sortWithinPartitions("conv", "segment").mapInPandas(
        hashed, f"conv {kind}, repaired_sha256 string").withColumnRenamed("conv", conversation)
