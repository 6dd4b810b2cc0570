"""Repair of damaged conversations by weighted interval parsing.

A sound conversation is empty or alternates user and assistant turns, ending
with the assistant; a system turn may open it. Every turn is kept, given another
role or deleted, and empty turns can be inserted, each at a cost. A grammar in
Chomsky normal form describes what a stretch of turns can become: its symbols
are the first and last role of the repaired stretch (``ua`` starts with the user
and ends with the assistant), and a rule joins two symbols if their roles may
follow each other.

The table of a stretch holds, for each symbol, the cheapest repair and its audit:
one letter per edit, the smallest in ASCII order of equally cheap ones. Tables of
single turns are closed under insertion, then combined bottom-up into stretches
of two, four, eight turns and so on. Since the symbols cover every repair of a
stretch, one way to split it is as good as any, and long conversations are
parsed in blocks by many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.session import checkpoint_root

FOLLOWS = {"su", "ua", "au"}
SYMBOLS = ["ss", "su", "sa", "uu", "ua", "au", "aa"]
RULES = {(a, b): a[0] + b[1] for a in SYMBOLS for b in SYMBOLS if a[1] + b[0] in FOLLOWS}
# Nothing is left of a stretch that is deleted whole; it joins with any other.
RULES |= {pair: s for s in ["", *SYMBOLS] for pair in ((s, ""), ("", s))}
SOUND = ("", "ua", "sa")

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
SPACE = " \t\n\x0b\f\r"
# Turns of a conversation that one task parses at once, as a power of two.
BLOCK_BITS = 8

Table = dict[str, tuple[int, str]]


def _combine(left: Table, right: Table) -> Table:
    out: Table = {}
    for a, (cost, audit) in left.items():
        for b, (more, further) in right.items():
            symbol = RULES.get((a, b))
            if symbol is not None:
                found = (cost + more, audit + further)
                if symbol not in out or found < out[symbol]:
                    out[symbol] = found
    return out


def _turn(mark: str) -> Table:
    """The table of one turn: ``-`` must go, a capital is truncated, ``x`` has none of the three roles."""
    table: Table = {"": (DELETE, "D")}
    if mark != "-":
        extra, role = TRUNCATED * mark.isupper(), mark.lower()
        table |= {"uu": (REROLE + extra, "R"), "aa": (REROLE + extra, "R")}
        if role != "x":
            table[role * 2] = (extra, "K")
    inserted: Table = {"uu": (INSERT, "I"), "aa": (INSERT, "I")}
    while True:
        closed = dict(table)
        for more in (_combine(inserted, table), _combine(table, inserted)):
            for symbol, found in more.items():
                closed[symbol] = min(found, closed.get(symbol, found))
        if closed == table:
            return table
        table = closed


TURNS = {mark: _turn(mark) for mark in "suaxSUAX-"}


def _bottom_up(tables: list[Table]) -> Table:
    while len(tables) > 1:
        pairs = [tables[i:i + 2] for i in range(0, len(tables), 2)]
        tables = [_combine(*pair) if len(pair) == 2 else pair[0] for pair in pairs]
    return tables[0]


@lru_cache(10_000)
def parse(marks: str) -> Table:
    """The table of a stretch of turns, one mark each."""
    return _bottom_up([TURNS[m] for m in marks])


def _pieces(audit: str, sizes: list[int]) -> Iterator[tuple[str, int]]:
    """Each block's part of an audit, with the number of repaired turns from there to the end."""
    at, left = 0, len(audit) - audit.count("D")
    for i, size in enumerate(sizes):
        part = re.compile(f"{'' if i else 'I*'}(?:[KRD]I*){{{size}}}").match(audit, at)[0]
        yield part, left
        at, left = at + len(part), left - len(part) + part.count("D")


def _tables(marks: str) -> list[tuple[str, int, str]]:
    return [(symbol, *found) for symbol, found in parse(marks).items()]


def _whole(blocks: list) -> tuple[int, str, list[tuple[int, str, int]]]:
    table = _bottom_up([{t.symbol: (t.cost, t.audit) for t in b.tables} for b in blocks])
    cost, audit = min(table[s] for s in SOUND if s in table)
    parts = _pieces(audit, [b.turns for b in blocks])
    return cost, audit, [(b.at, part, left) for b, (part, left) in zip(blocks, parts, strict=True)]


def _edits(at: int, part: str, left: int) -> list[tuple[int, int, str, str | None]]:
    """The repaired turns of a block: place, number within the block, edit and new role if any.

    Roles alternate and the last turn is the assistant's, so the number of turns left gives the role.
    """
    out, place = [], at - 1
    for i, edit in enumerate(part):
        place += edit != "I"
        if edit != "D":
            out.append((max(place, at), i, edit, None if edit == "K" else "assistant" if left % 2 else "user"))
            left -= 1
    return out


def _marked(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Ordered turns with a place each and their first fault. A conversation's places follow each other in a partition."""
    rows = df.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                     F.coalesce(text, F.lit("")).alias("text"))
    ordered = (rows.repartitionByRange("conv", "turn", "role", F.left("text", F.lit(20)))
               .sortWithinPartitions("conv", "turn", "role", "text")
               .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    same = ["conv", "role", "digest"]
    turns = ordered.select("conv", "turn", "place", "role", F.sha2("text", 256).alias("digest"),
                           F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).alias("last"))
    first = turns.groupBy(*same).agg(F.min("place").alias("first")).select(*[F.col(c).alias(f"_{c}") for c in same], "first")
    seen = turns.join(first, [turns[c].eqNullSafe(first[f"_{c}"]) for c in same])
    fault = (F.when(F.col("last") == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.col("last").isin(*".!?"), "truncated"))
    return ordered, seen.select("conv", "turn", "place", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))


def repair(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The verdict on every conversation, and its repaired turns.

    The first table has one row per conversation: ``conv``, ``gaps`` (turn
    numbers missing between the least and the largest), the numbers of ``blank``,
    ``duplicate`` and ``truncated`` turns by first fault, ``illegal`` pairs of
    neighbouring roles, and the ``cost`` and ``audit`` of the cheapest repair:
    K for a turn kept, R for another role, D for a deleted turn, I for an inserted one.
    The second has ``conv, place, nth, edit, role, text``, ordered by place and nth.

    Turns are taken by number, then role and text; NULL numbers come first. NULL
    roles are no known role, and NULL texts are blank. A NULL conversation is one
    of its own. Texts are never gathered; an audit takes a byte per turn.
    """
    checkpoint_root(df.sparkSession)
    arrow = lambda f, kind: F.udf(f, kind, useArrow=True)
    tables_of = arrow(_tables, "array<struct<symbol:string,cost:long,audit:string>>")
    whole_of = arrow(_whole, "struct<cost:long,audit:string,parts:array<struct<at:long,part:string,left:long>>>")
    edits_of = arrow(_edits, "array<struct<place:long,nth:int,edit:string,role:string>>")
    ordered, marked = _marked(df, conversation, turn, role, text)
    known = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("x")
    mark = F.when(F.col("fault") == "truncated", F.upper(known)).when(F.col("fault").isNotNull(), "-").otherwise(known)
    joined = lambda c: F.array_join(F.transform("rows", lambda r: r[c]), "")
    # A block holds turns that stand next to each other in one partition.
    blocks = (marked.groupBy("conv", F.shiftright("place", BLOCK_BITS).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", known.alias("role"), mark.alias("mark")))).alias("rows"))
              .select("conv", F.struct(F.get("rows", F.lit(0))["place"].alias("at"), F.size("rows").alias("turns"),
                                       joined("role").alias("roles"), tables_of(joined("mark")).alias("tables")).alias("b")))
    whole = (blocks.groupBy("conv").agg(F.sort_array(F.collect_list("b")).alias("blocks"))
             .select("conv", F.array_join("blocks.roles", "").alias("roles"), whole_of("blocks").alias("w")).checkpoint())

    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    totals = marked.groupBy(F.col("conv").alias("of")).agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), count("blank"), count("duplicate"), count("truncated"))
    illegal = F.char_length("roles") - 1 - F.regexp_count("roles", F.lit("(?=su|ua|au)"))
    verdicts = whole.join(totals, F.col("conv").eqNullSafe(F.col("of"))).select(
        "conv", "gaps", "blank", "duplicate", "truncated", illegal.cast("long").alias("illegal"), "w.cost", "w.audit")

    edits = (whole.select(F.explode("w.parts").alias("p")).select(F.explode(edits_of("p.at", "p.part", "p.left")).alias("e"))
             .select("e.place", "e.nth", "e.edit", F.col("e.role").alias("other")))
    turns = edits.join(ordered, "place").select(
        "conv", "place", "nth", "edit", F.coalesce("other", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))
    return verdicts, turns


def digests(turns: DataFrame) -> DataFrame:
    """``conv, sha256``: a hash over each repaired conversation's ``role:text`` lines, joined by line breaks.

    A hash runs from first to last, so each conversation streams through one task, which holds a batch of it at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv", "sha256"]
        done, current, hashed = [], None, None
        for batch in batches:
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if hashed is None or conv != current:
                    if hashed is not None:
                        done.append((current, hashed.hexdigest()))
                    current, hashed = conv, hashlib.sha256(line.as_py().encode())
                else:
                    hashed.update(b"\n" + line.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((batch.schema.types[0], pa.string()))], names)
            done = []
        if hashed is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.types[0]), pa.array([hashed.hexdigest()])], names)

    kind = turns.schema["conv"].dataType.simpleString()
    return (turns.select("conv", F.concat_ws(":", "role", "text").alias("line"), "place", "nth")
            .repartition("conv").sortWithinPartitions("conv", "place", "nth").select("conv", "line")
            .mapInArrow(digest, f"conv {kind}, sha256 string"))
