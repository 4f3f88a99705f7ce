"""Repairing the turn structure of chat transcripts with as few edits as possible.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn, or nothing at all. Four edits lead there: keep a turn (K), give it
the role user or assistant (R), delete it (D), insert an empty turn (I). Blank and
repeated turns must go; a turn that breaks off costs extra if it stays.

The edits are found by iterative-deepening A*: a depth-first search tries edits in
the order D, I, K, R under a cost bound that grows until an end is reached. A table
remembers what is out of reach with how much cost left. The first way found is thus
the cheapest, and the first in alphabetical order among equals.

Transcripts are searched in pieces of a few turns, so that a transcript of any
length is spread over many tasks. Whatever the roles before and after a piece may
be, its best edits are found once; the pieces of a transcript are then joined from
the last to the first. No piece but the end of a transcript ends with an insertion,
so that the joined edits are the ones that a search of the whole would find.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bytemeter.llm.common import WORD
from bytemeter.operators.ordering import with_group_positions
from bytemeter.session import checkpointed

PIECE = 32         # turns searched at a time
TURNS_A_TASK = 100_000
REROLE, DELETE, INSERT, BROKEN = 1, 2, 5, 5

# What came last: nothing, the system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (("u", USER), ("u", USER), ("a", ASSISTANT), ("u", USER))
CLOSING = ("", "ua", "a", "")    # insertions that end a sound conversation
# A turn's code is the first letter of its role (x: none of s, u, a), in upper case if
# the turn breaks off, or the letter's place in SUAX if the turn must go.
INITIALS, MUST_GO = "suax", "0123"
# In a script, K and D keep and delete a turn, U and A change its role, u and a insert one.
EDITS = ("uaUA", "IIRR")


def search(codes: str, first: int, last: int) -> str | None:
    """The cheapest script from one state to another over some turns; None if there is none."""
    if last == NOTHING and first != NOTHING or last == SYSTEM and first not in (NOTHING, SYSTEM):
        return None
    if last == SYSTEM and first == NOTHING and not set(codes) & {"s", "S"}:
        return None
    least = [0] * (len(codes) + 1)    # what the turns from here on cost at least
    for i, code in reversed(list(enumerate(codes))):
        least[i] = least[i + 1] + (0 if code in INITIALS else DELETE)
    out_of_reach: dict[tuple[int, int], int] = {}

    def steps(i: int, state: int, left: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits in alphabetical order, with the place, state and cost left after each."""
        if i == len(codes):    # an insertion here belongs to the next piece
            return
        code, (role, after) = codes[i], NEXT[state]
        broken = BROKEN if code.isupper() else 0
        yield "D", i + 1, state, left - DELETE
        yield role, i, after, left - INSERT
        if code not in MUST_GO:
            if code.lower() == role:
                yield "K", i + 1, after, left - broken
            elif state == NOTHING and code in "sS":
                yield "K", i + 1, SYSTEM, left - broken
            yield role.upper(), i + 1, after, left - broken - REROLE

    bound = least[0]
    while True:
        script: list[str] = []
        path = [(0, first, bound, steps(0, first, bound))]
        while path:
            i, state, left, options = path[-1]
            if i == len(codes) and state == last:
                return "".join(script)
            for edit, *place, rest in options:
                if rest >= least[place[0]] and rest > out_of_reach.get(tuple(place), -1):
                    script.append(edit)
                    path.append((*place, rest, steps(*place, rest)))
                    break
            else:
                out_of_reach[i, state] = max(left, out_of_reach.get((i, state), -1))
                path.pop()
                if script:
                    script.pop()
        bound += 1


def cost(codes: str, script: str) -> int:
    """What a script costs, without closing insertions."""
    total, turns = 0, iter(codes)
    for edit in script:
        if edit in "ua":
            total += INSERT
        else:
            broken = next(turns).isupper()
            total += DELETE if edit == "D" else BROKEN * broken + REROLE * (edit != "K")
    return total


@lru_cache(maxsize=50_000)
def scripts(codes: str, opening: bool) -> tuple[str | None, ...]:
    """The best script for each state before and after a piece, four by four; the first piece follows nothing."""
    return tuple(search(codes, first, last) if first == NOTHING or not opening else None for first in range(4) for last in range(4))


def alphabetical(script: str) -> str:
    return script.translate(str.maketrans(*EDITS))


def joined(pieces: list[tuple[str, list[str | None]]]) -> tuple[int, list[tuple[int, str]], str]:
    """The cost, the state before and script of each piece, and the closing insertions."""
    costs = [INSERT * len(closing) for closing in CLOSING]
    chosen = []
    for codes, found in reversed(pieces):
        ways = []
        for first in range(4):
            options = [(cost(codes, found[4 * first + last]) + costs[last], alphabetical(found[4 * first + last]), last)
                       for last in range(4) if found[4 * first + last] is not None]
            ways.append(min(options, default=None))
        costs = [way[0] if way else 0 for way in ways]    # states that nothing leads to are never asked for
        chosen.append([way[2] if way else None for way in ways])
    state, out = NOTHING, []
    for (_, found), lasts in zip(pieces, reversed(chosen)):
        last = lasts[state]
        out.append(found[4 * state + last])
        state = last
    return costs[NOTHING], out, CLOSING[state]


def turn_codes(turns: DataFrame) -> DataFrame:
    """Turns in their order within a conversation: ``position`` from 0, the fault and the code of each.

    The first fault of a turn counts: 'blank', 'duplicate' (role and text stand
    earlier in the conversation), 'truncated' (ends without a full stop, question
    or exclamation mark).
    """
    # A null turn comes first. Turns with one number are ordered by role and text.
    chunk = F.coalesce(F.floor(F.col("turn") / TURNS_A_TASK), F.lit(-(1 << 60)))
    placed = with_group_positions(turns, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], chunk)
    placed = placed.withColumn("position", F.col("position") - 1)
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256))
    fault = (F.when(~F.col("text").rlike(WORD), "blank").when(F.col("position") > F.min("position").over(same), "duplicate")
             .when(~F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")).rlike(r"[.!?]\z"), "truncated"))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    code = (F.when(F.col("fault") == "truncated", F.upper(initial)).when(F.col("fault").isNotNull(), F.translate(initial, INITIALS, MUST_GO))
            .otherwise(initial))
    return placed.withColumn("fault", fault).withColumn("code", code)


def in_order(key: str, *values: str) -> Column:
    return F.array_sort(F.collect_list(F.struct(key, *values)))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations with their faults and edits, and the turns of the repaired ones.

    ``turns`` has conv_id, turn, role and text. A null role or text counts as empty;
    turns without a conv_id belong to no conversation and are left out, as are other
    columns. Repeated rows are repeated turns. The first result has one row per conversation: gaps (turn
    numbers that are missing), blank, duplicate, truncated, illegal (neighbours
    whose roles may not follow each other), cost and audit (one letter per edit).
    The second has conv_id, position, place (from 0 at each position), role and text.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    coded = checkpointed(turn_codes(turns))
    piece = F.floor(F.col("position") / PIECE)
    pieces = coded.groupBy("conv_id", piece.alias("piece")).agg(
        F.array_join(F.transform(in_order("position", "code"), lambda x: x["code"]), "").alias("codes"))

    @F.pandas_udf("array<string>")
    def best(codes: pd.Series, opening: pd.Series) -> pd.Series:
        return pd.Series([scripts(*x) for x in zip(codes, opening)], dtype=object)

    @F.pandas_udf("cost bigint, scripts array<string>, closing string")
    def join(codes: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([joined(list(zip(*x))) for x in zip(codes, found)], columns=["cost", "scripts", "closing"])

    searched = pieces.withColumn("found", best("codes", F.col("piece") == 0))
    whole = searched.groupBy("conv_id").agg(in_order("piece", "codes", "found").alias("pieces"))
    edits = checkpointed(whole.select("conv_id", F.array_join("pieces.codes", "").alias("codes"), join("pieces.codes", "pieces.found").alias("way"))
                         .select("conv_id", "codes", "way.*"))

    def count(fault: str) -> Column:
        return F.count_if(F.col("fault") == fault).alias(fault)
    faults = coded.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"))
    script = F.concat(F.array_join("scripts", ""), "closing")
    roles = F.lower(F.translate("codes", MUST_GO, INITIALS))
    report = edits.join(faults, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated",
        (F.length("codes") - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"),
        "cost", F.translate(script, *EDITS).alias("audit"))

    # A turn's own part of the script: insertions before it, then its edit.
    parts = F.split("_script", "(?<=[KDUA])")
    scripted = edits.select("conv_id", F.posexplode("scripts").alias("_piece", "_script"))
    letters = F.regexp_extract_all(F.get(parts, (F.col("position") % PIECE).cast("int")), F.lit("."), F.lit(0))
    full = F.create_map(*map(F.lit, ("u", "user", "a", "assistant", "U", "user", "A", "assistant")))
    edited = (coded.withColumn("_piece", piece).join(scripted, ["conv_id", "_piece"])
              .select("conv_id", "position", "role", "text", F.posexplode(letters).alias("place", "_edit")).where("_edit != 'D'")
              .select("conv_id", "position", "place", F.when(F.col("_edit") == "K", F.col("role")).otherwise(full[F.col("_edit")]).alias("role"),
                      F.when(F.col("_edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text")))
    closing = (edits.select("conv_id", F.length("codes").cast("long").alias("position"),
                            F.posexplode(F.regexp_extract_all("closing", F.lit("."), F.lit(0))).alias("place", "_edit"))
               .select("conv_id", "position", "place", full[F.col("_edit")].alias("role"), F.lit("").alias("text")))
    return report, edited.unionByName(closing)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 per conversation over its ``role:text`` lines, joined by line breaks.

    Each digest is built up while the sorted turns stream by, so that a long
    conversation is never held in memory.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, current = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"], batch["line"]):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    state, current = hashlib.sha256(line.encode()), conv_id
                else:
                    state.update(b"\n" + line.encode())
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if state is not None:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["conv_id", "sha256"])
    id_type = turns.schema["conv_id"].dataType.simpleString()
    lines = turns.select(F.col("conv_id").cast("string").alias("conv_id"), "position", "place", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position", "place").select("conv_id", "line")
    return ordered.mapInPandas(digest, "conv_id string, sha256 string").select(F.col("conv_id").cast(id_type).alias("conv_id"), "sha256")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, edits and the checksum of the repaired text, one row per conversation in ``turns``."""
    report, repaired = repair_conversations(turns)
    return (report.join(conversation_digests(repaired), "conv_id", "left")
            .select(*report.columns, F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256")))
