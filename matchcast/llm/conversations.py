"""Conversation repair: the cheapest edits that make a conversation fit for training.

A usable conversation has an optional system turn, then user and assistant in turn, ending with the
assistant. Turns can be kept, given the other speaker's role, deleted or inserted. A dynamic programme
finds the cheapest edits, and of equally cheap ones those whose initials come first in ASCII order.

A conversation is cut into blocks of neighbouring turns, so that a very long one spreads over tasks.
Each block tells what its end costs for every state at its start; those costs, combined from the last
block backwards, are the checkpoints. The walk forward then takes place within the blocks. There,
too, costs are only kept at every so manyth turn, and recomputed for the stretch that is being walked.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate
from math import inf, isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.session import cut_lineage

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
TRUNCATED = 3                       # for an unfinished turn that stays
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)             # state after the next user or assistant turn
ROLES = {USER: "user", ASSISTANT: "assistant"}
DONE = (0, inf, inf, 0)             # a conversation may end before it starts or after the assistant
FAULTS = ("blank", "duplicate", "truncated")
PROPER_PAIRS = ("su", "ua", "au")
WALKS = "array<struct<edits:array<array<struct<edit:string,role:string>>>,state:int>>"


def with_inserts(costs) -> list:
    """The costs to the end from each state, where turns may be inserted first."""
    costs = list(costs)
    for _ in STATES:
        costs = [min(c, INSERT + costs[FOLLOWS[s]]) for s, c in enumerate(costs)]
    return costs


def choices(turn: str, state: int, after) -> list[tuple[float, str, int]]:
    """Cost to the end, initial and next state for each edit of a turn.

    A turn is written as the initial of its role and of its fault, or ``-`` for none.
    """
    role, fault = turn
    out = [(DELETE + after[state], "D", state)]
    if fault not in "bd":
        extra, follows = TRUNCATED * (fault == "t"), FOLLOWS[state]
        if role == {USER: "u", ASSISTANT: "a"}[follows]:
            out.append((KEEP + extra + after[follows], "K", follows))
        if role == "s" and state == START:
            out.append((KEEP + extra + after[SYSTEM], "K", SYSTEM))
        out.append((REROLE + extra + after[follows], "R", follows))
    return out


def before_turn(turn: str, after) -> list:
    """Costs to the end before a turn, from those after it."""
    return with_inserts(min(choices(turn, s, after))[0] for s in STATES)


def turns_of(block: str) -> list[str]:
    return [block[i:i + 2] for i in range(0, len(block), 2)]


@lru_cache(1 << 14)
def block_costs(block: str) -> list[list]:
    """For each state at the end of a block, the cost of reaching it from each state at the start."""
    out = []
    for end in STATES:
        costs = [0 if s == end else inf for s in STATES]
        for turn in reversed(turns_of(block)):
            costs = before_turn(turn, costs)
        out.append(costs)
    return out


def checkpoints(blocks: list) -> list[list]:
    """Costs to the end of the conversation after each of its blocks, given their ``block_costs``."""
    costs, out = with_inserts(DONE), []
    for by_end in reversed(blocks):
        out.append(costs)
        costs = [min(costs[end] + by_end[end][s] for end in STATES) for s in STATES]
    return [*reversed(out), costs]


def inserts(state: int, costs, wanted=lambda state: False) -> tuple[list, int]:
    """Inserted turns as long as they are the tight choice, and the state after them."""
    out = []
    while not wanted(state) and costs[state] == INSERT + costs[FOLLOWS[state]]:
        state = FOLLOWS[state]
        out.append({"edit": "I", "role": ROLES[state]})
    return out, state


@lru_cache(1 << 14)
def walk(block: str, state: int, end: tuple, last: bool) -> tuple[list[list[dict]], int]:
    """The edits at each turn of a block from a state at its start, and the state at its end.

    ``end`` holds the costs after the block. The turns to insert at the end follow the last turn.
    """
    turns = turns_of(block)
    stride = isqrt(len(turns)) + 1
    kept, costs = {}, end
    for i in reversed(range(len(turns))):
        if (i + 1) % stride == 0 or i + 1 == len(turns):
            kept[i // stride] = costs
        costs = before_turn(turns[i], costs)
    out = []
    for first in range(0, len(turns), stride):
        stretch = turns[first:first + stride]
        after = [kept[first // stride]]
        for turn in reversed(stretch):
            after.append(before_turn(turn, after[-1]))
        after.reverse()
        for i, turn in enumerate(stretch):
            deletes = lambda s: DELETE + after[i + 1][s] == after[i][s] and after[i][s] < inf
            edits, state = inserts(state, after[i], deletes)
            cost, edit, follows = min(c for c in choices(turn, state, after[i + 1]) if c[0] == after[i][state])
            role = ROLES[follows] if edit == "R" else None
            out.append([*edits, {"edit": edit, "role": role}])
            state = follows
    if last:
        edits, state = inserts(state, end)
        out[-1] += edits
    return out, state


def fault() -> Column:
    """Initial of the first fault of a turn: blank, duplicate or truncated; ``-`` for none."""
    shown = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     "))
    return (F.when(shown == "", "b").when(~F.col("_first"), "d")
            .when(~F.substring(shown, -1, 1).isin(".", "!", "?"), "t").otherwise("-"))


def in_order(turns: DataFrame) -> DataFrame:
    """Stored turns with their fault and place; the upper part of the place is the block.

    Turns are sorted over all tasks, ties by role and text. Null roles and texts count as one space.
    """
    turns = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed = cut_lineage(turns.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                         .withColumn("_place", F.monotonically_increasing_id()))
    # Least places are found before the shuffle, so a text that comes often does not fill a task.
    first = (placed.groupBy("conv_id", "role", F.sha2(F.col("text").cast("binary"), 256).alias("_hash"))
             .agg(F.min("_place").alias("_place")).select("_place", F.lit(True).alias("_is_first")))
    return (placed.join(first, "_place", "left").withColumn("_first", F.col("_is_first").isNotNull())
            .withColumn("fault", fault()).drop("_first", "_is_first"))


def improper_pairs(roles: str) -> int:
    """Neighbouring turns whose roles do not follow each other."""
    return sum(roles[i:i + 2] not in PROPER_PAIRS for i in range(len(roles) - 1))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every edit, and a summary of each conversation.

    ``turns`` has conv_id, turn, role and text; other columns are dropped. The first result has a row
    for each edit: conv_id, place and step (their order), edit (K, R, D or I), role and text. Deleted
    turns are in it too. The second has conv_id, gaps (missing turn numbers), the number of blank,
    duplicate and truncated turns, illegal (neighbours whose roles do not follow each other), cost, and
    audit (the initials of all edits). A null conv_id is a conversation of its own; turns without a
    number come first; repeated turns are duplicates. An empty table gives no rows.
    """
    rows = cut_lineage(in_order(turns).withColumn("_block", F.shiftright("_place", 33)))
    role = F.substring("role", 1, 1)
    turn = F.concat(F.when(role.isin("s", "u", "a"), role).otherwise("-"), "fault").alias("turn")
    blocks = rows.groupBy("conv_id", "_block").agg(
        F.array_sort(F.collect_list(F.struct("_place", turn))).alias("_turns"),
        *[F.count(F.when(F.col("fault") == name[0], 1)).alias(name) for name in FAULTS])
    text = F.array_join("_turns.turn", "")

    @F.pandas_udf("struct<costs:array<array<double>>,illegal:bigint>")
    def through(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"costs": texts.map(block_costs), "illegal": texts.map(lambda t: improper_pairs(t[::2]))})

    @F.pandas_udf("array<array<double>>")
    def ends(costs: pd.Series) -> pd.Series:
        return costs.map(checkpoints)

    @F.pandas_udf(WALKS)
    def walks(texts: pd.Series, end: pd.Series, last: pd.Series) -> pd.Series:
        found = [[walk(t, s, tuple(e), bool(z)) for s in STATES] for t, e, z in zip(texts, end, last)]
        return pd.Series([[{"edits": edits, "state": state} for edits, state in row] for row in found])

    @F.pandas_udf("array<int>")
    def entries(exits: pd.Series) -> pd.Series:
        return exits.map(lambda blocks: list(accumulate(blocks[:-1], lambda state, out: int(out[state]), initial=START)))

    blocks = cut_lineage(blocks.withColumns({"_key": F.get("_turns", F.lit(0))["_place"], "_text": text, "_costs": through(text)}))
    # From here on a conversation has a row for each task of the sort that holds some of it, at most.
    joined = cut_lineage(blocks.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("_key", F.col("_costs.costs").alias("costs"), F.substring("_text", 1, 1).alias("first"),
                                             F.substring(F.reverse("_text"), 2, 1).alias("last")))).alias("_blocks"),
        *[F.sum(name).alias(name) for name in FAULTS], F.sum("_costs.illegal").alias("_illegal"))
        .withColumn("_ends", ends("_blocks.costs")))
    after = joined.select(F.size("_blocks").alias("_n"), "_ends", F.posexplode("_blocks._key").alias("_i", "_key")).select(
        "_key", F.get("_ends", F.col("_i")).alias("_end"), (F.col("_i") == F.col("_n") - 1).alias("_last"))
    walked = cut_lineage(blocks.join(after, "_key").select("conv_id", "_key", "_turns", walks("_text", "_end", "_last").alias("_walks")))
    entered = (walked.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("_key", F.col("_walks.state").alias("state")))).alias("_exits"))
               .withColumn("_entries", entries("_exits.state"))
               .select("_entries", F.posexplode("_exits._key").alias("_i", "_key"))
               .select("_key", F.get("_entries", F.col("_i")).alias("_entry")))
    chosen = cut_lineage(walked.join(entered, "_key").select("conv_id", "_key", "_turns", F.get("_walks", F.col("_entry"))["edits"].alias("_edits")))

    edits = chosen.select("_turns", F.posexplode("_edits").alias("_i", "_edit")).select(
        F.get("_turns", F.col("_i"))["_place"].alias("_place"), F.posexplode("_edit").alias("step", "_one"))
    kept = lambda name, inserted: F.when(F.col("_one.edit") == "I", inserted).otherwise(F.col(name))
    edited = edits.join(rows, "_place").select(
        "conv_id", F.col("_place").alias("place"), "step", "_one.edit",
        F.coalesce("_one.role", "role").alias("role"), kept("text", F.lit("")).alias("text"))

    seam = lambda i: F.concat(F.get("_blocks", i - 1)["last"], F.get("_blocks", i)["first"])
    seams = F.when(F.size("_blocks") > 1, F.size(F.filter(F.sequence(F.lit(1), F.size("_blocks") - 1),
                                                          lambda i: ~seam(i).isin(*PROPER_PAIRS)))).otherwise(0)
    initials = F.array_join(F.flatten(F.transform("_edits", lambda e: e["edit"])), "")
    audits = chosen.groupBy(F.col("conv_id").alias("_id")).agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("_key", initials.alias("audit"))))["audit"], "").alias("audit"))
    gaps = rows.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    summary = (joined.join(audits, F.col("conv_id").eqNullSafe(F.col("_id"))).join(gaps, F.col("conv_id").eqNullSafe(F.col("_conv")))
               .select("conv_id", "gaps", *FAULTS, (F.col("_illegal") + seams).alias("illegal"),
                       F.get(F.element_at("_ends", -1), F.lit(START)).cast("long").alias("cost"), "audit"))
    return edited, summary
