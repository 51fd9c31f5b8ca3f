"""Repairing the order of roles in conversations at least cost, and rendering them.

A legal conversation may open with a system turn and then alternates between
user and assistant, the user first.  The repair walks an automaton of the roles
that may follow each other and chooses, by dynamic programming, the cheapest
mix of merging a turn into the one before, giving it another role, and putting
in an empty turn.

The cost of a stretch of turns is a small matrix, from the role before it to
the role after it, and matrices of neighbouring stretches combine.  So a
conversation of any length is repaired in stretches of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.llm.common import stage

ROLES = ("system", "user", "assistant")
#: The state before the first turn.
START = 3
MERGE, RELABEL, INSERT = 1, 3, 2
#: Turns in a stretch.
STRETCH = 1000
#: Turns of long conversations that are put in order together.
ORDERED = 50_000
_FOLLOWS = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
_NEVER = 10**12


def _steps(role: int) -> list[tuple[int, int, int, tuple[int, ...], bool]]:
    """What may become of a turn: state before, state after, cost, empty turns put in, whether it is merged."""
    found = []
    for before, follows in _FOLLOWS.items():
        for after in range(3):
            relabel = RELABEL * (role != after)
            if after == before:
                found.append((before, after, MERGE + relabel, (), True))
            if after in follows:
                found.append((before, after, relabel, (), False))
            for between in follows:
                if after in _FOLLOWS[between]:
                    found.append((before, after, relabel + INSERT, (between,), False))
    return found


_STEPS = {role: _steps(role) for role in (-1, 0, 1, 2)}


def _cheapest(roles: list[int], start: int) -> tuple[list[int], list[list[tuple | None]]]:
    """The least cost of ending in each state, and the step that led there at each turn."""
    costs, steps = [0 if s == start else _NEVER for s in range(4)], []
    for role in roles:
        new, taken = [_NEVER] * 4, [None] * 4
        for step in _STEPS[role]:
            if costs[step[0]] + step[2] < new[step[1]]:
                new[step[1]], taken[step[1]] = costs[step[0]] + step[2], step
        costs = new
        steps.append(taken)
    return costs, steps


def _role_numbers(roles: list[str | None]) -> list[int]:
    names = [(r or "").strip().lower() for r in roles]
    return [ROLES.index(r) if r in ROLES else -1 for r in names]


def _stretch_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles = [_role_numbers(r) for r in batch["roles"].to_pylist()]
        costs = [[c for start in range(4) for c in _cheapest(r, start)[0]] for r in roles]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["stretch"], pa.array(costs, pa.list_(pa.int64()))],
                                         names=["conv_id", "stretch", "costs"])


def _crossings(stretches: list[list[int]]) -> list[dict[str, int]]:
    """The roles at which the cheapest repair of a conversation enters and leaves each of its stretches."""
    total, back = np.array([_NEVER] * 3 + [0]), []
    for costs in stretches:
        ways = total[:, None] + np.array(costs).reshape(4, 4)
        back.append(ways.argmin(axis=0))
        total = ways.min(axis=0)
    state, found = int(total.argmin()), []
    for way in reversed(back):
        found.append({"enter": int(way[state]), "leave": state})
        state = found[-1]["enter"]
    return found[::-1]


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("enter", pa.int32()), ("leave", pa.int32())]))
    for batch in batches:
        found = [_crossings(c) for c in batch["costs"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["stretches"], pa.array(found, kind)],
                                         names=["conv_id", "stretches", "borders"])


def _render(roles: list[str | None], texts: list[str | None], enter: int | None, leave: int | None) -> tuple:
    """A stretch's turns, rendered turns, cost, roles and text.  Without borders it is a whole conversation."""
    costs, steps = _cheapest(_role_numbers(roles), START if enter is None else enter)
    state = costs.index(min(costs)) if leave is None else leave
    total, path = costs[state], []
    for taken in reversed(steps):
        path.append(taken[state])
        state = taken[state][0]
    turns: list[tuple[int, list[str], bool]] = []
    for (_, role, _, inserted, merged), text in zip(reversed(path), texts):
        turns += [(r, [""], False) for r in inserted]
        if merged and turns:
            turns[-1][1].append(text or "")
        else:
            turns.append((role, [text or ""], merged))
    # A stretch that begins by merging goes on with the turn that the stretch before left open.
    parts = [("\n" if goes_on else f"<|{ROLES[role]}|>\n") + "\n".join(texts) for role, texts, goes_on in turns]
    shown = [ROLES[role] for role, _, goes_on in turns if not goes_on]
    if enter not in (None, START) and not turns[0][2]:
        parts.insert(0, "")  # closes the last turn of the stretch before
    return len(roles), len(shown), total, shown, "<|end|>\n".join(parts)


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"n_turns": pa.int64(), "n_rendered": pa.int64(), "cost": pa.int64(), "roles": pa.list_(pa.string()), "rendered": pa.string()}
    for batch in batches:
        rows = [_render(*row) for row in zip(*(batch[c].to_pylist() for c in ("roles", "texts", "enter", "leave")))]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["stretch"], *map(pa.array, columns, kinds.values())],
                                         names=["conv_id", "part", *kinds])


def _in_order(rows: DataFrame, *columns: str) -> DataFrame:
    """One row for each stretch of a conversation, with its turns' ``columns`` as arrays in the order of the turns."""
    keys = [k for c in ("turn", *columns) for k in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    turns = rows.groupBy("conv_id", "stretch").agg(F.sort_array(F.collect_list(F.struct(*keys))).alias("turns"))
    return turns.select("conv_id", "stretch", *[F.col(f"turns.{c}").alias(f"{c}s") for c in columns])


def _stretches(turns: DataFrame, count: int) -> DataFrame:
    """Long conversations' turns with ``stretch``: their place in the conversation, in units of STRETCH turns.

    The turns are put in order over ranges of all that orders them, and rows that
    are equal in all of it are split too, so no conversation and no repeated turn
    fills a range.  The ranges' counts, one row each, are summed apart.
    """
    keys = ["conv_id", *[k for c in ("turn", "role", "text") for k in (F.col(c).isNull(), F.col(c))]]
    ranges = max(8, count // ORDERED)
    ordered = stage(turns.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(ranges, *keys, "_tie")
                    .sortWithinPartitions(*keys).drop("_tie").withColumn("_place", F.monotonically_increasing_id()), "ordered-turns")
    ordered = ordered.withColumn("_range", F.shiftright("_place", 33))
    parts = ordered.groupBy("conv_id", "_range").agg(F.min("_place").alias("_from"), F.count("_place").alias("_turns"))
    earlier = Window.partitionBy("conv_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("conv_id").alias("_conv"), F.col("_range").alias("_part"),
                         (F.col("_from") - F.coalesce(F.sum("_turns").over(earlier), F.lit(0))).alias("_first"))
    return (ordered.join(parts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_range") == F.col("_part")))
            .withColumn("stretch", F.floor((F.col("_place") - F.col("_first")) / STRETCH).cast("long")).select(*turns.columns, "stretch"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation with its roles repaired, as one text: conv_id, part, n_turns, n_rendered, cost, roles, rendered.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns play no
    part.  Turns go by number, those without one last; turns that share a number
    go by role and text, and repeated rows stay, to be merged.  Upper case and
    blanks around a role do not matter; a null or unknown role has to be
    relabelled.  A null text is empty.  Turns without conv_id form one
    conversation.  A conversation is one row, and one more for each further
    STRETCH turns: ``part`` numbers them from 0, and their texts join up.  An
    empty table gives an empty result.
    """
    kind = dict(turns.dtypes)["conv_id"]
    rows = turns.select("conv_id", "turn", "role", "text")
    long = stage(rows.groupBy("conv_id").agg(F.count(F.lit(1)).alias("_turns")).filter(F.col("_turns") > STRETCH)
                 .select(F.col("conv_id").alias("_conv"), "_turns"), "long-conversations")
    count = long.agg(F.sum("_turns")).first()[0]
    output = f"conv_id {kind}, part long, n_turns long, n_rendered long, cost long, roles array<string>, rendered string"
    whole = F.lit(None).cast("int")
    if not count:
        return (_in_order(rows.withColumn("stretch", F.lit(0).cast("long")), "role", "text")
                .select("*", whole.alias("enter"), whole.alias("leave")).mapInArrow(_rendered, output))
    is_long = F.col("conv_id").eqNullSafe(F.col("_conv"))
    short = rows.join(long, is_long, "left_anti").withColumn("stretch", F.lit(0).cast("long"))
    # Only conversations of several stretches need to know where the repair crosses from one to the next.
    cut = stage(_in_order(_stretches(rows.join(long, is_long, "left_semi"), count), "role", "text"), "stretches")
    costs = cut.select("conv_id", "stretch", "roles").mapInArrow(_stretch_costs, f"conv_id {kind}, stretch long, costs array<long>")
    parts = F.sort_array(F.collect_list(F.struct("stretch", "costs")))
    borders = (costs.groupBy("conv_id").agg(parts.alias("parts"))
               .select("conv_id", F.col("parts.stretch").alias("stretches"), F.col("parts.costs").alias("costs"))
               .mapInArrow(_borders, f"conv_id {kind}, stretches array<long>, borders array<struct<enter: int, leave: int>>")
               .select(F.col("conv_id").alias("_conv"), F.explode(F.arrays_zip("stretches", "borders")).alias("at"))
               .select("_conv", F.col("at.stretches").alias("_stretch"), "at.borders.enter", "at.borders.leave"))
    crossed = (cut.join(stage(borders, "borders"), is_long & (F.col("stretch") == F.col("_stretch")))
               .select("conv_id", "stretch", "roles", "texts", "enter", "leave"))
    return (_in_order(short, "role", "text").select("*", whole.alias("enter"), whole.alias("leave"))
            .union(crossed).mapInArrow(_rendered, output))
