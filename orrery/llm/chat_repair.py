"""Repair of chat turns at minimum cost, and rendering for training.

A legal conversation is an optional system turn, then user and assistant turns in
alternation, from a user turn to an assistant turn.  Dynamic programming over that
automaton finds the cheapest way to read the given turns as a legal conversation:
keep a turn, merge it into the one before, give it another role, or insert empty
turns before it.

Conversations are cut into stretches of turns.  A stretch first yields its costs
from every state to every state; these small tables decide the states at the cuts,
and then each stretch is repaired on its own.  So no task holds a whole
conversation, however long it is.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.tables import map_groups, saved
from orrery.sources.tables import read_table

START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = ("", "system", "user", "assistant")
ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "ai": "assistant", "model": "assistant"}
#: Costs of the repairs: merging keeps all text under its role, an empty turn adds a gap, a new role changes who speaks.
MERGE, INSERT, RELABEL = 1, 2, 3
FAR = 1 << 40

#: What may precede a turn of each role: the state before it, and the empty turns in between.
OPENINGS = {
    SYSTEM: {START: ()},
    USER: {START: (), SYSTEM: (), ASSISTANT: (), USER: (ASSISTANT,)},
    ASSISTANT: {USER: (), START: (USER,), SYSTEM: (USER,), ASSISTANT: (USER,)},
}
#: The empty turns that complete a conversation after each state.
ENDINGS = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}


def _role(name: str | None) -> int:
    """The state of a role name; START for names that say nothing, which may take any role for free."""
    name = (name or "").strip().lower()
    name = ALIASES.get(name, name)
    return NAMES.index(name) if name in NAMES else START


def _steps(role: int) -> list[tuple[int, int, int, tuple | None]]:
    """All ways to read a turn: state before, state after, cost, and the empty turns before it (None: merged)."""
    steps = []
    for after, before in OPENINGS.items():
        change = RELABEL if role not in (after, START) else 0
        steps += [(state, after, change + INSERT * len(empty), empty) for state, empty in before.items()]
        steps.append((after, after, change + MERGE, None))
    return steps


STEPS = [_steps(role) for role in range(4)]


def _walk(roles: list[int], costs: list[int]) -> tuple[list[int], list[list]]:
    """Least costs of the states after all turns, and the best step into each state at every turn."""
    trace = []
    for role in roles:
        best, step_into = [FAR] * 4, [None] * 4
        for step in STEPS[role]:
            cost = costs[step[0]] + step[2]
            if cost < best[step[1]]:
                best[step[1]], step_into[step[1]] = cost, step
        costs = best
        trace.append(step_into)
    return costs, trace


def _only(state: int) -> list[int]:
    return [0 if s == state else FAR for s in range(4)]


def _stretch_costs(turns: pa.RecordBatch) -> pa.RecordBatch:
    """One row with the least cost from each state to each state over a stretch."""
    roles = [_role(name) for name in turns["role"].to_pylist()]
    costs = [cost for state in range(4) for cost in _walk(roles, _only(state))[0]]
    return pa.record_batch({"conv_id": turns["conv_id"][:1], "stretch": turns["stretch"][:1],
                            "costs": pa.array([costs], pa.list_(pa.int64()))})


def _cut_states(stretches: pa.RecordBatch) -> pa.RecordBatch:
    """The states before and after every stretch of a conversation on its cheapest reading."""
    tables = [row for row in stretches["costs"].to_pylist()]
    costs, trace = _only(START), []
    for table in tables:
        into = [min(range(4), key=lambda state: costs[state] + table[4 * state + after]) for after in range(4)]
        costs = [min(FAR, costs[into[after]] + table[4 * into[after] + after]) for after in range(4)]
        trace.append(into)
    state = min(range(1, 4), key=lambda last: costs[last] + INSERT * len(ENDINGS[last]))
    states = [state]
    for into in reversed(trace):
        states.append(into[states[-1]])
    states.reverse()
    return pa.record_batch({"conv_id": stretches["conv_id"], "stretch": stretches["stretch"],
                            "before": pa.array(states[:-1], pa.int32()), "after": pa.array(states[1:], pa.int32()),
                            "is_last": pa.array([i == len(tables) - 1 for i in range(len(tables))])})


def _render(opening: str, closing: str):
    def repair(turns: pa.RecordBatch) -> pa.RecordBatch:
        """The repaired turns of a stretch, each with its rendered piece of the conversation."""
        before, state = turns["before"][0].as_py(), turns["after"][0].as_py()
        given = [_role(name) for name in turns["role"].to_pylist()]
        steps = []
        for into in reversed(_walk(given, _only(before))[1]):
            steps.append(into[state])
            state = into[state][0]
        steps.reverse()
        roles, repairs, pieces = [], [], []
        for role, text, (earlier, after, _, empty) in zip(given, turns["text"].to_pylist(), steps):
            # marks inside a text must not look like turns
            text = (text or "").replace("<|", "< |")
            if empty is None:
                piece = "\n\n" + text
            else:
                filled = "".join(opening.format(role=NAMES[r]) + closing for r in empty)
                piece = (closing if earlier != START else "") + filled + opening.format(role=NAMES[after]) + text
            what = [w for w, so in (("merge", empty is None), ("insert", bool(empty)), ("relabel", role not in (after, START))) if so]
            roles.append(NAMES[after])
            repairs.append("+".join(what) or "keep")
            pieces.append(piece)
        if turns["is_last"][0].as_py():
            pieces[-1] += closing + "".join(opening.format(role=NAMES[r]) + closing for r in ENDINGS[steps[-1][1]])
        return pa.record_batch({"conv_id": turns["conv_id"], "turn": turns["turn"], "place": turns["place"],
                                "role": pa.array(roles), "repair": pa.array(repairs), "rendered": pa.array(pieces)})

    return repair


def repair_conversations(turns: DataFrame, opening: str = "<|{role}|>\n", closing: str = "<|end|>\n", stretch: int = 1024) -> DataFrame:
    """Turns of legal conversations with the least repair, one row for every given turn.

    ``turns`` has ``conv_id``, ``turn`` (long), ``role`` and ``text``.  Returns ``conv_id``,
    ``turn``, ``place``, ``role`` (as repaired), ``repair`` (keep, merge, insert, relabel
    or a combination) and ``rendered``.  The pieces of a conversation, joined in the order
    of ``turn`` and ``place``, are its whole text in the chat format.

    Turns with equal numbers follow each other by a hash, null numbers come first, and exact repeats of a turn count once.  Unknown and null roles take
    whatever role fits; null texts are empty.  Rows without a ``conv_id`` belong to no
    conversation and are left out.  Ties between repairs are broken the same way in
    every run.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    kept = (turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long"), "role", "text")
            .withColumn("stretch", F.coalesce(F.floor(F.col("turn") / stretch), F.lit(-(1 << 62))))
            .withColumn("place", F.xxhash64("role", "text")))
    keys, order = ["conv_id", "stretch"], ["turn", "place"]
    once = kept.select(*keys, *order, "role").distinct()
    costs = map_groups(once, keys, _stretch_costs, f"conv_id {id_type}, stretch long, costs array<long>", order)
    states = saved(map_groups(costs, ["conv_id"], _cut_states,
                              f"conv_id {id_type}, stretch long, before int, after int, is_last boolean", ["stretch"]), "chat-states")
    full = kept.dropDuplicates([*keys, *order]).join(states, keys)
    return map_groups(full, keys, _render(opening, closing),
                      f"conv_id {id_type}, turn long, place long, role string, repair string, rendered string", order)


def repaired_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations as legal chats, with what was repaired."""
    return repair_conversations(read_table(spark, folder, "conversations"))
