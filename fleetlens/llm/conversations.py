"""Cheapest repair of conversations whose turns are broken.

A sound conversation may begin with a system turn, and then user and assistant
take turns, the assistant last. Turns can be kept, deleted, given another role
or inserted, each at a cost. The cheapest repair is the best path through four
states: nothing yet, and a last turn of the system, the user or the assistant.

The path is found in parallel by chunks. A chunk starts from speculative cost
vectors at its end and works backwards. Then the chunks of a conversation take
over the vector of the chunk behind them, in passes that rerun only where it
changed by more than a constant; mostly one chunk of turns is enough to forget
what follows it. With the right costs behind it, each chunk traces its edits
from every state it may begin in, and the one that the chunks before it lead to
is taken. So a conversation may be longer than any task can hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fleetlens.llm.storage import stored

DELETE, RENAME, INSERT, TRUNCATED = 2, 1, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)
NEVER = 1 << 28
# The state that a kept turn leads to, by the state before it and the initial of its role.
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
# The state that an inserted or renamed turn leads to, whose role it must have.
NEXT = (USER, USER, ASSISTANT, USER)
INITIALS = "sua "  # any other initial counts as a space
LEGAL_PAIRS = [INITIALS.index(a) * 4 + INITIALS.index(b) for a, b in ("su", "ua", "au")]
# Codes of edits: a turn inserted for the user or assistant; a turn deleted, kept,
# or renamed to user or assistant. An audit shows them as Insert, Delete, Keep, Rerole.
EDITS, AUDIT = "UAdkua", "IIDKRR"
TO_AUDIT = str.maketrans(EDITS, AUDIT)

# What it takes to end a conversation in each state: inserts alone.
END, END_EDITS = (0, 2 * INSERT, INSERT, 0), ("", "UA", "A", "")
DELETED = -1  # the kind of a turn that cannot stay

CHUNK = pa.schema([
    ("place", pa.int64()), ("said", pa.list_(pa.binary())), ("roles", pa.list_(pa.string())), ("illegal", pa.int64()), ("ends", pa.list_(pa.int32())),
    ("kinds", pa.list_(pa.int32())), ("copies", pa.list_(pa.int64())), ("costs", pa.list_(pa.int32())), ("edits", pa.list_(pa.string())), ("cost", pa.int64()),
])
CHUNK_SQL = "place long, said array<binary>, roles array<string>, illegal long, ends array<int>, kinds array<int>, copies array<long>, costs array<int>, edits array<string>, cost long"

Vector = tuple[int, ...]


@cache
def _options(kind: int) -> list[list[tuple[int, str, int]]]:
    """For each state, what can be done with a turn: cost, edits, next state.
    Up to two turns can be inserted before it; a third never pays."""
    initial, fault = INITIALS[kind // 2], TRUNCATED * (kind % 2)
    found = []
    for state in range(4):
        options, before = [], ""
        for _ in range(3):
            cost, follows = INSERT * len(before), NEXT[state]
            speaker = "ua"[follows == ASSISTANT]
            options += [(cost + DELETE, f"{before}d", state), (cost + RENAME + fault, before + speaker, follows)]
            if initial in KEPT[state]:
                options.append((cost + fault, f"{before}k", KEPT[state][initial]))
            before, state = before + speaker.upper(), follows
        found.append(options)
    return found


@cache
def _step(kind: int, after: Vector) -> tuple[Vector, int, list[tuple[str, int, int]]]:
    """The cost vector before a turn from the one behind it, less its least
    value; that value; and for each state the best edits, next state and cost.
    Of equal costs the least in ASCII wins."""
    best = [min((cost + after[then], edits.translate(TO_AUDIT), edits, then, cost) for cost, edits, then in options) for options in _options(kind)]
    least = min(total for total, *_ in best)
    return tuple(total - least if total < NEVER else NEVER for total, *_ in best), least, [(edits, then, cost) for *_, edits, then, cost in best]


def _backwards(kinds: list[int], after: Vector) -> tuple[Vector, int, list]:
    """The cost vector before some turns, what was taken off it, and their steps."""
    taken, steps = 0, []
    for kind in reversed(kinds):
        step = None
        if kind != DELETED:
            after, least, step = _step(kind, after)
            taken += least
        steps.append(step)
    return after, taken, steps[::-1]


def _trace(steps: list, copies: list[int], state: int, last: bool) -> tuple[list[str], int, int]:
    """The edits of each turn from ``state`` on, the state they lead to, and
    their cost. Copies of a turn are deleted behind it."""
    edits, total = [], 0
    for step, count in zip(steps, copies, strict=True):
        edit, state, cost = step[state] if step else ("d", state, DELETE)
        edits.append(edit + "d" * (count - 1))
        total += cost + DELETE * (count - 1)
    if last:
        edits.append(END_EDITS[state])
        total += END[state]
    return edits, state, total


def _costs(kinds: list[int]) -> list[int]:
    """The least cost from every state before the turns to every state behind them."""
    columns = []
    for then in range(4):
        vector, taken, _ = _backwards(kinds, tuple(0 if state == then else NEVER for state in range(4)))
        columns.append([cost + taken if cost < NEVER else NEVER for cost in vector])
    return [column[state] for state in range(4) for column in columns]


def converged_vectors(costs: np.ndarray) -> np.ndarray:
    """The cost vector behind each chunk of a conversation, from the costs
    between states of each chunk in order. All chunks start from the vector of
    a conversation's end; those behind which it turns out to be another one, by
    more than a constant, run again."""
    after = np.tile(np.array(END), (len(costs), 1))
    stale = np.arange(len(costs))
    while len(stale):
        before = (costs[stale] + after[stale, None]).min(2)
        before -= before.min(1, keepdims=True)
        before, stale = before[stale > 0], stale[stale > 0] - 1
        changed = (after[stale] != before).any(1)
        after[stale[changed]] = before[changed]
        stale = stale[changed]
    return np.minimum(after, NEVER)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation in a batch of ordered turns. Those that
    the batch may have cut have costs, the others are repaired."""
    place = TaskContext.get().partitionId() << 40
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch.column("conv").dictionary_encode(null_encoding="encode").indices.to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(conv)) + 1).tolist(), len(conv)]
        initials, kinds, copies = (batch.column(name).to_numpy() for name in ("initial", "kind", "copies"))
        wrong = ~np.isin(initials[:-1] * 4 + initials[1:], LEGAL_PAIRS)
        rows = []
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            own, count = kinds[start:stop].tolist(), copies[start:stop].tolist()
            row = {"place": place, "illegal": int(wrong[start : stop - 1].sum()) + sum(count) - len(count)}
            if 0 < start and stop < len(conv):
                row["edits"], _, row["cost"] = _trace(_backwards(own, END)[2], count, START, True)
            else:
                row |= {"ends": [int(initials[start]), int(initials[stop - 1])], "kinds": own, "copies": count, "costs": _costs(own)}
            rows.append(row)
            place += 1
        table = pa.RecordBatch.from_pylist(rows, CHUNK)
        offsets = pa.array(edges, pa.int32())
        for n, name in ((1, "said"), (2, "roles")):
            table = table.set_column(n, CHUNK.field(n), pa.ListArray.from_arrays(offsets, batch.column(name.removesuffix("s") if n == 2 else name)))
        yield table.add_column(0, "conv", batch.column("conv").take(pa.array(edges[:-1])))


def _behind(chunks: pa.Table) -> pa.Table:
    """What each chunk of one conversation must know of the others."""
    chunks = chunks.sort_by("place")
    after = converged_vectors(np.array(chunks.column("costs").to_pylist()).reshape(-1, 4, 4))
    ends = np.array(chunks.column("ends").to_pylist())
    wrong = ~np.isin(ends[:-1, 1] * 4 + ends[1:, 0], LEGAL_PAIRS)
    return pa.table({"place": chunks.column("place"), "after": pa.array(after.tolist(), pa.list_(pa.int32())), "last": np.arange(len(after)) == len(after) - 1, "between": np.append(0, wrong).astype("i8")})


def _traces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each chunk from every state it may begin in."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            steps = _backwards(row["kinds"], tuple(row["after"]))[2]
            traces = [_trace(steps, row["copies"], state, row["last"]) for state in range(4)]
            found.append((row["place"], [t[0] for t in traces], [t[1] for t in traces], [t[2] for t in traces]))
        kinds = [pa.int64(), pa.list_(pa.list_(pa.string())), pa.list_(pa.int32()), pa.list_(pa.int64())]
        columns = zip(*found, strict=True) if found else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)], ["place", "edits", "then", "cost"])


def _entered(chunks: pa.Table) -> pa.Table:
    """The state in which each chunk of one conversation begins, from 1."""
    chunks = chunks.sort_by("place")
    states = list(accumulate(chunks.column("then").to_pylist(), lambda state, then: then[state], initial=START))
    return pa.table({"place": chunks.column("place"), "entry": pa.array([s + 1 for s in states[:-1]], pa.int32())})


def _facts(rows: DataFrame, turn_col: str) -> DataFrame:
    """Distinct turns without their texts: how often each occurs and its faults."""
    return (
        rows.select("conv", F.col(turn_col).isNotNull().alias("numbered"), F.coalesce(F.col(turn_col).cast("long"), F.lit(0)).alias("turn"), "role", "said",
                    F.left("text", F.lit(32)).alias("head"), (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
                    (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("open"))
        .groupBy("conv", "numbered", "turn", "role", "head", "said", "blank", "open").agg(F.count("*").alias("copies"))
    )


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report on each conversation.

    The turns have ``conv_col``, ``place``, which orders them, role, text and
    ``edit``. The report has ``conv_col`` and these: ``gaps``, numbers missing
    between the first and the last turn; ``blank``, ``duplicate`` and
    ``truncated`` turns, each counted for its first fault; ``illegal``
    neighbours; the ``cost`` of the repair; and ``audit``, its edits' initials.

    Turns are ordered by number, null first, then role and text. A null role or
    text is a space, a null conversation one like others. A repeated row is a
    duplicate. No turns, no rows."""
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    rows = rows.withColumn("said", F.unhex(F.md5(F.to_json(F.struct("conv", "role", "text")))))
    facts = stored(_facts(rows, "turn"), "turns")
    first = facts.groupBy("said").agg(F.min(F.struct("numbered", "turn")).alias("at")).select("said", "at.numbered", "at.turn", F.lit(True).alias("first"))
    initial = F.coalesce(F.nullif(F.instr(F.lit(INITIALS[:3]), F.left("role", F.lit(1))) * F.least(F.length("role"), F.lit(1)), F.lit(0)), F.lit(4)) - 1
    order = ["conv", "numbered", "turn", "role", "head", "said"]
    facts = facts.join(first, ["said", "numbered", "turn"], "left").withColumn("initial", initial)
    stays = F.col("first").isNotNull() & ~F.col("blank")
    judged = facts.withColumn("kind", F.when(stays, F.col("initial") * 2 + F.col("open").cast("int")).otherwise(DELETED))
    ordered = judged.repartitionByRange(*order).sortWithinPartitions(*order).select("conv", "said", "role", "initial", "kind", "copies")
    conv = f"conv {dict(rows.dtypes)['conv']}"
    chunks = stored(ordered.mapInArrow(_chunks, f"{conv}, {CHUNK_SQL}"), "conversation-chunks")

    cut = chunks.where("edits is null")
    behind = stored(cut.select("conv", "place", "costs", "ends").groupBy("conv").applyInArrow(_behind, "place long, after array<int>, last boolean, between long"), "chunk-costs")
    traces = cut.join(behind, "place").select("place", "kinds", "copies", "after", "last").mapInArrow(_traces, "place long, edits array<array<string>>, then array<int>, cost array<long>")
    traces = stored(cut.select("conv", "place").join(traces, "place"), "chunk-traces")
    entered = traces.select("conv", "place", "then").groupBy("conv").applyInArrow(_entered, "place long, entry int")
    known = traces.drop("conv").join(entered, "place").select("place", F.element_at("edits", F.col("entry")).alias("edits"), F.element_at("cost", F.col("entry")).alias("cost"))
    whole = chunks.where("edits is not null").select("conv", "place", "said", "roles", "illegal", "edits", "cost")
    mended = cut.drop("edits", "cost").join(behind, "place").join(known, "place").select("conv", "place", "said", "roles", (F.col("illegal") + F.col("between")).alias("illegal"), "edits", "cost")
    repaired = stored(whole.unionByName(mended), "conversation-edits")
    return _repaired_turns(rows, repaired, conv_col, role_col, text_col), _report(facts, stays, repaired, conv_col)


def _repaired_turns(rows: DataFrame, repaired: DataFrame, conv_col: str, role_col: str, text_col: str) -> DataFrame:
    edits = repaired.select("conv", "place", "said", "roles", F.posexplode("edits").alias("row", "codes"))
    edits = edits.select("conv", "place", "row", F.get("said", F.col("row")).alias("said"), F.get("roles", F.col("row")).alias("role"), F.posexplode(F.split(F.translate("codes", "d", ""), "")).alias("n", "code")).where("code != ''")
    role = F.when(F.col("code") == "k", F.col("role")).when(F.lower("code") == "u", "user").otherwise("assistant")
    inserted = F.col("code").isin("U", "A")
    edits = edits.select("conv", F.struct("place", "row", "n").alias("place"), role.alias("role"), F.translate("code", EDITS, AUDIT).alias("edit"), F.when(~inserted, F.col("said")).alias("said"))
    texts = rows.groupBy("said").agg(F.first("text").alias("text"))
    return edits.join(texts, "said", "left").select(F.col("conv").alias(conv_col), "place", F.col("role").alias(role_col), F.coalesce("text", F.lit("")).alias(text_col), "edit")


def _report(facts: DataFrame, stays, repaired: DataFrame, conv_col: str) -> DataFrame:
    blank, count = F.col("blank"), F.col("copies")
    faults = facts.select(
        "conv", F.when(F.col("numbered"), F.col("turn")).alias("turn"), F.when(blank, count).otherwise(0).alias("blank"),
        F.when(blank, 0).when(stays, count - 1).otherwise(count).alias("duplicate"), (stays & F.col("open")).cast("long").alias("truncated"),
    )
    audit = F.translate(F.array_join("edits", ""), EDITS, AUDIT)
    both = faults.unionByName(repaired.select("conv", "illegal", "cost", F.struct("place", audit.alias("audit")).alias("part")), allowMissingColumns=True)
    total = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    parts = F.array_sort(F.collect_list("part"))
    return both.groupBy(F.col("conv").alias(conv_col)).agg(gaps, *total, F.array_join(F.transform(parts, lambda part: part["audit"]), "").alias("audit"))


def transcript_digests(turns: DataFrame, conv_col: str = "conv_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(conv_col, sha256)`` of each conversation's turns by ``place``, written
    as ``role:text`` with line breaks between them. A digest must see all text
    in order, so a conversation passes through one task, as a stream."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, found = None, None, []
        for batch in batches:
            for conv, line in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                if state is None or conv != current:
                    if state:
                        found.append((current, state.hexdigest()))
                    current, state = conv, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield made(found)
            found = []
        if state:
            yield made([(current, state.hexdigest())])

    def made(found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c.as_py() for c, _ in found], kind), pa.array([d for _, d in found], pa.string())], [conv_col, "sha256"])

    kind = to_arrow_type(turns.schema[conv_col].dataType)
    lines = turns.select(F.col(conv_col).alias("conv"), "place", F.concat(role_col, F.lit(":"), text_col).alias("line"))
    ordered = lines.repartition("conv").sortWithinPartitions("conv", "place").select("conv", "line")
    return ordered.mapInArrow(digest, f"`{conv_col}` {dict(turns.dtypes)[conv_col]}, sha256 string")
