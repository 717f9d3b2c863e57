"""Cheapest repair of conversations, solved for chunks of turns in parallel.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Each turn is kept, given another role or deleted, and
empty turns may be inserted; the cheapest edits are a shortest path over four states.
Going backwards, a chunk needs the costs of its right neighbour.  It starts from a
guess instead; passes then rerun the chunks whose neighbour found other costs.  Costs
that differ by a constant lead to the same edits, and after a few turns most guesses
differ by no more than that, so few chunks run twice.  The edits are then traced
forwards, from one chunk to the next in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiclass.session import work_dir

# What was written last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The turn that may come next, other than a system turn at the start.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
# Costs to end a conversation after each state.
END = bytes([0, 2 * INSERT, INSERT, 0])
# A turn as a number: its role's state (START for any other role), plus these.
MUST_GO, IS_TRUNCATED = 4, 8
SPACES = " \t\n\v\f\r"
CHUNK_BITS = 13


def edits(turn: int, state: int, after: bytes) -> dict[str, tuple[int, int]]:
    """Cost to the end and next state of each edit of ``turn`` itself."""
    found = {"D": (DELETE + after[state], state)}
    if not turn & MUST_GO:
        extra, role = TRUNCATED if turn & IS_TRUNCATED else 0, turn & 3
        if role == NEXT[state] or (role == SYSTEM and state == START):
            found["K"] = KEEP + extra + after[role], role
        found["R"] = REROLE + extra + after[NEXT[state]], NEXT[state]
    return found


def cheapest(turn: int, state: int, after: bytes, inserts: int = 2) -> int:
    """Least cost from ``state`` before ``turn`` to the end."""
    own = min(cost for cost, _ in edits(turn, state, after).values())
    return min(own, INSERT + cheapest(turn, NEXT[state], after, inserts - 1)) if inserts else own


@lru_cache(None)
def before(turn: int, after: bytes) -> bytes:
    """Costs of all states before ``turn``, less the smallest of them."""
    costs = [cheapest(turn, state, after) for state in range(4)]
    return bytes(cost - min(costs) for cost in costs)


@lru_cache(None)
def choice(turn: int, state: int, after: bytes) -> tuple[str, str, int, int]:
    """The cheapest edits at ``turn``, the least in letters; the roles they give, their cost and the next state."""
    letters, roles, paid = "", "", 0
    while True:
        found = edits(turn, state, after) | {"I": (INSERT + cheapest(turn, NEXT[state], after), NEXT[state])}
        letter = min(found, key=lambda letter: (found[letter][0], letter))
        cost, new = found[letter]
        letters, roles = letters + letter, roles + ("ksua"[new] if letter in "IR" else "-")
        if letter != "I":
            return letters, roles, paid + cost - after[new], new
        state, paid = new, paid + INSERT


def costs_before(turns: bytes, after: bytes) -> bytes:
    for turn in reversed(turns):
        after = before(turn, after)
    return after


def trace(turns: bytes, after: bytes, state: int) -> list[tuple[str, str, int, int]]:
    """The :func:`choice` at each turn of a chunk."""
    costs = [after]
    for turn in reversed(turns[1:]):
        costs.append(before(turn, costs[-1]))
    found = []
    for turn, cost in zip(turns, reversed(costs)):
        found.append(choice(turn, state, cost))
        state = found[-1][3]
    return found


def kind_of(table: DataFrame, column: str) -> str:
    return table.schema[column].dataType.simpleString()


def relay(chunks: DataFrame, run: Callable[[bytes, bytes, bytes], bytes], first: bytes, guess: bytes, folder: str) -> DataFrame:
    """``(conv_id, number, inbox)``: the message with which each chunk has to run.

    ``run(turns, known, message)`` gives the message for the chunk with the next
    ``number``; chunk 0 gets ``first``.  All chunks start from ``guess`` at once.  A pass
    reruns those that were given another message, and a task follows 16 times as many
    neighbours as in the pass before, so even messages that never settle take few passes.
    """
    spark = chunks.sparkSession
    schema = f"conv_id {kind_of(chunks, 'conv_id')}, number int, turns binary, known binary, inbox binary, outbox binary"
    in_order = Window.partitionBy("conv_id").orderBy("number")
    message = F.when(F.col("number") == 0, F.lit(first)).otherwise(F.lit(guess))
    waiting = chunks.select("conv_id", "number", "turns", "known", message.alias("inbox"),
                            F.lit(None).cast("binary").alias("used"), F.lit(None).cast("binary").alias("outbox"))
    span = 1

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, passed = None, b""
        for batch in batches:
            keys, numbers, turns, known, inbox, used, outbox, runs = (c.to_pylist() for c in batch.columns)
            for i, place in enumerate(zip(keys, runs)):
                if place == last:
                    inbox[i] = passed
                if inbox[i] != used[i]:
                    outbox[i] = run(turns[i], known[i], inbox[i])
                last, passed = place, outbox[i]
            columns = [*batch.columns[:4], pa.array(inbox, pa.binary()), pa.array(outbox, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "number", "turns", "known", "inbox", "outbox"])

    while True:
        runs = waiting.withColumn("run", F.floor(F.col("number") / span))
        runs = runs.repartition("conv_id", "run").sortWithinPartitions("conv_id", "number")
        runs.mapInArrow(sweep, schema).write.parquet(f"{folder}/{span}")
        done = spark.read.schema(schema).parquet(f"{folder}/{span}")
        waiting = done.select("conv_id", "number", "turns", "known",
                              F.coalesce(F.lag("outbox").over(in_order), "inbox").alias("inbox"),
                              F.col("inbox").alias("used"), "outbox")
        if waiting.where("inbox != used").isEmpty():
            return done.select("conv_id", "number", "inbox")
        span *= 16


def turn_code(role: Column, gone: Column, truncated: Column) -> Column:
    """A turn as the number that the cost functions take."""
    initial = F.substring(role, 1, 1)
    state = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    return state + F.when(gone, MUST_GO).otherwise(0) + F.when(truncated, IS_TRUNCATED).otherwise(0)


def repair(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations: a report of each, and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    A null role or text counts as one space; rows without a ``conv_id`` are left out.  A conversation's rows are taken by turn, nulls
    first, then by role and a digest of the text.  Blank texts and repetitions of an earlier
    role and text have to go; a text whose last character isn't ``.``, ``!`` or ``?`` is
    truncated and costs more to keep.  An empty table gives two empty ones.

    The report has ``conv_id``, ``gaps`` (turn numbers left out), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and
    ``audit``, the first letters of the edits (keep, rerole, delete, insert).  Among the
    cheapest repairs the one with the least audit is chosen.  The repaired turns have
    ``conv_id``, ``place`` and ``step`` to order them by, ``edit``, ``role`` and ``text``.
    A long conversation is spread over tasks, ``2 ** chunk_bits`` turns a chunk at most.
    """
    spark = turns.sparkSession
    folder = work_dir(spark, "conversations")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    texts = stored(turns.where("conv_id IS NOT NULL").select(
        F.monotonically_increasing_id().alias("id"), "conv_id", "turn",
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")), "texts")
    core = F.rtrim("text", F.lit(SPACES))
    order = ["conv_id", "turn", "role", "digest", "id"]
    marks = texts.select("id", "conv_id", "turn", "role", F.unhex(F.md5("text")).alias("digest"),
                         (core == "").alias("blank"), (~F.right(core, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    marks = stored(marks.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id()), "marks")
    firsts = marks.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    marked = marks.join(firsts, "place", "left").select(
        "conv_id", "turn", "role", "place", "id", "blank",
        (~F.col("blank") & F.col("new").isNull()).alias("duplicate"),
        (~F.col("blank") & F.col("new").isNotNull() & F.col("truncated")).alias("truncated"))
    code = turn_code(F.col("role"), F.col("blank") | F.col("duplicate"), F.col("truncated"))

    # Places of one conversation follow each other, so a chunk holds neighbours.
    chunks = marked.groupBy("conv_id", F.shiftright("place", chunk_bits).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("place", "id", code.cast("tinyint").alias("code")))).alias("rows"),
        F.count_if("blank").alias("blank"), F.count_if("duplicate").alias("duplicate"), F.count_if("truncated").alias("truncated"))
    in_order = Window.partitionBy("conv_id").orderBy("part")
    hexed = F.array_join(F.transform("rows.code", lambda c: F.lpad(F.hex(c.cast("bigint")), 2, "0")), "")
    chunks = stored(chunks.select(
        "conv_id", "blank", "duplicate", "truncated", "rows.place", "rows.id", F.unhex(hexed).alias("turns"),
        (F.row_number().over(in_order) - 1).alias("number"),
        F.count("*").over(Window.partitionBy("conv_id")).cast("int").alias("of"),
        F.lead(F.col("rows.code")[0]).over(in_order).cast("int").alias("following")), "chunks")

    # Only conversations of several chunks have messages to pass on.
    long = chunks.where("of > 1").select("conv_id", "number", "turns", (F.col("of") - 1 - F.col("number")).alias("back"))
    costs = relay(long.select("conv_id", F.col("back").alias("number"), "turns", F.lit(b"").alias("known")),
                  lambda turns, _, after: costs_before(turns, after), END, bytes(4), f"{folder}/costs")
    costs = costs.withColumnsRenamed({"number": "back", "inbox": "known"})
    long = stored(long.join(costs, ["conv_id", "back"]).select("conv_id", "number", "turns", "known"), "long")
    states = relay(long, lambda turns, after, state: bytes([trace(turns, after, state[0])[-1][3]]),
                   bytes([START]), bytes([ASSISTANT]), f"{folder}/states")
    known = long.select("conv_id", "number", "known").join(states, ["conv_id", "number"])
    traced = stored(chunks.join(known, ["conv_id", "number"], "left").select(
        "conv_id", "number", "place", "id", "turns", "following", (F.col("number") == F.col("of") - 1).alias("last"),
        F.coalesce("known", F.lit(END)).alias("known"), F.coalesce("inbox", F.lit(bytes([START]))).alias("inbox"),
        "blank", "duplicate", "truncated",
    ).mapInArrow(traced_chunks, f"conv_id {kind_of(chunks, 'conv_id')}, {TRACED}"), "traced")

    turn_numbers = marks.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    parts = F.array_sort(F.collect_list(F.struct("number", "audit")))
    counts = [F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    report = traced.groupBy("conv_id").agg(*counts, F.array_join(parts["audit"], "").alias("audit"))
    report = turn_numbers.join(report, "conv_id")

    edited = traced.select("conv_id", F.inline(F.arrays_zip("place", "id", "letters", "roles"))).where("letters != 'D'")
    written = edited.join(texts.select("id", "role", "text"), "id").select(
        "conv_id", "place", F.posexplode(F.split("letters", "")).alias("step", "edit"), "roles", "role", "text")
    given = F.substr("roles", F.col("step") + 1, F.lit(1))
    return report, written.where("edit != 'D'").select(
        "conv_id", "place", "step", "edit",
        F.when(given == "u", "user").when(given == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))


TRACED = ("number int, place array<bigint>, id array<bigint>, letters array<string>, roles array<string>, audit string, "
          "cost bigint, illegal bigint, blank bigint, duplicate bigint, truncated bigint")


def traced_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trace chunks whose costs and states are known, and count roles that can't follow each other."""
    allowed = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    for batch in batches:
        rows = []
        for turns, following, last, known, inbox in zip(*(batch.column(i).to_pylist() for i in range(4, 9))):
            found = trace(turns, known, inbox[0])
            state, cost = found[-1][3], sum(step[2] for step in found)
            letters, roles = [step[0] for step in found], [step[1] for step in found]
            if last:
                letters[-1] += "I" * (END[state] // INSERT)
                roles[-1] += {SYSTEM: "ua", USER: "a"}.get(state, "")
                cost += END[state]
            states = [turn & 3 for turn in turns] + ([] if following is None else [following & 3])
            illegal = sum(pair not in allowed for pair in zip(states, states[1:]))
            rows.append((letters, roles, "".join(letters), cost, illegal))
        texts = pa.list_(pa.string())
        made = [pa.array(values, kind) for values, kind in
                zip(zip(*rows), (texts, texts, pa.string(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:4], *made, *batch.columns[9:]],
            ["conv_id", "number", "place", "id", "letters", "roles", "audit", "cost", "illegal", "blank", "duplicate", "truncated"])


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of the repaired turns, written ``role:text`` and joined by line breaks.

    A digest takes bytes in their order, so one task reads a conversation, turn by turn.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != last:
                    if digest:
                        done.append((last, digest.hexdigest()))
                    last, digest = key, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            if done:
                yield batch_of(done, batch.schema.field(0).type)
            kind = batch.schema.field(0).type
        if digest:
            yield batch_of([(last, digest.hexdigest())], kind)

    def batch_of(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        keys, digests = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests, pa.string())], ["conv_id", "sha256"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    lines = ordered.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.mapInArrow(run, f"conv_id {kind_of(turns, 'conv_id')}, sha256 string")
