"""Streaming state per document id.

First arrivals are a streaming aggregate.  The join of messages with human
feedback keeps its state with ``applyInPandasWithState``: Spark deals each
micro-batch into groups of ids by a hash and hands every group, with its stored state,
to a small pandas function.  Both live in the state store and are checkpointed with
the query, so a restart resumes exactly.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Groups of ids that share a row of state.  Handing over a group takes milliseconds, an id in it
# microseconds.  A group is written again with each message for it, which still costs less than a
# group for every id while it holds no more than some thousand ids.
GROUPS = 1 << 13


def first_arrivals(messages: DataFrame) -> DataFrame:
    """Each message id with its earliest-received row, as a streaming aggregate.

    Of rows received together, the one with the greatest ``sent_at``, then
    ``channel``, then ``text`` counts, NULLs lowest.  In update mode an id comes
    again only if a delivery turns up that was received earlier than the known one;
    the latest batch holds the row that counts.
    """
    received = (-F.unix_micros("received_at")).alias("received")
    now = F.unix_micros(F.current_timestamp())
    # All rows of a micro-batch share the current time, which tells when the chosen row came in.
    return (
        messages.select("doc_id", F.struct(received, "sent_at", "channel", "text", (-now).alias("read")).alias("r"))
        .groupBy("doc_id").agg(F.max("r").alias("r"))
        .where(F.col("r.read") == -now)
        .select("doc_id", "r.sent_at", F.timestamp_micros(-F.col("r.received")).alias("received_at"),
                "r.channel", "r.text")
    )


# Output and state of the document/feedback join, which reads a row per message delivery or feedback row.
LABEL_CHANGE_SCHEMA = ("doc_id bigint, kind string, sent_us bigint, received_us bigint, channel string, "
                       "text string, label string, prev_text string, prev_label string")
# The ids of a group as a JSON list of ``[doc_id, first delivery, [[given_us, label], ...], current label]``.
GROUP_STATE_SCHEMA = "ids string"
# Events reach the state function as one array of strings: handing over a group's rows costs time for every column.
EVENT_COLUMNS = ["doc_id", "kind", "sent_us", "received_us", "channel", "text", "label", "given_us"]


def message_events(messages: DataFrame) -> DataFrame:
    return messages.select(
        "doc_id", F.lit("msg").alias("kind"), F.unix_micros("sent_at").alias("sent_us"),
        F.unix_micros("received_at").alias("received_us"), "channel", "text",
        F.lit(None).cast("string").alias("label"), F.lit(None).cast("bigint").alias("given_us"),
        F.col("received_at").alias("at"),
    )


def feedback_events(feedback: DataFrame) -> DataFrame:
    return feedback.where(F.col("label").isNotNull()).select(
        "doc_id", F.lit("fb").alias("kind"), F.lit(None).cast("bigint").alias("sent_us"),
        F.lit(None).cast("bigint").alias("received_us"), F.lit(None).cast("string").alias("channel"),
        F.lit(None).cast("string").alias("text"), "label", F.unix_micros("given_at").alias("given_us"),
        F.col("given_at").alias("at"),
    )


def _first_delivery(rows: list[tuple]) -> tuple:
    """The ``(received_us, sent_us, channel, text)`` that :func:`first_arrivals` would keep."""
    return max(rows, key=lambda r: (-r[0], *((value is not None, value or type_()) for value, type_ in zip(r[1:], (int, str, str)))))


def _label_tracker(max_delay_us: int | None, require_sent_at: bool, emit_arrivals: bool):
    """The state function behind :func:`track_labels`."""

    def best(pairs: list[tuple], sent_us: int | None) -> str | None:
        if require_sent_at and sent_us is None:
            return None
        timely = [pair for pair in pairs if max_delay_us is None or (sent_us is not None and pair[0] <= sent_us + max_delay_us)]
        return max(timely)[1] if timely else None

    def deadline(first: tuple | None, pairs: list[tuple]) -> int:
        """When no feedback can come in time any more, in milliseconds."""
        # Feedback may wait for its message as long as a message waits for feedback.
        start_us = max(pairs)[0] if first is None else first[0] if first[1] is None else first[1]
        return (start_us + max_delay_us) // 1000 + 1

    def follow(doc_id: int, rows: list[tuple], known: tuple, out: list[tuple]) -> tuple:
        """What is known of an id after ``rows``; its changes go to ``out``."""
        old, pairs, current = known
        arrived = [(int(received), None if sent is None else int(sent), channel, text)
                   for kind, sent, received, channel, text, _, _ in rows if kind == "msg"]
        first = _first_delivery(arrived + ([old] if old else [])) if arrived or old else None
        if emit_arrivals and old is None and first:
            out.append((doc_id, "arrival", first[1], first[0], first[2], first[3], None, None, None))
        pairs = pairs + [(int(given), label) for kind, _, _, _, _, label, given in rows if kind == "fb"]
        # With a time limit a later-found first delivery may let in other labels, so they all stay.
        pairs = sorted(set(pairs)) if max_delay_us is not None else [max(pairs)] if pairs else []
        new = best(pairs, first[1]) if first else None
        if new != current or (new is not None and old != first):
            out.append((doc_id, "label", first[1], None, None, first[3], new, old[3] if old else None, current))
        return first, pairs, new

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, arrived, out = {}, defaultdict(list), []
        if state.exists:
            for doc_id, first, pairs, current in json.loads(state.get[0]):
                known[doc_id] = tuple(first) if first else None, list(map(tuple, pairs)), current
        if not state.hasTimedOut:
            for frame in frames:
                for doc_id, *row in frame["event"]:
                    arrived[None if doc_id is None else int(doc_id)].append(row)
        for doc_id, rows in arrived.items():
            known[doc_id] = follow(doc_id, rows, known.get(doc_id, (None, [], None)), out)
        deadlines = {}
        if max_delay_us is not None:
            deadlines = {doc_id: deadline(first, pairs) for doc_id, (first, pairs, _) in known.items()}
            known = {doc_id: found for doc_id, found in known.items() if deadlines[doc_id] > state.getCurrentWatermarkMs()}
        if known:
            state.update((json.dumps([(doc_id, *found) for doc_id, found in known.items()]),))
            if max_delay_us is not None:
                state.setTimeoutTimestamp(min(deadlines[doc_id] for doc_id in known))
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=["doc_id", "kind", "sent_us", "received_us", "channel",
                                             "text", "label", "prev_text", "prev_label"])

    return update


def track_labels(events: DataFrame, max_delay_us: int | None = None, require_sent_at: bool = False,
                 emit_arrivals: bool = False) -> DataFrame:
    """Current human label of each message id, as change rows.

    ``events`` are :func:`message_events` and :func:`feedback_events`
    unioned.  A message's label is its feedback label with the latest
    ``given_at``, ties to the greatest label; with ``max_delay_us`` only
    feedback given within that delay after ``sent_at`` counts, and with
    ``require_sent_at`` messages without ``sent_at`` never get a label.
    Feedback that arrives before its message waits in the state.

    A message's text is that of its first arrival, as in :func:`first_arrivals`, even if
    that delivery turns up late.  Emits ``kind = 'label'`` rows with the new and the
    previous label and text each time one of them changes; a NULL label takes the
    previous one back.  With ``max_delay_us`` the events need a watermark on ``at``, and a
    message leaves the state once the watermark has passed its last chance of feedback.  With ``emit_arrivals`` the delivery that makes a message known
    gives a ``kind = 'arrival'`` row.
    """
    fn = _label_tracker(max_delay_us, require_sent_at, emit_arrivals)
    timeout = GroupStateTimeout.NoTimeout if max_delay_us is None else GroupStateTimeout.EventTimeTimeout
    event = F.array(*[F.col(column).cast("string") for column in EVENT_COLUMNS]).alias("event")
    group = F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)).alias("group")
    packed = events.select(group, event, *([] if max_delay_us is None else ["at"]))
    return packed.groupBy("group").applyInPandasWithState(fn, LABEL_CHANGE_SCHEMA, GROUP_STATE_SCHEMA, "append", timeout)
