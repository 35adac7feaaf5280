"""Conversations rebuilt from an event log and rendered as training text.

A chat service logs what happens, not what was said in the end: streamed
deltas, edits and regenerations. The log is partitioned by conversation and
sorted by sequence number, and one pass folds it into final messages, which are
written in a template with the spans that a model is trained on.

Events have the columns ``conv_id``, ``seq``, ``message`` (a number within the
conversation), ``kind``, ``role`` and ``text``:

* ``delta`` appends its text to the message and opens it if need be;
* ``edit`` puts its text in the place of the message's;
* ``regenerate`` empties the message and removes all later ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ship_package

#: What stands before and after the text of a turn, by role.
TURNS = {
    "system": ("<s>[SYS]", "[/SYS]</s>"),
    "user": ("<s>[INST] ", " [/INST]</s>"),
    "assistant": ("<s>", "</s>"),
}
#: The same for any other role; the role's name is escaped as a text is.
OTHER_TURN = ("<s>[ROLE]{role}[/ROLE]", "</s>")
#: The role whose texts a model is trained on.
TRAINED_ROLE = "assistant"

#: A control string, or one already escaped, up to where the backslash goes.
_CONTROL = re.compile(r"([<\[])(\\*)(?=/?s>|/?(?:SYS|INST|ROLE)\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=/?s>|/?(?:SYS|INST|ROLE)\])")
_TURN = re.compile(
    r"<s>(?:\[SYS\](?P<system>.*?)\[/SYS\]|\[INST\] (?P<user>.*?) \[/INST\]"
    r"|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<other>.*?)|(?P<assistant>.*?))</s>",
    re.DOTALL,
)


def escape(text: str) -> str:
    """``text`` with a backslash inside every control string of the template."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def render(messages: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation in the template, and the spans (start, end) in code
    points of the texts that a model is trained on."""
    parts, spans, size = [], [], 0
    for role, text in messages:
        before, after = TURNS.get(role) or (OTHER_TURN[0].format(role=escape(role)), OTHER_TURN[1])
        escaped = escape(text)
        if role == TRAINED_ROLE:
            spans.append((size + len(before), size + len(before) + len(escaped)))
        parts += [before, escaped, after]
        size += len(before) + len(escaped) + len(after)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The messages (role, text) that ``render`` was given."""
    found = []
    for turn in _TURN.finditer(formatted):
        if turn["other"] is not None:
            found.append((unescape(turn["role"]), unescape(turn["other"])))
        else:
            role = next(role for role in TURNS if turn[role] is not None)
            found.append((role, unescape(turn[role])))
    return found


def apply_event(messages: dict[int, list], message: int, kind: str, role: str, text: str) -> None:
    """Fold one event into the messages so far, by number: role and parts."""
    if kind == "regenerate":
        for later in [number for number in messages if number > message]:
            del messages[later]
        messages[message] = [role, []]
    elif kind == "edit":
        messages[message] = [role, [text]]
    elif kind == "delta":
        messages.setdefault(message, [role, []])[1].append(text)
    else:
        raise ValueError(f"unknown kind of event: {kind!r}")


FORMATTED = "conv_id {kind}, n_turns long, formatted string, loss_spans array<struct<start:long,end:long>>"


def format_conversations(events: DataFrame) -> DataFrame:
    """Every conversation of the log as ``conv_id``, ``n_turns``,
    ``formatted`` and ``loss_spans``.

    An event delivered twice (equal ``conv_id`` and ``seq``) counts once.
    NULL texts and roles are empty, a NULL kind is a ``delta``, a NULL message
    number is 0, and rows with a NULL ``conv_id`` form one conversation. Other
    columns are ignored. A task reads its sorted events as a stream and holds
    the messages of one conversation at a time.
    """
    spark = events.sparkSession
    ship_package(spark)
    ordered = (
        events.select("conv_id", "seq", "message", "kind", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "seq", "message", "kind", "role", "text")
    )

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, done, size = None, [], 0
        current, last, messages = None, None, {}

        def closed() -> tuple:
            final = [(role, "".join(parts)) for _, (role, parts) in sorted(messages.items())]
            formatted, spans = render(final)
            return current[0], len(final), formatted, [{"start": a, "end": b} for a, b in spans]

        def flushed() -> pa.RecordBatch:
            kinds = [schema, pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            columns = [pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "n_turns", "formatted", "loss_spans"])

        for batch in batches:
            schema = batch.column(0).type
            for conv_id, seq, message, kind, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current != (conv_id,):
                    if current:
                        done.append(closed())
                        size += len(done[-1][2])
                    if size > 1 << 22:
                        yield flushed()
                        done, size = [], 0
                    current, last, messages = (conv_id,), None, {}
                if seq is None or seq != last:
                    apply_event(messages, message or 0, kind or "delta", role or "", text or "")
                last = seq
        if current:
            done.append(closed())
            yield flushed()

    return ordered.mapInArrow(fold, FORMATTED.format(kind=events.schema["conv_id"].dataType.simpleString()))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what ``format_conversations`` wrote, read back from its
    output: of all turns, and of the texts under the loss spans."""
    import hashlib

    ship_package(formatted.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns = parse(text)
                trained = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                said = "".join(f"{role}\n{said}\n" for role, said in turns)
                hashes = [hashlib.sha256(x.encode()).hexdigest() for x in (said, trained)]
                rows.append((len(turns), hashes[0], len(trained), hashes[1], len(text)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        digest,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
