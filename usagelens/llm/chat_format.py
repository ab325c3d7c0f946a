"""Convert records of different layouts into chat turns and format them with one template."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.storage import as_text, with_long_ids

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"
# Records with these field paths hold these turns. A turn is a role, or the path of one, and the
# path of its text; "[]" in a path stands for every element of a list.
LAYOUTS: dict[tuple[str, ...], tuple[tuple[str, str], ...]] = {
    ("role", "text"): (("$role", "text"),),
    ("role",): (("$role", "text"),),
    ("text",): (("$role", "text"),),
    (): (("$role", "text"),),
    ("content", "role"): (("$role", "content"),),
    ("messages[].content", "messages[].role"): (("$messages[].role", "messages[].content"),),
    ("conversations[].from", "conversations[].value"): (
        ("$conversations[].from", "conversations[].value"),),
    ("prompt", "response"): (("user", "prompt"), (ASSISTANT, "response")),
    ("completion", "prompt"): (("user", "prompt"), (ASSISTANT, "completion")),
    ("instruction", "output"): (("user", "instruction"), (ASSISTANT, "output")),
    ("input", "instruction", "output"): (("system", "instruction"), ("user", "input"),
                                         (ASSISTANT, "output")),
}
ROLE_NAMES = {"human": "user", "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)


def fingerprint(paths: tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()[:16]


_BY_FINGERPRINT = {fingerprint(tuple(sorted(paths))): turns for paths, turns in LAYOUTS.items()}


def field_paths(value: Any, path: str = "", filled: bool = False) -> set[str]:
    """Paths of all fields, or of the ``filled`` ones, whatever the order and number of elements.

    A list without any fields in its elements counts as an empty field itself.
    """
    if isinstance(value, dict):
        return {p for key, inner in value.items()
                for p in field_paths(inner, f"{path}.{key}" if path else key, filled)}
    empty = {path} if path and not filled else set()
    if isinstance(value, list):
        return {p for inner in value if inner is not None
                for p in field_paths(inner, f"{path}[]", filled)} or empty
    return {path} if value is not None and path else empty


def _layout(record: dict[str, Any]) -> tuple[tuple[str, str], ...] | None:
    """The turns of the layout with exactly the record's fields. If there is none, those of the
    largest layout whose fields the record has, as long as all others are null."""
    paths, filled = field_paths(record), field_paths(record, filled=True)
    if turns := _BY_FINGERPRINT.get(fingerprint(tuple(sorted(paths)))):
        return turns
    fitting = [layout for layout in LAYOUTS if filled <= set(layout)
               and all(path in paths or path.partition("[]")[0] in paths for path in layout)]
    return LAYOUTS[max(fitting, key=len)] if fitting else None


def _values(record: Any, path: str) -> list[Any]:
    found = [record]
    for name in path.split("."):
        many = name.endswith("[]")
        found = [value.get(name.removesuffix("[]")) if isinstance(value, dict) else None
                 for value in found]
        if many:
            found = [element for value in found for element in value or []]
    return found


def turns_of(record: dict[str, Any]) -> list[tuple[str, str]]:
    """Role and text of each turn of a record, by the mapping that its layout selects.

    Null texts and roles are empty. A record of an unknown layout raises an error that names
    its fields, because guessing could train on the wrong side.
    """
    layout = _layout(record)
    if layout is None:
        fields = ", ".join(sorted(field_paths(record)))
        raise ValueError(f"no mapping for records with the fields {fields}")
    turns: list[tuple[str, str]] = []
    for role, path in layout:
        texts = ["" if text is None else str(text) for text in _values(record, path)]
        roles = _values(record, role[1:]) if role.startswith("$") else [role] * len(texts)
        turns += [(ROLE_NAMES.get(r, r or ""), text) for r, text in zip(roles, texts)]
    return turns


def escape(text: str) -> str:
    """Put a backslash into anything that could be read as part of a control string."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The turns as one text, and the ranges of it that count for the loss: assistant texts."""
    parts, mask, length = [], [], 0
    for role, text in turns:
        head, body = f"{START}{_escape_role(role)}\n", escape(text)
        if role == ASSISTANT:
            mask.append((length + len(head), length + len(head) + len(body)))
        parts.append(f"{head}{body}{END}\n")
        length += len(parts[-1])
    return "".join(parts), mask


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The inverse of :func:`format_turns`."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        made = [format_turns(turns_of(json.loads(record))) for record in batch["record"]]
        yield pd.DataFrame({"conv_id": batch["conv_id"], "turn": batch["turn"],
                            "formatted": [text for text, _ in made],
                            "loss_spans": [[{"start": a, "end": b} for a, b in mask]
                                           for _, mask in made]})


def format_records(records: DataFrame) -> DataFrame:
    """Format JSON ``record`` columns of any known layout: ``conv_id, turn, formatted, loss_spans``.

    A record may be a whole conversation or one turn of it. The text of a conversation is that of
    its records in the order of ``turn``. Spans count code points from the start of the record.
    """
    ids = "conv_id", "turn"
    return with_long_ids(records.select(*map(as_text, ids), "record").mapInPandas(
        _formatted, "conv_id string, turn string, formatted string, "
        "loss_spans array<struct<start long, end long>>"), *ids)


class _Digest:
    """Running digests of one conversation, so that its length doesn't matter for memory."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, spans: Any) -> None:
        self.formatted_chars += len(formatted)
        for role, text in parse_turns(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
        for span in spans:
            text = unescape(formatted[span["start"]:span["end"]])
            self.loss_chars += len(text)
            self.loss.update(text.encode("utf-8", "surrogatepass"))

    def row(self, conv_id: Any) -> tuple:
        return (conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.formatted_chars)


def _digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current: tuple[Any, _Digest] | None = None
    for batch in batches:
        rows = []
        for conv_id, formatted, spans in zip(batch["conv_id"], batch["formatted"], batch["loss_spans"]):
            if current is None or current[0] != conv_id:
                if current:
                    rows.append(current[1].row(current[0]))
                current = conv_id, _Digest()
            current[1].add(formatted, spans)
        yield pd.DataFrame(rows, columns=columns)
    if current:
        yield pd.DataFrame([current[1].row(current[0])], columns=columns)


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Format conversations that are stored as rows by turn, and read them back.

    ``turns`` has ``conv_id, turn, role, text``; further columns are ignored. Returns ``conv_id,
    n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars`` per conversation. Null
    texts and roles are empty, null turns come first, and repeated turns count each time, in the
    order of role and text. Rows without ``conv_id`` form one conversation.
    """
    records = turns.select("conv_id", "turn", F.to_json(F.struct("role", "text")).alias("record"))
    formatted = format_records(records).repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "formatted")
    return with_long_ids(formatted.select(as_text("conv_id"), "formatted", "loss_spans").mapInPandas(
        _digested, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long"), "conv_id")
