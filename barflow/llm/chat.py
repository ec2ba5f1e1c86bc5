"""Chat formatting: records of many layouts as one marked-up text with a loss mask.

The set of nested field paths of a record is its fingerprint. A fingerprint selects
one declarative layout, which says where the turns are. Turns are then rendered
with control marks; marks that a text itself contains are escaped so that the
original text can be read back exactly. A conversation is the rendered turns in
order; it stays one row per turn, so its length has no limit.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.columns import map_rows

START, END = "<|im_start|>", "<|im_end|>\n"
#: Roles whose texts a model learns to write.
LEARNED_ROLES = ("assistant",)


@dataclass(frozen=True)
class Layout:
    """Where records of one kind keep their turns.

    ``turns`` lists ``(role, text path)``; a role that starts with ``@`` is itself a
    path. With ``each`` the paths are relative to the items of that list.
    """
    turns: tuple[tuple[str, str], ...]
    each: str = ""

    def paths(self) -> set[str]:
        prefix = f"{self.each}[]." if self.each else ""
        return {prefix + p for role, text in self.turns for p in ((role[1:], text) if role[0] == "@" else (text,))}


#: More specific layouts first: the first whose paths a record has is used.
LAYOUTS = (
    Layout((("@role", "content"),), each="messages"),
    Layout((("@from", "value"),), each="conversations"),
    Layout((("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout((("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout((("user", "instruction"), ("assistant", "output"))),
    Layout((("user", "prompt"), ("assistant", "completion"))),
    Layout((("user", "prompt"), ("assistant", "response"))),
    Layout((("user", "question"), ("assistant", "answer"))),
    Layout((("@role", "text"),)),
)
_ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value, at: str = "") -> set[str]:
    """Paths of all leaves; list items share one path (``messages[].role``)."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return {at}


class LayoutTable:
    """Layouts by fingerprint; each new fingerprint is matched once."""

    def __init__(self, layouts: tuple[Layout, ...] = LAYOUTS):
        self.layouts, self.known = layouts, {}

    def turns(self, record) -> list[tuple[str, str]]:
        """``(role, text)`` of a parsed record; none where no layout fits."""
        paths = field_paths(record)
        key = hashlib.sha256("\n".join(sorted(paths)).encode("utf-8", "replace")).digest()
        if key not in self.known:
            self.known[key] = next((x for x in self.layouts if x.paths() <= paths), None)
        if (layout := self.known[key]) is None:
            return []
        found = []
        for item in record[layout.each] if layout.each else [record]:
            for role, text in layout.turns:
                name = item.get(role[1:]) if role[0] == "@" else role
                if role[0] == "@" or item.get(text):  # an optional input may be empty
                    found.append((_ROLE_NAMES.get(name, name) or "", _as_text(item.get(text))))
        return found


def _as_text(value) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def _parsed(record: str | None):
    try:
        return json.loads(record) if record else {}
    except ValueError:
        return {}


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Turns of JSON records: ``conv_id``, ``turn``, ``part``, ``role``, ``text``.

    ``records`` holds ``conv_id``, ``turn`` (place of the record in its conversation)
    and ``record``. ``part`` numbers the turns of one record. Records that are null,
    broken or of an unknown layout have no turns; null texts and roles are empty.
    """

    def start():
        table = LayoutTable(layouts)

        def convert(conv_ids, turns, texts):
            rows = [(conv, turn, part, *found) for conv, turn, text in zip(*(c.to_pylist() for c in (conv_ids, turns, texts)))
                    for part, found in enumerate(table.turns(_parsed(text)))]
            return list(zip(*rows)) or [[]] * 5

        return convert

    return map_rows(records, ["conv_id", "turn", "record"],
                    "conv_id bigint, turn bigint, part int, role string, text string", start)


def escape(text: Column) -> Column:
    """Text in which no control mark can begin: each ``<|`` gets a second bar."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``formatted`` and the loss mask ``learn_from``, ``learn_to``
    (positions in ``formatted``; equal where nothing is learned)."""
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<|n")), F.lit("\n"))
    body = escape(F.col("text"))
    begin = F.length(head)
    return turns.withColumn("formatted", F.concat(head, body, F.lit(END))).withColumn("learn_from", begin) \
        .withColumn("learn_to", F.when(F.col("role").isin(*LEARNED_ROLES), begin + F.length(body)).otherwise(begin))


_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*)" + re.escape(END), re.DOTALL)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and original text of one rendered turn."""
    role, text = _TURN.fullmatch(formatted).groups()
    return role.replace("<|n", "\n").replace("<||", "<|"), text.replace("<||", "<|")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turns, learned text and size of each conversation of ``format_turns``.

    Rows are hashed one after another in the order of their turns (equal ones by
    part, then text), so a conversation of any length needs no memory.
    """

    def digest(batches):
        conv, made = None, None

        def row():
            n, turns, loss, loss_chars, chars = made
            return conv[0], n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        def frame(rows):
            import pandas as pd
            return pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                               "formatted_chars"])

        for batch in batches:
            rows = []
            for key, text, a, b in zip(batch["conv_id"], batch["formatted"], batch["learn_from"], batch["learn_to"]):
                if conv != (key,):
                    rows += [row()] if conv else []
                    conv, made = (key,), [0, hashlib.sha256(), hashlib.sha256(), 0, 0]
                role, original = read_turn(text)
                learned = text[a:b].replace("<||", "<|")
                made[0] += 1
                made[1].update(f"{role}\n{original}\n".encode())
                made[2].update(learned.encode())
                made[3] += len(learned)
                made[4] += len(text)
            yield frame(rows)
        if conv:
            yield frame([row()])

    return formatted.select("conv_id", "turn", "part", "formatted", "learn_from", "learn_to") \
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "formatted") \
        .mapInPandas(digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                             "loss_sha256 string, formatted_chars bigint")


def formatted_conversations(conversations: DataFrame, path: str) -> DataFrame:
    """Write ``conversations`` (one row per turn: ``conv_id``, ``turn``, ``role``,
    ``text``) as chat text to ``path``, read it back and sum it up."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    records = conversations.select("conv_id", "turn", record.alias("record"))
    format_turns(canonical_turns(records)).select(
        "conv_id", "turn", "part", "formatted", "learn_from", "learn_to").write.parquet(path)
    return conversation_digests(conversations.sparkSession.read.parquet(path))
