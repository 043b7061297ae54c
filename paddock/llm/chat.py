"""Format conversations for training: turns of typed parts become one marked-up text.

A turn's parts are text, images, audio and documents.  A visitor flattens them
in order: text is escaped, every other part leaves a placeholder and an entry
in the list of attachments with the number of tokens a model will see in its
place.  The loss mask covers the assistants' text and nothing else.

Escaping is reversible: no text can contain ``<``, the first character of
every control string, so texts that look like markup do no harm.

Rows are ordered by turn, then role, then text; repeated rows are repeated
turns.  NULL text or an unknown kind of part counts as empty text, a NULL role
as an empty role, and rows without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
PATCH_PIXELS = 28
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 256

PART = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
FORMATTED = (
    "conv_id long, formatted string, loss array<struct<start: long, end: long>>, "
    "attachments array<struct<turn: long, type: string, uri: string, position: long, tokens: long>>, n_turns long, attachment_tokens long"
)
_SPELLED = {"\\": "\\\\", "<": "\\l", "\n": "\\n"}
_MEANT = {v[1]: k for k, v in _SPELLED.items()}


def escape(text: str, line: bool = False) -> str:
    """Spell out backslashes and ``<`` (and, in one-line fields, line ends)."""
    text = text.replace("\\", _SPELLED["\\"]).replace("<", _SPELLED["<"])
    return text.replace("\n", _SPELLED["\n"]) if line else text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: _MEANT[m[1]], text)


@dataclass
class Flattener:
    """Visits the parts of a conversation's turns and builds its text."""

    out: list[str] = field(default_factory=list)
    at: int = 0
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def put(self, text: str) -> None:
        self.out.append(text)
        self.at += len(text)

    def turn(self, number: int, role: str | None, parts: list[dict] | None) -> None:
        self.put(f"{TURN}{escape(role or '', line=True)}\n")
        for part in parts or []:
            visit = getattr(self, f"visit_{(part or {}).get('type')}", None)
            if visit:
                visit(number, part, role == "assistant")
        self.put(f"{END}\n")

    def visit_text(self, number: int, part: dict, learned: bool) -> None:
        start = self.at
        self.put(escape(part["text"] or ""))
        if learned and self.at > start:
            self.loss.append({"start": start, "end": self.at})

    def visit_image(self, number: int, part: dict, learned: bool) -> None:
        side = lambda pixels: math.ceil((pixels or 0) / PATCH_PIXELS)
        self.attach(number, part, side(part["width"]) * side(part["height"]))

    def visit_audio(self, number: int, part: dict, learned: bool) -> None:
        self.attach(number, part, math.ceil((part["seconds"] or 0) * TOKENS_PER_SECOND))

    def visit_document(self, number: int, part: dict, learned: bool) -> None:
        self.attach(number, part, (part["pages"] or 0) * TOKENS_PER_PAGE)

    def attach(self, number: int, part: dict, tokens: int) -> None:
        entry = {"turn": number, "type": part["type"], "uri": part["uri"], "position": self.at, "tokens": tokens}
        self.attachments.append(entry)
        self.put(PLACEHOLDERS[part["type"]])


def text_parts(rows: DataFrame) -> DataFrame:
    """Rows of plain text as rows of one text part."""
    as_part = F.from_json(F.lit("{}"), PART).withField("type", F.lit("text")).withField("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    return rows.select("conv_id", "turn", "role", F.array(as_part).alias("parts"))


def format_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``conv_id, turn, role, parts``: its text, loss mask and attachments."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), "parts")))
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(ordered.alias("turns"))

    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch.column(0), batch.column(1)):
                made = Flattener()
                turns = turns.as_py()
                for t in turns:
                    made.turn(t["turn"], t["role"], t["parts"])
                rows.append({
                    "conv_id": conv_id.as_py(), "formatted": "".join(made.out), "loss": made.loss, "attachments": made.attachments,
                    "n_turns": len(turns), "attachment_tokens": sum(a["tokens"] for a in made.attachments),
                })
            yield pa.RecordBatch.from_pylist(rows, schema=_FORMATTED)

    return grouped.mapInArrow(flatten, FORMATTED)


_FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("formatted", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("attachments", pa.list_(pa.struct([("turn", pa.int64()), ("type", pa.string()), ("uri", pa.string()), ("position", pa.int64()), ("tokens", pa.int64())]))),
    ("n_turns", pa.int64()), ("attachment_tokens", pa.int64()),
])


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn, read back from the marked-up text (placeholders left out)."""
    turns = []
    for piece in formatted.split(TURN)[1:]:
        role, content = piece.split("\n", 1)
        content = re.sub(r"<\|\w+\|>", "", content.rsplit(END, 1)[0])
        turns.append((unescape(role), unescape(content)))
    return turns


def digest(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from each formatted conversation, as counts and digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, loss in zip(*[c.to_pylist() for c in batch.columns]):
                turns = parse(text)
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
                rows.append((
                    conv_id, len(turns), _sha256("".join(f"{role}\n{content}\n" for role, content in turns)),
                    len(learned), _sha256(learned), len(text),
                ))
            columns = [pa.array(list(c), t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
