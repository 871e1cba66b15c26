"""Chat conversations as training text, with typed content parts.

A turn is a list of parts: text, image, audio or document. A visitor flattens
them in order: text is escaped, everything else becomes a numbered placeholder
with a record of what it refers to and how many tokens it will take. Each turn
gives one piece; the pieces of a conversation, joined in order, are its text.
Texts may hold the template's own control strings: they are escaped so that the
conversation can be read back exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

START, END, LINE_BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"
PART = "kind string, text string, uri string, width int, height int, seconds double, pages int"
PIECE = ("conv_id long, turn long, piece string, loss array<struct<start:int,end:int>>, "
         "attachments array<struct<number:int,kind:string,uri:string,tokens:long>>, extra_tokens long")


def escape(text: str) -> str:
    """``text`` without ``<|``: each ``<``, its backslashes and ``|`` get one backslash more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass
class PartVisitor:
    """Flattens the parts of one turn; ``visit`` calls the method named for the part's kind."""

    patch: int = 28
    audio_tokens_per_second: float = 12.5
    tokens_per_page: int = 1000
    written: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    length: int = 0
    text: str = ""

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind'] or 'text'}")(part)

    def visit_text(self, part: dict) -> None:
        # Neighbouring texts are escaped together, as a control string may begin in one and end in the next.
        self.text += part["text"] or ""

    def finish_text(self) -> None:
        if self.text:
            text, self.text = escape(self.text), ""
            self.spans.append((self.length, self.length + len(text)))
            self._write(text)

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or 0) / self.patch) for side in ("width", "height"))
        self._attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.audio_tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.tokens_per_page)

    def _attach(self, part: dict, tokens: int) -> None:
        self.finish_text()
        number = len(self.attachments)
        self.attachments.append({"number": number, "kind": part["kind"], "uri": part["uri"], "tokens": tokens})
        self._write(f"<|{part['kind']}:{number}|>")

    def _write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)


def text_part(text: Column) -> Column:
    """A plain text column as the parts of its turn."""
    values = {"kind": F.lit("text"), "text": text}
    fields = [x.split() for x in PART.split(", ")]
    return F.array(F.struct(*[values.get(n, F.lit(None)).cast(t).alias(n) for n, t in fields]))


def format_turns(turns: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One piece of training text per row of ``(conv_id, turn, role, parts)``; other columns are ignored.

    ``loss`` are the ranges of ``piece``, in characters, that a model learns from:
    the texts of ``trained_roles``, without markers and placeholders.
    ``extra_tokens`` is what the attachments take beyond the text.

    A null role or text is empty, null parts are no parts, and a part without a
    kind is text; an unknown kind is an error. Repeated rows give repeated pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for turn in batch.to_pylist():
                role = turn["role"] or ""
                head = f"{START}{escape(role).replace(chr(10), LINE_BREAK)}\n"
                visitor = PartVisitor(length=len(head))
                for part in turn["parts"] or []:
                    visitor.visit(part)
                visitor.finish_text()
                spans = visitor.spans if role in trained_roles else []
                rows.append({"conv_id": turn["conv_id"], "turn": turn["turn"],
                             "piece": "".join([head, *visitor.written, END, "\n"]),
                             "loss": [{"start": a, "end": b} for a, b in spans], "attachments": visitor.attachments,
                             "extra_tokens": sum(x["tokens"] for x in visitor.attachments)})
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    kinds = to_arrow_schema(turns.sparkSession.createDataFrame([], PIECE).schema)
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                        "parts").mapInArrow(run, PIECE)


def read_piece(piece: str) -> tuple[str, str]:
    """The role and text of a turn from its formatted piece, placeholders included."""
    role, text = piece.removeprefix(START).removesuffix(f"{END}\n").split("\n", 1)
    parts = re.split(r"(<\|\w+:\d+\|>)", text)
    return (unescape(role.replace(LINE_BREAK, "\n")),
            "".join(part if i % 2 else unescape(part) for i, part in enumerate(parts)))


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """Checks of what the formatted conversations hold, read back from the pieces.

    Per conversation: ``n_turns``, ``turns_sha256`` (of each turn's role, a line
    break, its text and a line break), ``loss_chars`` and ``loss_sha256`` (of all
    text that a model learns from) and ``formatted_chars``. Turns come in order,
    those without a number last. A digest needs its turns in order, so each
    conversation is read by one task, as a stream of which one batch is held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current: list | None = None

        def result(done: list[list]) -> pa.RecordBatch:
            digests = (2, 4)
            columns = [pa.array([x[i].hexdigest() for x in done], pa.string()) if i in digests
                       else pa.array([x[i] for x in done], pa.int64()) for i in range(len(names))]
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or current[0] != row["conv_id"]:
                    if current is not None:
                        done.append(current)
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_piece(row["piece"])
                learned = "".join(unescape(row["piece"][x["start"]:x["end"]]) for x in row["loss"])
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(row["piece"])
            yield result(done)
        if current is not None:
            yield result([current])

    in_order = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("piece")]
    return (pieces.select("conv_id", "turn", "piece", "loss").repartition("conv_id").sortWithinPartitions(*in_order)
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                             "formatted_chars long"))
