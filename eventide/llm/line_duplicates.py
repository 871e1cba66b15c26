r"""Repeated passages, found by overlapping windows of three lines.

Texts are cut into lines, and lines after each sentence, so that a passage is
found wherever it stands in a line. Sentences of more than ten words are cut
further, before the word with the smallest hash of any eight in a row: equal
passages are cut alike whatever stands around them, and one of more than 50 words
always holds three whole pieces. All pieces are called lines here. Every window of three consecutive lines is
hashed. Where a window occurs more than once in the corpus, all occurrences but
the first lose their lines; a line that several windows cover goes once.

Most windows occur once. A first reading only finds out which hashes repeat, and keeps
that in a bit filter of fixed size; a second one joins the windows that the filter lets
through. What it lets through wrongly falls out in the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.hashing import (MULTIPLIERS, NOT_SPACE, Words, flag_places, flag_table, flagged, mix, pack_flags, signed,
                                  text_slices)
from eventide.llm.scratch import materialize, passing_folder

# After a line end, and after a sentence end with its space.
LINE_START = r"(?<=\n|[.!?] )"
LONG_SENTENCE = 10
WORDS_PER_CUT = 8
# A run within one or two sentences counts from 20 words on: a passage of more than 50 always gives as many.
LONG_RUN = r"(?:\S++\s++){19}\S"
NO_ID = (1 << 63) - 1
CHARS_PER_RANGE = 1 << 26
SENTENCE_END = np.zeros(256, dtype=bool)
SENTENCE_END[[*b".!?"]] = True


class Lines:
    """The lines of a run of texts, and their windows of three.

    ``windows`` are hashes; window ``i`` stands in text ``row[i]`` from its line ``at[i]`` on,
    and covers the characters from ``begin[i]`` to before ``end[i]`` there. Case of A-Z and
    white space do not count. A line takes the white space after it along.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        words = Words(data, offsets, NOT_SPACE)
        rows, n = words.row_of_word(), len(words.hashes)
        self.windows = np.zeros(0, np.uint64)
        self.row = self.at = self.begin = self.end = np.zeros(0, np.int64)
        if not n:
            return
        newlines = np.flatnonzero(data == 0x0A)
        after_newline = np.concatenate([[0], newlines + 1])[np.searchsorted(newlines, words.starts)]
        previous_end = np.concatenate([[0], words.ends[:-1]])
        fresh = np.diff(rows, prepend=-1) > 0
        own_line = after_newline > previous_end
        first = fresh | own_line
        first[1:] |= SENTENCE_END[data[words.ends[:-1] - 1]] & (data[np.minimum(words.ends[:-1], len(data) - 1)] == 0x20)
        first = self._cut_long(first, words.hashes)

        starts = np.flatnonzero(first)
        place = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
        lines = mix(np.add.reduceat(words.hashes * MULTIPLIERS[place % len(MULTIPLIERS)], starts))
        line_row = rows[starts]
        begins = np.where(fresh[starts], offsets[line_row], np.where(own_line[starts], after_newline[starts], words.starts[starts]))
        ends = np.append(begins[1:], len(data))
        last = np.append(np.diff(line_row) > 0, True)
        ends[last] = offsets[line_row[last] + 1]

        whole = np.flatnonzero(line_row[2:] == line_row[:-2]) if len(lines) > 2 else np.zeros(0, np.int64)
        self.windows = mix(lines[whole] * MULTIPLIERS[0] + lines[whole + 1] * MULTIPLIERS[1] + lines[whole + 2] * MULTIPLIERS[2])
        self.row = line_row[whole]
        self.at = whole - np.searchsorted(line_row, self.row)
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        self.begin = characters[begins[whole]] - characters[offsets[self.row]]
        self.end = characters[ends[whole + 2]] - characters[offsets[self.row]]

    @staticmethod
    def _cut_long(first: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """``first`` with the cuts inside long sentences."""
        n, starts = len(hashes), np.flatnonzero(first)
        if n < WORDS_PER_CUT:
            return first
        lengths = np.diff(np.append(starts, n))
        left = np.repeat(starts + lengths, lengths) - np.arange(n)
        inside = (np.repeat(lengths, lengths) > LONG_SENTENCE) & (left >= WORDS_PER_CUT)
        places = np.uint64((1 << 30) - 1)
        least = (hashes & ~places) | np.arange(n, dtype=np.uint64)
        for step in (1, 2, 4):
            least = np.minimum(least[:-step], least[step:])
        first = first.copy()
        first[(least[inside[:len(least)]] & places).astype(np.int64)] = True
        return first


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The passages that repeat earlier ones, ``(id, text_hash, runs)``, one row per text that has any.

    Runs are ``(begin, end)`` character positions, in order, and join all repeated
    windows that touch or overlap. The first occurrence of a window is the one
    with the smallest id (none comes last), then the smallest position.
    """
    texts = docs.select(*_key(docs, id_col, text_col), F.col(text_col).cast("string").alias("text"))
    # Equal rows give equal places, which count once: neither is a repeat of the other.
    place = F.struct("id", "text_hash", "at")
    with passing_folder(docs.sparkSession, "repeated_passages") as folder:
        windows = materialize(_windows(texts, _repeated_hashes(texts)), "windows", within=folder)
        common = materialize(windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                             .where("first != last").select("window", "first"), "common", within=folder)
        later = windows.join(common, "window").where(place != F.col("first"))
        places = later.groupBy("id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("at", "begin", "end"))).alias("at"))
        return materialize(places.select("id", "text_hash", F.expr("""zip_with(
            filter(at, (x, i) -> i = 0 or x.at > at[i - 1].at + 3),
            filter(at, (x, i) -> i = size(at) - 1 or at[i + 1].at > x.at + 3),
            (x, y) -> struct(x.begin as begin, y.end as end))""").alias("runs")), "passage_runs")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 40, keep_emptied: bool = True, min_left: float = 0.0) -> DataFrame:
    """``docs`` without the lines that repeat an earlier passage, all columns kept.

    A repeated run of fewer than ``min_chars`` characters stays, and so does one of
    fewer than 20 words that does not reach over three lines or sentences, as short
    phrases repeat by chance. White space counts as one character between words.
    Of a passage that begins or ends within a long sentence, up to 15 words may
    stay at that end.

    A text that is wholly repeated becomes empty, or its row goes if
    ``keep_emptied`` is false. So does a row with less than ``min_left`` of its characters
    left: what remains of a near copy are scraps around its edits. Null stays null, and a text of fewer than three
    lines stays as it is. Rows that are equal in id and text are one document: they
    are cut alike, and do not count as repeats of each other.
    """
    repeats = repeated_passages(docs, id_col, text_col).select(F.struct("*").alias("__repeats"))
    key = _key(docs, id_col, text_col)
    cut = docs.join(repeats, (key[0] == F.col("__repeats.id")) & (key[1] == F.col("__repeats.text_hash")), "left")
    part = F.col(text_col).cast("string")
    long_runs = F.filter("__repeats.runs", lambda r: _let(F.substr(part, r["begin"] + 1, r["end"] - r["begin"]),
                                                          lambda x: _long_enough(x, min_chars)))
    cut = cut.withColumn("__runs", F.explode(F.array(long_runs)))
    between = F.zip_with(F.concat(F.array(F.lit(0)), F.col("__runs.end")), F.concat(F.col("__runs.begin"), F.array(F.length(part))),
                         lambda begin, end: F.substr(part, begin + 1, end - begin))
    has_runs = F.coalesce(F.size("__runs") > 0, F.lit(False))
    cut = cut.withColumn("__length", F.length(part)).withColumn("__cut", has_runs).withColumn(
        text_col, F.when(has_runs, F.array_join(between, "")).otherwise(F.col(text_col)))
    if not keep_emptied:
        something = F.trim(F.col(text_col), F.lit(" \t\r\n")) != ""
        cut = cut.where(~F.col("__cut") | (something & (F.length(text_col) >= min_left * F.col("__length"))))
    return cut.select(*docs.columns)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its remaining text, ``(doc_id, text, n_chars_removed)``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", F.length("text").alias("n"))
    return drop_repeated_lines(docs).select(
        "doc_id", "text", (F.coalesce("n", F.lit(0)) - F.coalesce(F.length("text"), F.lit(0))).alias("n_chars_removed"))


def _repeated_hashes(texts: DataFrame) -> np.ndarray:
    """Flags for the window hashes that occur more than once, for :func:`eventide.llm.hashing.flagged`.

    Hashes travel in packs, one row for each range of hashes; there are as many ranges
    as keep each to about ``CHARS_PER_RANGE`` characters of text.
    """
    ranges = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARS_PER_RANGE + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Lines(data, offsets).windows for _, data, offsets in text_slices(batch.column(0))]
            hashes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            hashes = np.repeat(hashes, np.minimum(counts, 2))
            of = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            at = np.flatnonzero(np.diff(of, prepend=-1))
            packs = [part.tobytes() for part in np.split(hashes, at[1:])] if len(at) else []
            yield pa.RecordBatch.from_arrays([pa.array(of[at]), pa.array(packs, pa.binary())], names=["range", "hashes"])

    def merge(table: pa.Table) -> pa.Table:
        hashes = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("hashes")]))
        words, bits = pack_flags(flag_places(np.unique(hashes[1:][hashes[1:] == hashes[:-1]])))
        return pa.table({"word": words, "bits": bits})

    flags = (texts.select("text").mapInArrow(pack, "range long, hashes binary").groupBy("range")
             .applyInArrow(merge, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    return flag_table(flags["word"].to_numpy(), flags["bits"].to_numpy())


def _windows(texts: DataFrame, flags: np.ndarray) -> DataFrame:
    """``(id, text_hash, window, at, begin, end)`` of the windows whose hash may repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(2)):
                lines = Lines(data, offsets)
                some = flagged(flags, lines.windows)
                keys = [batch.column(i).take(pa.array(first + lines.row[some])) for i in (0, 1)]
                places = [pa.array(x[some].astype(np.int32)) for x in (lines.at, lines.begin, lines.end)]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(signed(lines.windows[some])), *places],
                                                 names=["id", "text_hash", "window", "at", "begin", "end"])

    return texts.mapInArrow(run, "id long, text_hash int, window long, at int, begin int, end int")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _long_enough(text: Column, min_chars: int) -> Column:
    """Whether a repeated run is more than a phrase."""
    return (F.length(F.trim(F.regexp_replace(text, r"\s+", " "))) >= min_chars) & (
        (F.size(F.split(text, LINE_START)) >= 3) | text.rlike(LONG_RUN))


def _key(docs: DataFrame, id_col: str, text_col: str) -> list[Column]:
    """What tells texts apart: the id, and a text hash for rows that share an id."""
    return [F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)).alias("id"), F.hash(docs[text_col]).alias("text_hash")]
