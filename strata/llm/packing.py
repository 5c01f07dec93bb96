"""Packing documents into fixed-length training sequences.

How many pieces have each length is a table of at most ``size`` rows, whatever the corpus.
Over it runs the configuration linear program of bin packing: its variables are ways to
fill one sequence, and every length must be covered by them. It is solved by multiplicative
weights: lengths covered less than others weigh more, and a knapsack dynamic program finds
the fill of the highest total weight. The fractional solution is rounded down, and what is
left goes best-fit, longest first, again by length. Spark cuts, numbers and places the pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from strata.llm.common import map_rows, text_rows, written
from strata.llm.tokens import default_tokenizer, word_ids

#: Steps of the solver: knapsack tables, fills taken from each, and the most that one fill
#: adds to a length's coverage.
PRICINGS, FILLS, STEP = 120, 64, 0.05
SCALES = (1.0, 0.5, 0.25, 0.125)

Fill = tuple[int, ...]


def knapsack(value: np.ndarray, size: int) -> np.ndarray:
    """For each room up to ``size``, a length that a best fill of it holds (0: none fits)."""
    lengths = np.flatnonzero(value > 0)
    worth, best, pick = value[lengths], np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        fits = np.searchsorted(lengths, room, side="right")
        if fits:
            totals = best[room - lengths[:fits]] + worth[:fits]
            i = fits - 1 - int(totals[::-1].argmax())  # the longest of equals
            best[room], pick[room] = totals[i], lengths[i]
    return pick


def fill_with(first: int, pick: np.ndarray, size: int) -> Fill:
    fill, room = [first], size - first
    while room and pick[room]:
        fill.append(int(pick[room]))
        room -= fill[-1]
    return tuple(sorted(fill, reverse=True))


def fractional_fills(counts: np.ndarray, size: int) -> dict[Fill, float]:
    """How often to use each fill: the covering program by multiplicative weights."""
    lengths = np.flatnonzero(counts)
    covered, uses = np.zeros(size + 1), {}
    for _ in range(PRICINGS):
        behind = lengths[covered[lengths] < 1 - 1e-9]
        if not len(behind):
            break
        value = np.zeros(size + 1)
        value[behind] = behind * (1 + np.exp(-4 * covered[behind]))
        pick = knapsack(value, size)
        order = np.lexsort((-behind, covered[behind]))
        for first in behind[order][:FILLS].tolist():
            fill = fill_with(first, pick, size)
            if sum(fill) < size:
                continue  # what leaves room is for the rounding
            kinds, times = np.unique(fill, return_counts=True)
            step = np.clip(1 - covered[kinds], 1e-3, STEP)
            amount = float((step * counts[kinds] / times).min())
            uses[fill] = uses.get(fill, 0.0) + amount
            covered[kinds] += amount * times / counts[kinds]
    return uses


def best_fit(counts: np.ndarray, size: int) -> list[tuple[Fill, int]]:
    """Best-fit decreasing over a table of counts: equal sequences are filled together."""
    open_fills: dict[int, list[tuple[Fill, int]]] = {}
    rooms: list[int] = []

    def leave(room: int, fill: Fill, times: int) -> None:
        if room not in open_fills:
            open_fills[room] = []
            insort(rooms, room)
        open_fills[room].append((fill, times))

    for length in range(size, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            room, fill, times = size, (), left
            if at < len(rooms):
                room = rooms[at]
                fill, times = open_fills[room].pop()
                if not open_fills[room]:
                    del open_fills[room], rooms[at]
            each = min(room // length, left)
            now = min(times, left // each)
            if fill and times > now:
                leave(room, fill, times - now)
            leave(room - each * length, fill + (length,) * each, now)
            left -= each * now
    return [x for fills in open_fills.values() for x in fills]


def plan_fills(counts: np.ndarray, size: int) -> list[tuple[Fill, int]]:
    """Fills and how many sequences have each; together they hold ``counts`` exactly.

    The solution is rounded at several scales, and the plan with the fewest sequences stays.
    """
    whole = [((size,), int(counts[size]))] if counts[size] else []
    rest = np.where(np.arange(size + 1) < size, counts, 0)
    uses = sorted(fractional_fills(rest, size).items(), key=lambda x: (-x[1], x[0]))
    plans = [whole + round_fills(rest, uses, scale, size) for scale in SCALES]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def round_fills(counts: np.ndarray, uses: list[tuple[Fill, float]], scale: float, size: int) -> list[tuple[Fill, int]]:
    """Each fill ``scale`` times its use, rounded down, and what is left by best fit."""
    left, plan = counts.copy(), []
    for fill, amount in uses:
        kinds, times = np.unique(fill, return_counts=True)
        n = min(int(scale * amount), int((left[kinds] // times).min()))
        if n:
            left[kinds] -= n * times
            plan.append((fill, n))
    return plan + best_fit(left, size)


def slots(plan: list[tuple[Fill, int]]) -> np.ndarray:
    """Where the pieces of each length go. Rows: length, first number among that length's
    pieces, first sequence, offset; the next pieces go to the next sequences."""
    out, used, sequence = [], {}, 0
    for fill, times in plan:
        offset = 0
        for length in fill:
            first = used.get(length, 0)
            out.append((length, first, sequence, offset))
            used[length] = first + times
            offset += length
        sequence += times
    return np.array(sorted(out), np.int64).reshape(-1, 4)


def cut_pieces(docs: DataFrame, size: int, end_id: int, tokenizer: str, with_ids: bool) -> DataFrame:
    """Token pieces of at most ``size`` ids; ``nth`` counts those of a length within a task's ``part``."""
    end = np.array([end_id], "<u4").tobytes()
    seen: Counter[int] = Counter()  # each task starts from its own empty copy

    def rows(cols: list) -> Iterator[tuple]:
        part = TaskContext.get().partitionId()
        encode = word_ids(tokenizer).encode
        for doc_id, text in zip(*cols):
            ids = encode(text) + end
            for piece, at in enumerate(range(0, len(ids), 4 * size)):
                own = ids[at:at + 4 * size]
                kept = (np.frombuffer(own, "<i4"),) if with_ids else ()
                length = len(own) // 4
                yield doc_id, piece, at // 4, length, zlib.crc32(own), part, seen[length], *kept
                seen[length] += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs, rows, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                "part int, nth bigint" + ", ids array<int>" * with_ids)


def pack(docs: DataFrame, size: int = 2048, end_id: int = 0, tokenizer: str | None = None,
         with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in as few sequences of at most ``size`` tokens as the solver finds.

    A document is its text's token ids and ``end_id``; only one longer than ``size`` is cut.
    Returns per piece doc_id, piece, start (its document's ids before it), length, ids_crc32,
    sequence_id, offset and, with ``with_ids``, ids. A null or empty text is the end id alone,
    rows that repeat an id are packed each on its own, and an empty table gives no rows.
    """
    texts = text_rows(docs, id_col, text_col)
    pieces = written(cut_pieces(texts, size, end_id, tokenizer or default_tokenizer(), with_ids), "pieces")
    parts = written(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "parts")
    counts = np.zeros(size + 1, np.int64)
    for length, n in parts.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = parts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(first, ["length", "part"]).withColumn("nth", F.col("nth") + F.col("before"))
    ids = ["ids"] * with_ids
    return place(numbered.select("doc_id", "piece", "start", "length", "ids_crc32", *ids, "nth"),
                 slots(plan_fills(counts, size)))


def place(pieces: DataFrame, table: np.ndarray) -> DataFrame:
    """Replace ``nth``, a piece's number among those of its length, by sequence_id and offset.

    ``table`` comes from :func:`slots`. Its size depends on the sequence length alone.
    """
    keys = table[:, 0] << 44 | table[:, 1]

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            nth = batch["nth"].to_numpy()
            at = np.searchsorted(keys, batch["length"].to_numpy() << 44 | nth, side="right") - 1
            batch = batch.drop_columns("nth")
            batch = batch.append_column("sequence_id", pa.array(table[at, 2] + nth - table[at, 1]))
            yield batch.append_column("offset", pa.array(table[at, 3]))

    schema = pieces.drop("nth").schema.add("sequence_id", LongType()).add("offset", LongType())
    return pieces.mapInArrow(batches, schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """One row per training sequence, from :func:`pack` with ids: sequence_id, n_tokens, its
    token ids and doc_ids, the document of each piece in order."""
    piece = F.struct("offset", "doc_id", "length", "ids")
    rows = placed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
    return rows.select("sequence_id", F.expr("aggregate(pieces.length, 0L, (a, b) -> a + b)").alias("n_tokens"),
                       F.flatten("pieces.ids").alias("ids"), F.col("pieces.doc_id").alias("doc_ids"),
                       F.col("pieces.length").alias("lengths"))
