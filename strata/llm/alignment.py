"""Alignment of two tokenizers' ids over the same bytes, counted over a corpus.

Two tokenizers cut a text at different places. Between the places where both cut, tokens
form groups: mostly one token of each with the same bytes. Which token of the second
tokenizer has the bytes of one of the first is a property of the vocabularies, so it is
looked up in an array made once. Documents with such a pair are counted in a vector as long
as the vocabulary; only the other pairs, from irregular groups, are counted by a shuffle.

Neither tokenizer joins characters across a space or line break that follows other characters,
so a text is cut there, and a worker encodes each distinct stretch once. That holds for these
kinds of tokenizers, which is checked when the files are loaded; others encode whole texts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import text_rows, written
from strata.llm.shards import join_totals, map_shards

#: White space and what follows it, up to the next space or line break after other characters.
_STRETCH = re.compile(r"[ \n](?:[^ \n]+|(?<=\s)[ \n]+|[ \n]+\Z)*")
#: Stretches that a worker keeps from one block of texts to the next, about 150 MB.
MAX_STRETCHES = 500_000
#: Characters of the texts that are aligned at once.
BLOCK_CHARS = 2_000_000


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable Latin-1 ones for
    themselves, the other bytes in ascending order as the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Encodes texts with a byte-level BPE (A, a file of the ``tokenizers`` library) and a piece
    model (B, a file of ``sentencepiece``) and links the tokens that share bytes."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        alphabet, size = _byte_alphabet(), self.a.get_vocab_size()
        entries = [self.a.id_to_token(i) or "" for i in range(size)]
        self.a_bytes = [bytes(alphabet[c] for c in e) if all(c in alphabet for c in e) else e.encode() for e in entries]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode()
                        for i, n in enumerate(names)]
        # A byte of its own comes first, so that the piece of the same character replaces it.
        ids = sorted(range(len(names)), key=lambda i: not self.b.is_byte(i))
        by_bytes = {self.b_bytes[i]: i for i in ids if not self.b.is_control(i) and not self.b.is_unknown(i)}
        self.same = np.array([by_bytes.get(data, -1) for data in self.a_bytes], np.int64)
        split = json.loads(self.a.to_str())
        self.by_stretch = (split["normalizer"] is None and (split["pre_tokenizer"] or {}).get("type") == "ByteLevel"
                           and split["pre_tokenizer"].get("use_regex", True)
                           and not any(re.search("[^▁]▁|\n", n) for n in names))
        # Each id as text, followed by a comma, or by what ends its side of a group.
        self.a_text = np.array([[f"{i}," for i in range(size)], [f"{i}|" for i in range(size)]], object)
        self.b_text = np.array([[f"{i}," for i in range(len(names))], [f"{i};" for i in range(len(names))]], object)
        self.a_size = np.array([*map(len, self.a_bytes)])
        self.b_size = np.array([*map(len, self.b_bytes)])
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.sound = array("b")
        self.a_ids, self.a_starts = array("i"), array("q", [0])
        self.b_ids, self.b_starts = array("i"), array("q", [0])

    def _encode(self, stretches: list[str]) -> None:
        """Add the ids of new stretches, none for one whose bytes a tokenizer changes."""
        if not stretches:
            return
        found_a = self.a.encode_batch(stretches, add_special_tokens=False)
        # B puts a space before each text; before a line break it is a token of its own.
        found_b = self.b.encode([s.removeprefix(" ") for s in stretches], num_threads=1)
        for s, a, b in zip(stretches, found_a, found_b):
            a, b, data = a.ids, b if s[0] == " " else b[1:], s.encode("utf-8", "surrogatepass")
            sound = data == b"".join([self.a_bytes[i] for i in a]) == b"".join([self.b_bytes[i] for i in b])
            self.sound.append(sound)
            self.a_ids.extend(a if sound else ())
            self.b_ids.extend(b if sound else ())
            self.a_starts.append(len(self.a_ids))
            self.b_starts.append(len(self.b_ids))

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All texts' A ids in a row, tokens per text, and the same for B."""
        if len(self.numbers) > MAX_STRETCHES:
            self._forget()
        numbers, found = self.numbers, []
        for text in texts:
            parts = _STRETCH.findall(" " + text) if self.by_stretch else [" " + text]
            found.append(np.array([numbers.setdefault(s, len(numbers)) for s in parts] if text else [], np.int64))
        self._encode([*islice(numbers, len(self.sound), None)])
        sound = np.array(self.sound, bool)
        found = [f if sound[f].all() else f[:0] for f in found]
        of, lengths = np.concatenate(found), [len(f) for f in found]
        out = []
        for ids, starts in ((self.a_ids, self.a_starts), (self.b_ids, self.b_starts)):
            ids, starts = np.array(ids, np.int64), np.array(starts)
            size = starts[of + 1] - starts[of]
            before = np.concatenate([[0], np.cumsum(size)])
            out += [ids[np.repeat(starts[of] - before[:-1], size) + np.arange(before[-1])],
                    np.diff(before[np.concatenate([[0], np.cumsum(lengths)])])]
        return tuple(out)

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """Per text: A and B tokens, groups, their text, and its distinct links with occurrences."""
        a, n_a, b, n_b = self.ids(texts)
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        # Each stretch of bytes between two ends, of whichever tokenizer, is one link.
        b_at = np.searchsorted(b_ends, a_ends)
        a_last = b_ends[b_at] == a_ends
        a_at = np.searchsorted(a_ends, b_ends)
        b_last = a_ends[a_at] == b_ends
        a_doc, b_doc = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)
        n_ids = len(self.a_bytes) * len(self.b_bytes)
        links = np.sort(np.concatenate([a_doc * n_ids + a * len(self.b_bytes) + b[b_at],
                                        (b_doc * n_ids + a[a_at] * len(self.b_bytes) + b)[~b_last]]))
        first = np.flatnonzero(np.diff(links, prepend=-1))
        times = np.diff(np.append(first, len(links)))
        link_doc, links = np.divmod(links[first], n_ids)
        ends = np.searchsorted(link_doc, np.arange(len(texts) + 1))
        # The groups' text: A's tokens of a group, then B's.
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        a_before = np.append(0, np.cumsum(np.bincount(a_group)))
        b_before = np.append(0, np.cumsum(np.bincount(b_group)))
        text = np.empty(len(a) + len(b), object)
        text[np.arange(len(a)) + b_before[a_group]] = self.a_text[a_last.astype(int), a]
        text[np.arange(len(b)) + a_before[b_group + 1]] = self.b_text[b_last.astype(int), b]
        n_groups, at = np.bincount(a_doc[a_last], minlength=len(texts)), 0
        for i, n in enumerate((n_a + n_b).tolist()):
            of = slice(ends[i], ends[i + 1])
            yield int(n_a[i]), int(n_b[i]), int(n_groups[i]), "".join(text[at:at + n])[:-1], links[of], times[of]
            at += n


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """The aligner of this worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Aligner(byte_level, pieces)


def default_tokenizers() -> tuple[str, str]:
    """``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _aligned_documents(texts: DataFrame, files: tuple[str, str]) -> DataFrame:
    """Each document's token counts, groups and distinct links with their occurrences: ``same``
    holds A ids linked to the B id of the same bytes, ``pairs`` all other links as A id * size of
    B's vocabulary + B id."""
    def rows(shard: int, ids: list, texts: list[str]) -> Iterator[tuple]:
        tool = aligner(*files)
        blocks = np.cumsum([len(t) for t in texts]) // BLOCK_CHARS
        for _, block in groupby(range(len(texts)), blocks.__getitem__):
            block = [*block]
            aligned = tool.align([texts[i] for i in block])
            for i, (n_a, n_b, n_groups, groups, links, times) in zip(block, aligned):
                a, b = np.divmod(links, len(tool.b_bytes))
                same = tool.same[a] == b
                yield (shard, ids[i], n_a, n_b, n_groups, int(times.sum()),
                       hashlib.sha256(groups.encode()).hexdigest() if groups else "",
                       a[same], times[same], links[~same], times[~same])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_shards(texts, rows, f"shard bigint, doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, "
                                   "n_links bigint, groups_sha256 string, same array<int>, same_times array<int>, "
                                   "pairs array<bigint>, pair_times array<int>")


def _vector(rows: DataFrame, size: int) -> np.ndarray:
    """``n`` by ``id``, for the ids of one vocabulary."""
    out = np.zeros(size, np.int64)
    for i, n in rows.select("id", "n").toLocalIterator():
        out[i] = n
    return out


def _documents_by_id(aligned: DataFrame, size: int) -> DataFrame:
    """In how many documents each id is in ``same``; each task counts in one vector."""
    def counts(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in stream:
            total += np.bincount(batch["same"].flatten().to_numpy(zero_copy_only=False), minlength=size)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(total[ids])], names=["id", "n"])

    return aligned.select("same").mapInArrow(counts, "id int, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def align_tokenizers(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align two tokenizers over every document and weigh each link by its use in the corpus.

    A encodes a space and the text, B the text, to which it adds the space itself; strings of
    special tokens are plain text. Tokens are linked where their bytes overlap. Returns doc_id,
    n_a and n_b (tokens), n_groups, n_links, n_best (links that as many documents hold as any of
    the same A id), count_sum (documents that hold a link, summed over all links) and
    groups_sha256, of the groups written as ``a1,a2|b1;a3|b2,b3``. A null or empty text, or one
    that a tokenizer changes, has zeros and an empty digest. Repeated rows count as documents of
    their own, other columns are ignored, and an empty table gives no rows.
    """
    files = tuple(given or default for given, default in zip((byte_level, pieces), default_tokenizers()))
    tool = aligner(*files)
    size, n_pieces = len(tool.a_bytes), len(tool.b_bytes)
    aligned = written(_aligned_documents(text_rows(docs, id_col, text_col), files), "aligned")
    regular = _documents_by_id(aligned, size).transform(written, "regular-links")
    irregular = written(aligned.select(F.explode("pairs").alias("key")).groupBy("key").agg(
        F.count(F.lit(1)).alias("n")), "irregular-links")
    a_id = F.floor(F.col("key") / n_pieces).cast("int").alias("id")
    highest = irregular.select(a_id, "n").union(regular).groupBy("id").agg(F.max("n").alias("n"))
    same, best = _vector(regular, size), _vector(highest, size)

    def weigh(rows: pa.Table, totals: pa.Table) -> pa.Table:
        keys, counts = totals["key"].to_numpy(), totals["n"].to_numpy()
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]

        def sums(ids: str, times: str, count_of, a_of) -> tuple[np.ndarray, np.ndarray]:
            lists = rows[ids].combine_chunks()
            found, n = lists.flatten().to_numpy(), rows[times].combine_chunks().flatten().to_numpy().astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            count = count_of(found)
            weighed, most = np.cumsum(n * count), np.cumsum(n * (count == best[a_of(found)]))
            return tuple(np.diff(np.concatenate([[0], c])[ends]) for c in (weighed, most))

        regular_sum, regular_best = sums("same", "same_times", lambda a: same[a], lambda a: a)
        pair_sum, pair_best = sums("pairs", "pair_times", lambda p: counts[np.searchsorted(keys, p)], lambda p: p // n_pieces)
        plain = rows.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        return (plain.append_column("n_best", pa.array(regular_best + pair_best))
                .append_column("count_sum", pa.array(regular_sum + pair_sum))
                .append_column("groups_sha256", rows["groups_sha256"]))

    kind = aligned.schema["doc_id"].dataType.simpleString()
    return join_totals(aligned, F.col("pairs"), irregular, weigh,
                       f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                       "count_sum bigint, groups_sha256 string")
