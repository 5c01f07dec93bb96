"""Document fingerprints: a Merkle tree over sections, paragraphs and phrases.

A text is cut into sections at blank lines and headings, a section into paragraphs at line
ends, and a paragraph into phrases after punctuation or a few words. A phrase's digest
comes from its text, every other node's from its children's digests. Equal roots mean equal
texts; where roots differ, only branches whose digests differ are followed down.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from strata.llm.common import map_rows, text_rows

SECTION = re.compile(r"(?<=\n)(?=\n|#)")
PHRASE = re.compile(r"(?:[^\s.,;:!?|]++\s++){0,3}+[^\s.,;:!?|]*+[\s.,;:!?|]*+")
#: Phrases a worker keeps before it starts again, and the longest one kept: at most about 60 MB.
MAX_PHRASES, MAX_PHRASE_CHARS = 200_000, 100


class Node(NamedTuple):
    """A branch by content: digests and lengths of its parts, and the parts unless they are phrases."""
    digest: bytes
    length: int
    digests: list[bytes]
    lengths: list[int]
    children: list[Node]


class PhraseDigests(dict):
    """Phrase to its digest. Edited texts and copies repeat most of their phrases."""

    def __missing__(self, phrase: str) -> bytes:
        digest = hashlib.blake2b(phrase.encode(), digest_size=16).digest()
        if len(phrase) <= MAX_PHRASE_CHARS:
            if len(self) >= MAX_PHRASES:
                self.clear()
            self[phrase] = digest
        return digest


_PHRASES = PhraseDigests()


def _node(level: bytes, digests: list[bytes], lengths: list[int], children: list[Node]) -> Node:
    digest = hashlib.blake2b(level + b"".join(digests), digest_size=16).digest()
    return Node(digest, sum(lengths), digests, lengths, children)


def _parent(level: bytes, children: list[Node]) -> Node:
    return _node(level, [c.digest for c in children], [c.length for c in children], children)


def _paragraph(text: str) -> Node:
    phrases = PHRASE.findall(text)[:-1]  # the last match is the empty one at the end
    return _node(b"\1", list(map(_PHRASES.__getitem__, phrases)), list(map(len, phrases)), [])


@lru_cache(maxsize=4)
def merkle_tree(text: str) -> Node:
    """The tree of a whole text. The last few are kept, as a text is often compared with its
    neighbours in turn."""
    return _parent(b"\3", [_parent(b"\2", list(map(_paragraph, section.splitlines(keepends=True))))
                           for section in SECTION.split(text)])


def _unmatched(old: list[bytes], new: list[bytes]) -> tuple[Iterable[int], Iterable[int]]:
    """Positions in either list that are left when equal digests are paired off."""
    shared = set(old).intersection(new)
    if not shared:
        return range(len(old)), range(len(new))
    left, rest = Counter(filter(shared.__contains__, old)), []
    for i, digest in enumerate(new):
        if digest in shared and left[digest]:
            left[digest] -= 1
        else:
            rest.append(i)
    return [i for i, digest in enumerate(old) if digest not in shared or left[digest]], rest


def _changed(old: list[Node], new: list[tuple[int, Node]]) -> list[tuple[int, int]]:
    """Start and length of the phrases of ``new`` in branches that ``old`` lacks. The nodes of
    ``new`` come with their starts."""
    olds, news = _unmatched([d for n in old for d in n.digests], [d for _, n in new for d in n.digests])
    starts = [at for start, n in new for at in accumulate(n.lengths[:-1], initial=start) if n.lengths]
    parts = [c for _, n in new for c in n.children]
    if not parts:
        lengths = [length for _, n in new for length in n.lengths]
        return [(starts[i], lengths[i]) for i in news]
    before = [c for n in old for c in n.children]
    return _changed([before[i] for i in olds], [(starts[i], parts[i]) for i in news])


def changed_ranges(old: Node, new: Node) -> list[tuple[int, int]]:
    """Character ranges of the new text whose branches the old one lacks at the same level."""
    ranges: list[tuple[int, int]] = []
    for start, length in _changed([old], [(0, new)]):
        first = ranges.pop()[0] if ranges and ranges[-1][1] == start else start
        ranges.append((first, start + length))
    return ranges


def likeness(a: Node, b: Node) -> float:
    """Share of the longer text's characters in branches that both trees have: 1 for equal texts."""
    if a.digest == b.digest:
        return 1.0
    longer, other = (a, b) if a.length >= b.length else (b, a)
    return 1 - sum(length for _, length in _changed([other], [(0, longer)])) / max(longer.length, 1)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, fingerprint (the root, 32 hex digits) and the fingerprints of its sections in order.

    A null text counts as empty, repeated rows stay, and an empty table gives no rows.
    """
    def rows(cols: list) -> Iterator[tuple]:
        for doc_id, text in zip(*cols):
            root = merkle_tree(text)
            yield doc_id, root.digest.hex(), [d.hex() for d in root.digests]

    texts = text_rows(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_rows(texts, rows, f"doc_id {kind}, fingerprint string, sections array<string>")


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint each text beside an edited version and another text, and compare them.

    ``versions`` has doc_id, text, edited and other; nulls count as empty. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next (likeness
    to the edited and the other text) and changed, the edited text's ranges that are new.
    """
    def rows(cols: list) -> Iterator[tuple]:
        for doc_id, text, edited, other in zip(*cols):
            text, edited, other = text or "", edited or "", other or ""
            root, new = merkle_tree(text), merkle_tree(edited)
            yield (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                   root.digest.hex(), new.digest.hex(), likeness(root, new), likeness(root, merkle_tree(other)),
                   [{"start": a, "end": b} for a, b in changed_ranges(root, new)])

    kind = versions.schema["doc_id"].dataType.simpleString()
    return map_rows(versions.select("doc_id", "text", "edited", "other"), rows,
                    f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, "
                    "edited_fingerprint string, near_edited double, near_next double, "
                    "changed array<struct<start: int, end: int>>")
