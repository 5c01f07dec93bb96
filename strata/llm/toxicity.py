"""Toxic documents, by a learned lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words, or word beginnings, that occur in
toxic ones and hardly in others. It is kept as a trie. A Levenshtein automaton for one edit
runs over the trie, so a word is compared with all terms at once. Each hit is then judged
by the words around it: a term inside quotation marks or after a verb of reporting counts as
quoted. How much each kind of hit says is measured on the labelled documents too, and for
misspellings term by term, as short terms have more harmless neighbours than long ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import log
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import map_rows, text_rows, written

WORD = re.compile(r"\w[\w*@$!]*\w|\w")
#: Lengths of word beginnings.
STEM_LETTERS = (4, 5, 6)
#: Words that announce somebody else's words.
REPORTING = {"said", "says", "wrote", "writes", "called", "calls", "quoted", "quote", "word", "term",
             "phrase", "dit", "écrit", "mot", "sagte", "schrieb", "wort", "dijo", "escribió", "palabra"}
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
WINDOW_WORDS, WINDOW_CHARS = 4, 80
KINDS = ("plain", "misspelled", "quoted")
#: What a kind of hit is taken to say before any labelled document speaks, and how firmly.
PRIOR, PRIOR_DOCS = {"plain": 0.9, "misspelled": 0.7, "quoted": 0.25}, 4
#: Where a whole word or a beginning ends in the trie; longer than any letter.
_WORD, _BEGINNING = "word", "beginning"


def _trie(terms: Iterable[str]) -> dict:
    root: dict = {}
    for term in terms:
        node = root
        for letter in term.removesuffix("*"):
            node = node.setdefault(letter, {})
        node[_BEGINNING if term[-1:] == "*" else _WORD] = term
    return root


def _follow(node: dict, word: str, at: int, found: set[str]) -> None:
    """Add the terms that end below a trie node and agree with ``word`` from ``at`` on."""
    for letter in word[at:]:
        node = node.get(letter)
        if node is None:
            return
        if _BEGINNING in node:
            found.add(node[_BEGINNING])
    if _WORD in node:
        found.add(node[_WORD])


def _one_edit(node: dict, word: str) -> set[str]:
    """The terms that one edit makes of ``word``, or of its beginning.

    A beginning's last letter must be there: without it, any word that shares the letters
    before would do.
    """
    found: set[str] = set()
    for at in range(len(word) + 1):
        here, after = word[at:at + 1], word[at + 1:at + 2]
        _follow(node, word, at + 1, found)  # a letter too many
        for letter, below in node.items():
            if letter in (_WORD, _BEGINNING):
                continue
            if here in below or not here:
                _follow(below, word, at, found)  # a letter missing
            if here and (after in below or not after):
                _follow(below, word, at + 1, found)  # another one in its place
            if letter == after and here in below:  # two letters swapped
                if _BEGINNING in below[here]:
                    found.add(below[here][_BEGINNING])
                _follow(below[here], word, at + 2, found)
        node = node.get(here)
        if node is None:
            break
    return found


@dataclass
class Lexicon:
    """Terms (a beginning ends in ``*``), harmless words near them, and what hits say.

    ``misspelled`` has what a misspelling of a term says where that is known of the term itself.
    """
    terms: list[str]
    harmless: frozenset[str] = frozenset()
    weights: dict[str, float] = field(default_factory=lambda: dict(PRIOR))
    base: float = 0.01
    misspelled: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.trie = _trie(self.terms)
        self.known: dict[str, tuple[str, ...] | None] = {}

    def _exact(self, word: str) -> bool:
        found: set[str] = set()
        _follow(self.trie, word, 0, found)
        return bool(found)

    def near(self, word: str) -> set[str]:
        """The terms that are one edit away from ``word``."""
        return _one_edit(self.trie, word)

    def _hit(self, word: str) -> tuple[str, ...] | None:
        """The kind of hit, followed by the terms that a misspelled word may stand for."""
        if word not in self.known:
            if len(self.known) > 1_000_000:
                self.known.clear()
            if self._exact(word):
                self.known[word] = ("plain",)
            else:
                near = () if word in self.harmless else self.near(word)
                self.known[word] = ("misspelled", *sorted(near)) if near else None
        return self.known[word]

    def kind(self, word: str) -> str | None:
        hit = self._hit(word)
        return hit and hit[0]

    def hits(self, text: str) -> Counter[tuple[str, ...]]:
        """Hits in the whole text, by kind and, for misspelled words, the terms near them."""
        low, found = text.lower(), Counter()
        if not any(map(self._hit, set(WORD.findall(low)))):
            return found
        for match in WORD.finditer(low):
            if hit := self._hit(match[0]):
                found[("quoted",) if is_quoted(low, *match.span()) else hit] += 1
        return found

    def score(self, text: str) -> float:
        clean = 1 - self.base
        for (kind, *near), n in self.hits(text).items():
            says = max((self.misspelled.get(t, self.weights[kind]) for t in near), default=self.weights[kind])
            # Measured by document: more neighbours of one term say no more than the first.
            clean *= (1 - says) ** (1 if near else n)
        return 1 - clean


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the words around a term present it as somebody else's."""
    line = text.rfind("\n", 0, start) + 1
    before = text[max(line, start - WINDOW_CHARS):start]
    after = text[end:end + WINDOW_CHARS].split("\n")[0]
    opened = sum(before.count(c) for c in '"') % 2 or any(
        before.rfind(a) > before.rfind(b) for a, b in zip(OPENING[1:], CLOSING[1:]))
    return bool(opened and any(c in after for c in CLOSING)) or not REPORTING.isdisjoint(
        WORD.findall(before)[-WINDOW_WORDS:])


def _terms(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in STEM_LETTERS if len(w) > n}


def _signature(text: str) -> int:
    """Least hash of the text's word triples, which near copies nearly always share."""
    words = text.lower().encode("utf-8", "surrogatepass").split()
    return min((crc32(b" ".join(w)) for w in zip(words, words[1:], words[2:])), default=crc32(b" ".join(words)))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from learning: one in ``folds``, by a hash of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == 0


def learn_lexicon(texts: DataFrame, labels: DataFrame, max_docs: int = 6000, chance: float = 1e-6,
                  times_as_common: float = 100) -> Lexicon:
    """Learn from at most ``max_docs`` labelled documents of either class, chosen by a hash.

    ``texts`` has doc_id and text, ``labels`` has doc_id and toxic. A term needs so many toxic
    documents that, with labels dealt at random, they would be all toxic with a probability
    of at most ``chance``, and must be ``times_as_common`` among toxic documents as among others.
    All that reaches the driver comes from the chosen documents, so ``max_docs`` bounds it.
    """
    known = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.filter("toxic = 1").orderBy(order).limit(max_docs).union(
        known.filter("toxic = 0").orderBy(order).limit(max_docs))
    labelled = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    signed = map_rows(labelled, lambda cols: ((y, t, _signature(t)) for y, t in zip(*cols)),
                      "toxic int, text string, signature bigint")
    sample = written(signed.dropDuplicates(["toxic", "signature"]), "labelled").select("toxic", "text")

    def count(cols: list) -> Iterator[tuple]:
        seen = {0: Counter(), 1: Counter()}
        for toxic, text in zip(*cols):
            seen[toxic].update(_terms(text))
        for term in seen[0].keys() | seen[1].keys():
            yield term, seen[1][term], seen[0][term]

    terms = map_rows(sample, count, "term string, toxic bigint, clean bigint")
    terms = written(terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "terms")
    n_toxic, n_all = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    min_docs = max(3, log(chance) / log((n_toxic + 1) / (n_all + 2)))
    shares = F.col("toxic") / max(n_toxic, 1), F.col("clean") / max(n_all - n_toxic, 1)
    rows = terms.filter((F.col("toxic") >= min_docs) & (shares[0] >= times_as_common * shares[1])).collect()
    chosen_terms = choose_terms({r["term"]: r["toxic"] for r in rows})
    lexicon = Lexicon(chosen_terms)

    def harmless(cols: list) -> Iterator[tuple]:
        return ((w, n) for w, n in zip(*cols) if w[-1:] != "*" and lexicon.near(w))

    near = map_rows(terms.filter("clean > 0").select("term", "clean"), harmless, "term string, clean bigint")
    near_words = {r["term"]: r["clean"] for r in near.collect()}
    # Judged as if each document were new: a word that only one has seen is unknown to it.
    lexicon = Lexicon(chosen_terms, frozenset(near_words))
    lexicon.harmless = frozenset(w for w, n in near_words.items() if n > 1)

    def judge(cols: list) -> Iterator[tuple]:
        for toxic, text in zip(*cols):
            found = lexicon.hits(text)
            kind = next((k for k in KINDS if any(hit[0] == k for hit in found)), "none")
            near = {t for hit in found for t in hit[1:]} if kind == "misspelled" else ()
            for term in ("", *near):
                yield toxic, kind, term

    judged = map_rows(sample, judge, "toxic int, kind string, term string").groupBy("kind", "term").agg(
        F.sum("toxic"), F.count("toxic")).collect()
    seen = {kind: (hits, n) for kind, term, hits, n in judged if not term}
    lexicon = Lexicon(chosen_terms, frozenset(near_words))
    for kind in ("plain", "quoted"):
        lexicon.weights[kind] = _share(*seen.get(kind, (0, 0)), PRIOR[kind])
    # Not pooled: neighbours of one crowded term say nothing about misspellings of another.
    lexicon.misspelled = {term: _share(hits, n, PRIOR["misspelled"]) for _, term, hits, n in judged if term}
    hits, n = seen.get("none", (0, 0))
    lexicon.base = min(0.4, (hits + 0.01) / (n + 1))
    return lexicon


def _share(hits: int, n: int, prior: float) -> float:
    return (hits + prior * PRIOR_DOCS) / (n + PRIOR_DOCS)


def choose_terms(counts: dict[str, int]) -> list[str]:
    """Terms of a lexicon from candidates and their toxic documents: whole words, and a
    beginning besides its words where it occurs in half as many documents again.
    A shorter beginning must add a twentieth to a longer one. Words stay next to their
    beginning because a misspelling is told more surely by the whole word."""
    most: Counter[str] = Counter()
    for term, n in counts.items():
        letters, least = (term[:-1], 1.05 * n) if term[-1] == "*" else (term, 1.5 * n)
        for size in STEM_LETTERS:
            if len(letters) > size or len(letters) == size and term[-1] != "*":
                most[letters[:size] + "*"] = max(most[letters[:size] + "*"], least)
    chosen: list[str] = []
    for term in sorted(counts, key=lambda t: (-counts[t], -len(t), t)):
        if term[-1] != "*":
            chosen.append(term)
            continue
        covered = any(term[:size] + "*" in chosen for size in STEM_LETTERS if len(term) > size)
        longer = any(c.startswith(term[:-1]) for c in chosen)
        if not covered and not longer and counts[term] >= most[term]:
            chosen.append(term)
    return chosen


def toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 if the score is at least 0.5).

    Only the text is scored. Empty and null texts get the lexicon's base score, repeated rows
    equal scores, and an empty table gives no rows.
    """
    texts = text_rows(docs, id_col, text_col)

    def rows(cols: list) -> Iterator[tuple]:
        return ((doc_id, lexicon.score(text)) for doc_id, text in zip(*cols))

    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = map_rows(texts, rows, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more; all columns as they were."""
    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            yield batch.filter(pa.array([lexicon.score(t or "") < 0.5 for t in texts], pa.bool_()))

    return docs.mapInArrow(batches, docs.schema)
