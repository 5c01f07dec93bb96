"""Ranked lexical search by the Best Position Algorithm over impact lists.

The index holds, for each shard of documents, a posting list for each of its terms. To rank
documents for a query, a shard's lists are ordered by impact, the score that a term gives a
document, and read from the top, all at once. Each document that turns up is looked up in the
query's other lists, which gives its whole score and its positions there. A list's best position
is the end of its unbroken run of positions seen either way; whatever is unseen lies beyond it
in every list, so it scores no more than the impacts next to the best positions add up to.
Reading stops when that bound is strictly below the k-th score, as an equal one could still win
by its id. Each shard's best k then compete for the best k of all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import map_rows, text_rows, written
from strata.llm.shards import map_shards

#: ASCII bytes that are neither digits nor letters part terms; A to Z become lower case.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Entries read from the top of every list before the first bound is drawn; then twice as many.
FIRST_DEPTH = 32
#: Queries that meet a shard's lists in one task.
QUERY_BLOCK = 1_000
_NO_TERM = b""


def terms_of(text: str) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters in UTF-8, with A to Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of ``docs``, written to the shared folder.

    One row per shard and term: shard, term, rows (positions of the documents that hold it, in
    ascending id order within the shard), counts (how often each does), held (how many do) and
    total. The row of the empty term lists all documents, with their ids and numbers of terms.
    """
    def rows(shard: int, ids: list, texts: list[str]) -> Iterator[tuple]:
        numbers, terms, counts, sizes = {}, [], [], []
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i]))
        for i in order:
            found = Counter(terms_of(texts[i]))
            terms.append(np.array([numbers.setdefault(t, len(numbers)) for t in found], np.int32))
            counts.append(np.fromiter(found.values(), np.int32, len(found)))
            sizes.append(int(counts[-1].sum()))
        yield (shard, _NO_TERM, range(len(ids)), sizes, sum(n > 0 for n in sizes), sum(sizes), [ids[i] for i in order])
        at = np.repeat(np.arange(len(ids), dtype=np.int32), [len(t) for t in terms])
        term, count = np.concatenate(terms), np.concatenate(counts)
        by_term = np.argsort(term, kind="stable")
        ends = np.cumsum(np.bincount(term, minlength=len(numbers)))
        at, count = at[by_term], count[by_term]
        for t, start, end in zip(numbers, np.append(0, ends), ends):
            yield shard, t, at[start:end], count[start:end], int(end - start), int(count[start:end].sum()), None

    texts = text_rows(docs, id_col, text_col)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return written(map_shards(texts, rows, "shard bigint, term binary, rows array<int>, counts array<int>, "
                                           f"held bigint, total bigint, ids array<{kind}>"), "search-index")


def _asked_terms(queries: DataFrame) -> DataFrame:
    """Per term and block of queries, which of them ask for it and how often. The empty term,
    which gives a block the documents' lengths, is asked for once by each."""
    def rows(cols: list) -> Iterator[tuple]:
        for query, text in zip(*cols):
            for term, times in (Counter(terms_of(text)) | {_NO_TERM: 1}).items():
                yield query, term, times

    kind = queries.schema["doc_id"].dataType.simpleString()
    asked = map_rows(queries, rows, f"query {kind}, term binary, times bigint")
    blocks = -(-queries.count() // QUERY_BLOCK)
    block = F.pmod(F.xxhash64("query"), F.lit(max(1, blocks)))
    return asked.groupBy("term", block.alias("block")).agg(
        F.collect_list("query").alias("queries"), F.collect_list("times").alias("times"))


class ImpactList:
    """One term's documents in a shard, by falling impact."""

    def __init__(self, rows: np.ndarray, impacts: np.ndarray, n_docs: int):
        order = np.argsort(-impacts, kind="stable")
        self.rows, self.impacts = rows[order], np.append(impacts[order], 0)
        self.position = None
        if 16 * len(rows) >= n_docs:  # a full table takes no more than 16 entries for each posting
            self.position = np.full(n_docs, len(rows), np.int32)
            self.position[self.rows] = np.arange(len(rows))
        else:
            self.by_row = np.argsort(self.rows)
            self.sorted_rows = self.rows[self.by_row]

    def positions(self, rows: np.ndarray) -> np.ndarray:
        """Where ``rows`` are in the list; its length for those that aren't."""
        if self.position is not None:
            return self.position[rows]
        at = np.minimum(np.searchsorted(self.sorted_rows, rows), len(self.rows) - 1)
        return np.where(self.sorted_rows[at] == rows, self.by_row[at], len(self.rows))


def best_rows(lists: list[tuple[ImpactList, int]], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows with the highest scores above 0, and the scores; equal ones by row. Each
    list comes with how often the query asks for its term."""
    seen = [np.zeros(len(a.rows) + 1, bool) for a, _ in lists]  # the last entry takes documents not listed
    best = [0] * len(lists)
    known, rows, scores, start, depth = np.zeros(n_docs, bool), [], [], 0, FIRST_DEPTH
    while True:
        fresh = np.unique(np.concatenate([a.rows[start:start + depth] for a, _ in lists]))
        fresh = fresh[~known[fresh]]
        known[fresh] = True
        score, bound = np.zeros(len(fresh), np.int64), 0
        for i, (a, times) in enumerate(lists):
            at = a.positions(fresh)
            score += times * a.impacts[at]
            seen[i][at] = True
            seen[i][-1] = False
            best[i] += int(np.argmin(seen[i][best[i]:]))
            bound += times * int(a.impacts[best[i]])
        rows.append(fresh)
        scores.append(score)
        found, of = np.concatenate(rows), np.concatenate(scores)
        top = np.lexsort((found, -of))[:k]
        rows, scores = [found[top]], [of[top]]
        if bound == 0 or len(top) == k and bound < of[top[-1]]:
            top = top[of[top] > 0]
            return found[top], of[top]
        start, depth = start + depth, 2 * depth


def search(index: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of an index for each query.

    Returns the query's id under its own name, rank (from 1), doc_id and score. Of N documents
    with terms, of which df hold a term, its weight is floor(1000 * ln((2N + 2) / (2df + 1))). A
    document's score adds up weight * (10**9 * tf div (1000 * tf + 8m)) over the query's terms,
    repeats included, where m is 25 + 75 * its terms div the mean; all in whole numbers. Equal
    scores go by ascending id. Queries without a matching term, null ones too, have no rows,
    and neither has anything on an empty table. Queries that share an id count as one.
    """
    texts = text_rows(queries, id_col, text_col).groupBy("doc_id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    asked = written(_asked_terms(texts), "asked-terms")
    corpus = index.filter(F.col("term") == _NO_TERM).agg(F.sum("held"), F.sum("total")).first()
    n_docs, n_terms = (int(n or 0) for n in corpus)
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("held") + 1)))
    weights = index.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(
        F.sum("held").alias("held")).select("term", weight.alias("weight"))
    postings = index.join(asked.join(weights, "term"), "term").select(
        "shard", "block", "term", "rows", "counts", "ids", "queries", "times", "weight")

    def rank(group: pa.Table) -> pa.Table:
        terms = group["term"].to_pylist()
        every = terms.index(_NO_TERM)
        ids, sizes = group["ids"][every].values, group["counts"][every].values.to_numpy().astype(np.int64)
        norm = 8 * (25 + 75 * sizes * n_docs // max(1, n_terms))
        wanted: dict = {}
        for i, weight in enumerate(group["weight"].to_pylist()):
            if i == every or weight <= 0:
                continue
            rows, tf = group["rows"][i].values.to_numpy(), group["counts"][i].values.to_numpy().astype(np.int64)
            entries = ImpactList(rows, weight * (1_000_000_000 * tf // (1000 * tf + norm[rows])), len(sizes))
            for query, times in zip(group["queries"][i].as_py(), group["times"][i].as_py()):
                wanted.setdefault(query, []).append((entries, times))
        out = [(query, *best_rows(lists, len(sizes), k)) for query, lists in wanted.items()]
        found = np.concatenate([np.zeros(0, np.int64), *(rows for _, rows, _ in out)])
        queries = [query for query, rows, _ in out for _ in rows]
        return pa.table({"query": pa.array(queries, group["queries"].type.value_type), "doc_id": ids.take(pa.array(found)),
                         "score": pa.array(np.concatenate([np.zeros(0, np.int64), *(s for _, _, s in out)]))})

    query_kind, doc_kind = (s.dataType.elementType.simpleString() for s in (asked.schema["queries"], index.schema["ids"]))
    local = postings.groupBy("shard", "block").applyInArrow(rank, f"query {query_kind}, doc_id {doc_kind}, score bigint")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return local.withColumn("rank", place).filter(F.col("rank") <= k).select(
        F.col("query").alias(id_col), "rank", "doc_id", "score")
