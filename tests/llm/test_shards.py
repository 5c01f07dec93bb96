"""Search, language-model scores and tokenizer alignment against brute force over made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import alignment, mixing, ranking
from strata.llm.shards import map_shards

WORDS = "the a of Zebra quokka wombat dingo numbat bilby échidna 42 x_y don't it's 日本語".split()
SCHEMA = "doc_id bigint, text string, rank int, score string, term string"


def _rows() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    said = [" ".join(rng.choices(WORDS, range(len(WORDS), 0, -1), k=n)) + "." for n in (1, 2, 5, 9, 30, 60, 90, 400)]
    odd = [None, "", " ", "  two  spaces ", "a\n\n b\t\r\n c\n", "▁low line", "</s><|endoftext|>", "\x00", "..", "x" * 3000]
    return [(i, t) for i, t in enumerate([*said, *odd, said[4], said[4].upper(), said[5] + "\n" + said[3]])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "s", "t") for i, t in _rows()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_hold_whole_documents(docs):
    def rows(shard, ids, texts):
        yield shard, ids, sum(map(len, texts))

    got = map_shards(docs.select("doc_id", "text").filter("text is not null"), rows, "shard bigint, ids array<bigint>, chars bigint", 500).collect()
    assert sorted(i for r in got for i in r.ids) == [i for i, t in _rows() if t is not None]
    assert len({r.shard for r in got}) == len(got) > 3


def _terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _ranked(docs: list, queries: list, k: int) -> set[tuple]:
    held = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df, out = Counter(t for _, c in held for t in c), set()
    for query, text in queries:
        found = []
        for i, c in held:
            m = 25 + 75 * c.total() * n_docs // n_terms
            found.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                               * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if c[t]), i))
        out |= {(query, place + 1, i, -s) for place, (s, i) in enumerate(sorted(found)[:k]) if s < 0}
    return out


def test_search_finds_what_scoring_every_document_finds(spark, docs, nothing, monkeypatch):
    monkeypatch.setattr(ranking, "FIRST_DEPTH", 1)
    queries = [(0, "quokka Wombat the"), (1, "nowhere"), (2, None), (3, "numbat numbat bilby 日本語"), (4, "zebra dingo of a x y 42")]
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    index = ranking.index_documents(docs)
    for k in (1, 4, 100):
        assert set(map(tuple, ranking.search(index, asked, k).collect())) == _ranked(_rows(), queries, k)
    assert ranking.search(ranking.index_documents(nothing), asked).count() == 0
    assert ranking.search(index, asked.limit(0)).count() == 0


def test_best_rows_reads_no_further_than_it_must():
    rng = np.random.default_rng(5)
    lists = [(ranking.ImpactList(np.sort(rng.choice(5000, n, replace=False)).astype(np.int32), rng.integers(1, 50, n) ** 3, 5000), times)
             for n, times in ((5000, 1), (900, 2), (40, 1), (1, 3))]
    scores = np.zeros(5000, np.int64)
    for a, times in lists:
        scores[a.rows] += times * a.impacts[:-1]
    rows, got = ranking.best_rows(lists, 5000, 7)
    want = np.lexsort((np.arange(5000), -scores))[:7]
    assert rows.tolist() == want.tolist() and got.tolist() == scores[want].tolist()


def test_word_counts_and_model_scores(docs, nothing):
    got = {r.doc_id: r for r in mixing.score_texts(docs, docs["doc_id"] % 5 == 1).collect()}
    words = {i: mixing.words_of(t or "") + [b""] for i, t in _rows()}
    seen = Counter(w for i, ws in words.items() if i % 5 != 1 for w in ws)
    for i, ws in words.items():
        base = sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in ws)
        assert got[i][1:5] == (i % 5 == 1, len(ws), sum(w in seen for w in ws), seen.total())
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert mixing.score_texts(nothing, nothing["doc_id"] == 1).count() == 0


def test_next_bytes_have_probabilities_that_add_up_to_one(spark):
    model = mixing.train(spark.createDataFrame([(1, "one two three two one " * 9)], "doc_id bigint, text string"))
    before = int.from_bytes(b"ee tw") << 8
    found = 10 ** model.log10(np.arange(before, before + 256, dtype=np.uint64))
    assert found.sum() == pytest.approx(1) and found.argmax() == ord("o") and found.max() > 0.5


def _aligned(rows: list, tool: alignment.Aligner) -> dict:
    """Owners of every byte, text by text, without cutting texts at spaces."""
    held = {}
    for i, text in rows:
        data = (" " + (text or "")).encode()
        a = tool.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = tool.b.encode(text) if text else []
        if not text or not data == b"".join(tool.a_bytes[x] for x in a) == b"".join(tool.b_bytes[x] for x in b):
            held[i] = None
            continue
        of_a, of_b = (np.repeat(range(len(t)), [len(sizes[x]) for x in t]).tolist() for t, sizes in ((a, tool.a_bytes), (b, tool.b_bytes)))
        cuts = [p for p in range(1, len(data) + 1) if p == len(data) or of_a[p] != of_a[p - 1] and of_b[p] != of_b[p - 1]]
        groups = [(sorted(set(of_a[s:e])), sorted(set(of_b[s:e]))) for s, e in zip([0, *cuts], cuts)]
        text = ";".join(",".join(str(a[x]) for x in ga) + "|" + ",".join(str(b[x]) for x in gb) for ga, gb in groups)
        held[i] = len(a), len(b), len(groups), [(a[x], b[y]) for x, y in set(zip(of_a, of_b))], text
    count = Counter(link for h in held.values() if h for link in set(h[3]))
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    return {i: (0, 0, 0, 0, 0, 0, "") if h is None else (
        *h[:3], len(h[3]), sum(count[x] == best[x[0]] for x in h[3]), sum(count[x] for x in h[3]),
        hashlib.sha256(h[4].encode()).hexdigest()) for i, h in held.items()}


def test_alignment_matches_the_owners_of_every_byte(docs, nothing):
    tool = alignment.aligner(*alignment.default_tokenizers())
    want = _aligned(_rows(), tool)
    assert tool.by_stretch and sum(w[0] == 0 for w in want.values()) in range(2, 6)
    assert {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs).collect()} == want
    assert alignment.align_tokenizers(nothing).count() == 0
