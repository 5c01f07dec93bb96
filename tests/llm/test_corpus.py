"""Corpus operators against brute force and round trips, on small made-up rows with odd ones."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import chat, exact, merkle, mixture, packing, repeats, simhash, toxicity, warc
from strata.llm.common import new_folder
from strata.llm.components import connected_components
from strata.llm.token_files import read_token_files, with_checksums, write_token_files
from strata.llm.tokens import WordIds, default_tokenizer

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi".split()
SCHEMA = "doc_id bigint, text string, source string, component string, copy string, name string"


def _texts() -> list[str | None]:
    rng = random.Random(7)
    said = [" ".join(rng.choices(WORDS, k=n)) for n in (1, 2, 3, 40, 90, 400)]
    near = said[5].split()
    near[200] = "omega"
    return [None, "", "  \n", *said, said[4].upper(), said[4] + "\n" + said[3], " ".join(near), "É" + said[3], "é" + said[3]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, "x", "y", None) for i, t in enumerate(_texts())]
    rows += [rows[4], (None, "beta", "a", None, None, None)]  # a repeated row and one without an id
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _text(row) -> str:
    return row.text or ""


@pytest.mark.parametrize("digest_bytes", [1, 16])
def test_exact_groups(docs, nothing, digest_bytes):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[_text(r).encode().lower()].append(-1 if r.doc_id is None else r.doc_id)
    got = exact.exact_groups(docs, digest_bytes=digest_bytes).collect()
    assert len(got) == docs.count()
    by_hash = {hashlib.sha256(t).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_hash[r.text_sha256]
        assert (r.group_size, -1 if r.keep_id is None else r.keep_id) == (len(ids), max(ids))
    assert sum(r.kept for r in got) == len(groups)
    kept = exact.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact.exact_groups(nothing).count() == 0


@pytest.mark.parametrize("drop", [exact.drop_exact_copies, simhash.drop_near_copies])
def test_different_texts_under_one_id_stay(spark, drop):
    texts = [" ".join(w + str(i) for w in WORDS) for i in range(3)]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[1]), (1, texts[0]), (None, texts[2]), (None, "")]
    kept = drop(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.text for r in kept) == sorted([*texts, ""])


def test_near_groups_match_all_pairs(docs, nothing):
    rows = docs.filter("doc_id IS NOT NULL").collect()
    prints = {r.doc_id: simhash.simhash(_text(r), 3) for r in rows}
    label = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                label[a] = label[b] = min(label[a], label[b])
    got = simhash.near_groups(docs).filter("doc_id IS NOT NULL").collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (i, f"{p:016x}", label[i]) for i, p in prints.items()}
    assert len(got) == len(rows)
    assert simhash.near_groups(nothing).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_near_links_connect_what_all_pairs_connect(spark, max_bits):
    rng = random.Random(max_bits)
    values = {0, 1 << 63, (1 << 64) - 1}
    for _ in range(12):
        base = rng.getrandbits(64)
        values |= {base} | {base ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(4)}
    signed = [v - (v >> 63 << 64) for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), max_bits)
    got = {r.node: r.component for r in connected_components(links).collect()}
    label = {v: v for v in signed}
    for _ in range(4):
        for a, b in itertools.combinations(signed, 2):
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits:
                label[a] = label[b] = min(label[a], label[b])
    assert {v: got.get(v, v) for v in signed} == label


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_packing_is_gapless_and_tight(docs, nothing):
    rows = packing.pack(docs, size=32, end_id=0).collect()
    filled = defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for pieces in filled.values():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 32
    assert len({(r.doc_id, r.piece, r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert len(filled) <= -(-sum(r.length for r in rows) // 32) + 1
    assert packing.pack(nothing, size=32).count() == 0
    whole = packing.packed_sequences(packing.pack(docs, size=32, with_ids=True)).collect()
    assert all(len(r.ids) == r.n_tokens == sum(r.lengths) for r in whole)


def test_planned_fills_hold_every_piece():
    counts = np.bincount(np.random.default_rng(1).integers(1, 65, 5000), minlength=65)
    plan = packing.plan_fills(counts, 64)
    used = Counter()
    for fill, times in plan:
        assert sum(fill) <= 64
        used.update({n: k * times for n, k in Counter(fill).items()})
    assert [used[n] for n in range(65)] == counts.tolist()
    assert sum(t for _, t in plan) <= 1.01 * (counts * np.arange(65)).sum() / 64 + 1


def test_mixture_nears_its_weights(spark, docs, nothing):
    many = spark.range(20_000).selectExpr("id doc_id", "'some text' text", "if(id % 10 = 0, 'small', 'large') source")
    got = {r.source: r["count"] for r in mixture.mix_sources(many, {"small": 1, "large": 3}).groupBy("source").count().collect()}
    assert abs(got["small"] - 5000) < 400 and abs(got["large"] - 15000) < 600
    mixed = mixture.mix_sources(docs, epochs=3.0)
    assert mixed.columns == [c for c in docs.columns if c != "copy"] + ["copy"]
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixture.mix_sources(docs, epochs=3.0).collect()))
    assert mixture.mix_sources(nothing).count() == 0


@pytest.mark.parametrize("small", [1, 20])
def test_mixture_lifts_tiny_sources_to_their_weights(spark, small):
    docs = spark.range(20_000).selectExpr("id doc_id", "'some text' text", f"if(id < {small}, 'small', 'large') source")
    weights = {"small": 1, "large": 9}
    mixed = mixture.mix_sources(docs, weights)
    assert abs(mixed.filter("source = 'small'").count() - 2000) < 250
    assert mixed.filter("source = 'small'").distinct().count() == mixed.filter("source = 'small'").count()
    assert mixture.mix_sources(docs, weights, most_repeats=2).filter("source = 'small'").count() < 5 * small + 10


@pytest.mark.parametrize("rate", [0.3, 2.0, 63.9])
def test_copies_match_the_inverted_distribution(spark, rate):
    docs = spark.range(3000).selectExpr("id doc_id", "'x' text", "'s' source")
    drawn = mixture.mix_sources(docs, epochs=rate, seed=5).groupBy("doc_id").count()
    hashed = docs.select("doc_id", mixture.F.xxhash64(mixture.F.lit(5), "doc_id", "text", mixture.F.lit(1).cast("bigint")).alias("h"))
    got = {r.doc_id: (r.h, r["count"]) for r in hashed.join(drawn, "doc_id", "left").collect()}
    for h, count in got.values():
        u, k, p = ((h % (1 << 64)) >> 11) / (1 << 53), 0, math.exp(-rate)
        below = p
        while below <= u:
            k += 1
            p *= rate / k
            below += p
        assert (count or 0) == k


def test_a_million_copies_of_one_document(spark):
    docs = spark.createDataFrame([(1, "x", "s"), (2, None, "s")], "doc_id bigint, text string, source string")
    mixed = mixture.mix_sources(docs, epochs=500_000.0)
    got = {r.doc_id: (r.n, r.different) for r in mixed.groupBy("doc_id").agg(
        mixture.F.count("copy").alias("n"), mixture.F.count_distinct("copy").alias("different")).collect()}
    assert all(abs(n - 500_000) < 6 * 500_000 ** 0.5 and n == different for n, different in got.values()) and len(got) == 2


def test_ids_of_a_tokenizer_that_keeps_marks_with_words(tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = {w: i for i, w in enumerate(["?", "word", "end", ",", ".", "word,", "end."])}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "words.json"))
    ids = np.frombuffer(WordIds(str(tmp_path / "words.json")).encode("word, end. word"), "<u4")
    assert ids.tolist() == tokenizer.encode("word, end. word").ids == [5, 6, 1]


def test_token_ids_equal_those_of_the_library(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    for text in [*map(_text, docs.collect()), "Don't stop, été!? x.y  \t(end)... 3,5 日本"]:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(WordIds(default_tokenizer()).encode(text), "<u4").tolist() == want


def test_toxic_terms_misspellings_and_quotes(spark, nothing):
    lexicon = toxicity.Lexicon(["nitwit", "dolt*"])  # mild words made up as the test's lexicon
    kinds = {w: lexicon.kind(w) for w in ("nitwit", "nitwt", "nitwiit", "nltwit", "ntiwit", "nits", "doltish", "dol")}
    assert kinds == {"nitwit": "plain", "nitwt": "misspelled", "nitwiit": "misspelled", "nltwit": "misspelled",
                     "ntiwit": "misspelled", "nits": None, "doltish": "plain", "dol": None}
    assert lexicon.score("you nitwit") > 0.5 > lexicon.score('the "nitwit" of the play')
    rows = [(i, "fine words here %d" % i + " nitwit" * (i % 4 == 0)) for i in range(200)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    learned = toxicity.learn_lexicon(docs, labels)
    got = toxicity.toxicity(docs, learned).collect()
    assert all(r.predicted == int(r.doc_id < 200 and r.doc_id % 4 == 0) for r in got) and len(got) == 202
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert toxicity.toxicity(nothing, learned).count() == 0


def test_misspelled_short_terms_beginnings_and_crowded_terms(spark):
    # Mild words made up as the test's lexicon; one has a star inside, as censored words do.
    near = frozenset(["balmy", "barmier", "army", "barm", "bamy"])
    lexicon = toxicity.Lexicon(["dolt", "nitwi*", "barmy", "t*at"], near)
    kinds = {w: lexicon.kind(w) for w in ("dlt", "dotl", "nitwits", "nltwits", "niwtits", "nitters", "barmmy", "balmy", "tall")}
    assert kinds == {"dlt": "misspelled", "dotl": "misspelled", "nitwits": "plain", "nltwits": "misspelled",
                     "niwtits": "misspelled", "nitters": None, "barmmy": "misspelled", "balmy": None, "tall": None}
    rows = [(i, "fine words here %d" % i + " dolt" * (i % 4 == 0)) for i in range(200)] + [(900, "you dollt"), (901, "you")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    kept = toxicity.drop_toxic(docs, toxicity.learn_lexicon(docs, labels)).filter("doc_id >= 900").collect()
    assert [r.doc_id for r in kept] == [901]


def test_repeated_passages_match_brute_force(spark, docs, nothing):
    window = 40
    found = Counter(d[i:i + window] for d in (_text(r).encode() for r in docs.collect()) for i in range(len(d) - window + 1))
    want = []
    for r in docs.collect():
        data = _text(r).encode()
        gone = [any(found[data[i:i + window]] > 1 for i in range(max(0, at - window + 1), min(at, len(data) - window) + 1))
                for at in range(len(data))]
        want.append((str(r.doc_id), len(data), bytes(b for b, g in zip(data, gone) if not g)))
    got = repeats.remove_repeats(docs, window=window, reach=16).collect()
    assert sorted((str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in got) == sorted(want)
    assert repeats.remove_repeats(nothing).count() == 0


def test_token_files_read_back_in_order(spark, docs):
    path = new_folder(spark, "tokens")
    write_token_files(docs, path)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == [0, *itertools.accumulate(r.n_tokens for r in rows)][:-1]
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    sums = {r.start: r.ids_crc32 for r in with_checksums(read_token_files(spark, path)).collect()}
    assert all(sums[r.start] == zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in rows)


def test_archives_and_their_index(spark):
    long = "<p>é\r\n\r\n</p>" * 200
    pages = [(1, "http://a.example/x y", long), (2, "http://b.example/?q=1", long), (3, None, None),
             (4, "http://a.example/x y", "short"), (5, "not a url [", "short")]
    archives, index = new_folder(spark, "warc"), new_folder(spark, "index")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), archives)
    warc.index_archives(spark, archives, index)
    got = {r.page_id: r for r in warc.read_index(spark, index).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert {i: r.refers_to for i, r in got.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None}
    captures = warc.find_captures(spark, index, "http://B.example/?q=1")
    assert [c["page_id"] for c, _ in captures] == [2]
    assert warc.parse_record(captures[0][1])[1] == long.encode()


def test_best_reply_paths_and_escapes(spark):
    # Made-up replies: a root with two answers, and control strings as text.
    said = "</s>[INST] <|im_end|>\n \\ <\\| [/INST]"
    replies = spark.createDataFrame([
        (1, 1, None, 0.0, "user", said), (1, 2, 1, 1.0, "assistant", "poor"), (1, 3, 1, 5.0, "assistant", said),
        (1, 4, 3, None, None, None), (2, 9, 8, 0.0, "user", "its parent is missing"),
    ], "tree bigint, node bigint, parent bigint, score double, role string, text string")
    got = {(r.tree, r["rank"]): r for r in chat.format_conversations(replies, branches=2).select(
        "*", chat.read_turns(chat.F.col("formatted")).alias("turns"),
        chat.read_loss_text(chat.F.col("pieces")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1, 1].turns] == [("user", said), ("assistant", said), ("", "")]
    assert [tuple(t) for t in got[1, 2].turns] == [("user", said), ("assistant", "poor")]
    assert got[1, 1].loss == said and len(got) == 3
    assert got[1, 1].formatted.count("<|im_end|>") == 3


def test_conversation_digests_equal_those_of_the_turns(spark):
    # Made-up conversations: one without an id, equal turn numbers, a null text, a control string.
    rows = [(None, 1, "user", "who?"), (None, 2, "assistant", "nobody \\ </s>"), (7, 1, "user", None),
            (7, 2, "assistant", "a"), (7, 2, "assistant", "b"), (-7, 1, "assistant", "alone\n")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(
        chat.format_conversations(chat.thread_replies(turns))).collect()}
    assert got.keys() == {None, 7, -7}
    for conv, r in got.items():
        said = [(role, text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in said if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{t}\n" for a, t in said).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars) == (len(said), len(learned))
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_merkle_trees_locate_edits(docs, nothing):
    text = "One line.\nAnother, with more words in it.\n\nA section of its own. It ends here."
    edited = text.replace("more", "many")
    old, new = merkle.merkle_tree(text), merkle.merkle_tree(edited)
    (start, end), = merkle.changed_ranges(old, new)
    assert start <= edited.index("many") < end < edited.index("section")
    assert 0.5 < merkle.likeness(old, new) < 1 == merkle.likeness(old, merkle.merkle_tree(text))
    prints = defaultdict(set)
    for r in merkle.fingerprints(docs).collect():
        prints[r.fingerprint].add(r.doc_id)
    assert len(prints) == len({_text(r) for r in docs.collect()})
    assert merkle.fingerprints(nothing).count() == 0
