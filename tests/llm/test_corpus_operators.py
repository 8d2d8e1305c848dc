"""Training-data operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scholarspark.llm import byte_bpe, decontaminate, language, nearest, quality, shards, simhash, substring, token_files, url_filter
from scholarspark.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words int, __text string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: shared passages, copies, a text of repeats, one long word, white space, nulls."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdeé漢", k=draw.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage = prose(45)
    out = [f"{prose(draw.randint(0, 60))}\n{passage}  {prose(draw.randint(0, 60))}" for _ in range(12)]
    out += [prose(80)] * 4 + ["same again " * 60, "x" * 30_000, " ", "", None, None, "One two", "ONE two", prose(19), prose(20)]
    return out + [out[0] + " tail", "\t" + out[12] + "\x1c\n"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns that clash with names the operators use."""
    return spark.createDataFrame([(i, x, 7, "other") for i, x in enumerate(texts)], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_windows_are_cut(docs, texts, empty):
    got = {r.doc_id: r for r in substring.remove_repeats(docs).collect()}
    seen = set()
    for key, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        row = got[key]
        assert (row.n_words, row.n_removed) == (len(words), sum(gone))
        assert WORD.findall(row.text or "") == [w for w, g in zip(words, gone) if not g]
        assert any(gone) or row.text == text
    assert substring.remove_repeats(empty).count() == 0


def test_long_words_that_differ_are_no_repeats(spark):
    # Two words of 1,024 letters whose a and b change places as in the Thue-Morse sequence: sums of powers can't tell them apart.
    a, b = ("".join("ab"[(i.bit_count() + k) % 2] for i in range(1024)) for k in (0, 1))
    rest = " ".join(f"w{i}" for i in range(19))
    docs = spark.createDataFrame([(1, f"{a} {rest}"), (2, f"{b} {rest}"), (3, f"{a} {rest}")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in substring.remove_repeats(docs).collect()} == {1: 0, 2: 0, 3: 20}


def test_bytes_sent_do_not_grow_with_the_buckets():
    texts = pa.array([" ".join(f"{i}-{k}" for k in range(30)) for i in range(2000)])
    runs = substring._Runs(np.stack([np.arange(2000), np.zeros(2000, np.int64)]), texts, 10)
    few, many = (runs.packed(runs.at, n, wide=True).nbytes for n in (200, 8000))
    assert many < 1.3 * few


def test_rows_with_one_key_lose_nothing_to_each_other(spark, texts):
    twice = spark.createDataFrame([(1, texts[0])] * 2 + [(None, texts[0])], "doc_id long, text string")
    assert {r.text for r in substring.remove_repeats(twice).collect()} == {texts[0]}


def test_different_texts_under_one_key_are_documents_of_their_own(spark):
    passage, long = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("shared", 30), ("own", 200)))
    rows = [(1, f"first {passage}"), (2, f"{long} {passage}"), (2, "only five words of text"), (2, f"{passage} end"), (2, f"{passage} end")]
    got = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(r.text.strip() for r in substring.remove_repeats(got).collect()) == sorted([rows[0][1], long, rows[2][1], "end", "end"])


def test_simhash_groups(docs, texts, empty):
    def fingerprint(text):
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(x) for x in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    assert simhash.near_duplicates(empty).count() == 0


def test_links_connect_chains_of_close_fingerprints(spark):
    draw = random.Random(8)
    values, chains = [], []
    for _ in range(20):
        value, chain = draw.getrandbits(64), set()
        for _ in range(30):
            chain.add(value)
            value ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
        values += chain
        chains.append(chain)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    fps = spark.createDataFrame([(signed(v),) for v in values], "fp long")
    root = {r.node: r.root for r in connected_components(simhash.links(fps)).collect()}
    assert [{root[signed(v)] for v in c} for c in chains] == [{min(map(signed, c))} for c in chains]


def test_byte_bpe_equals_the_library(docs, texts, empty):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == expected.encode_ordinary(text)
        assert row.decoded.decode() == text
    row = next(r for r in byte_bpe.round_trip(docs, ranks).collect() if texts[r.doc_id] is None)
    assert (row.n_tokens, row.ids_sha256) == (0, hashlib.sha256(b"").hexdigest())
    assert byte_bpe.round_trip(empty, ranks).count() == 0


def test_token_files_give_every_document_back(spark, docs, texts, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    library = Tokenizer.from_str(vocabulary)
    token_files.write(docs, scratch + "/ids", vocabulary, end_id=1)
    got = {r.doc_id: r for r in token_files.read(spark, scratch + "/ids").collect()}
    start = 0
    for key, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (got[key].start, np.frombuffer(got[key].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_names_of_special_tokens_count_only_as_written():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    library, words = Tokenizer.from_str(vocabulary), token_files._WordIds(vocabulary)
    # Made-up texts with the name of a special token in several cases.
    for text in ("see <|EndOfText|> here", "See <|endoftext|> HERE", "A<|ENDOFTEXT|>B, <|endoftext|><|StartOfText|>.", "\u00c9<|EndOfText|>\u00c9 Plain"):
        split = words.split(text)
        words.learn(set(split))
        assert np.frombuffer(b"".join(words[w] for w in split), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_accents_and_capitals_give_the_ids_of_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    library, words, draw = Tokenizer.from_str(vocabulary), token_files._WordIds(vocabulary), random.Random(9)
    letters = "aJHTWYeIi\u0130\u0131\u00c9\u00e9\u1e9e\u00df\u03a3\u03c3\u0416\u6f22'>.,!-1" + "\u0301\u030c\u0307\u0308\u0345"
    texts = ["EV\u0130. EV\u0130, J\u030c T\u0308 W\u030a Y\u030a H\u0331"] + [" ".join("".join(draw.choices(letters, k=draw.randint(1, 7))) for _ in range(30)) for _ in range(300)]
    for text in texts:
        split = words.split(text)
        words.learn(set(split))
        assert np.frombuffer(b"".join(words[w] for w in split), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_texts_of_one_batch_give_the_ids_of_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    library, words, draw = Tokenizer.from_str(vocabulary), token_files._WordIds(vocabulary), random.Random(4)
    # Made-up texts of letters, marks, accents, white space of all kinds and names of special tokens.
    pieces = [*"aZ\u00e9\u00c9\u0130\u01c0\u00d7\u00f7\u0416\u6f221 \t\n\x0b\x1c\x85\u00a0\u2003.,;'>-<=|\\^]\x00", "\u0301", "\u0338", "'s", "'LL", "<|endoftext|>", "<|EndOfText|>", " the ", "Word."]
    texts = [None, "", " ", "\n a. b "] + ["".join(draw.choices(pieces, [8] * 30 + [1] * (len(pieces) - 30), k=draw.randint(1, 30))) for _ in range(3000)]
    ids, sizes = words.encode(pa.array(["cut off", *texts])[1:], 1)
    for text, found in zip(texts, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
        assert found.tolist() == library.encode(text or "", add_special_tokens=False).ids + [1], ascii(text)
    assert [len(x) for x in words.encode(pa.array([], pa.string()), 1)] == [0, 0]


def test_marks_behind_a_word_make_no_further_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        words = token_files._WordIds(f.read())
    words.encode(pa.array(["Na\u00efvet\u00e9 na\u00efvet\u00e9. na\u00efvet\u00e9, na\u00efvet\u00e9; (na\u00efvet\u00e9)"]), 1)
    assert {w.decode() for w in words} == {"na\u00efvet\u00e9", ".", ",", ";", "(na\u00efvet\u00e9", ")"}


def test_pairs_with_equal_hashes_are_all_replaced(monkeypatch):
    monkeypatch.setattr(token_files, "_HASH_BITS", 2)
    ids = np.random.default_rng(6).integers(2, 12, 20_000).astype(np.uint32)
    symbols, rules, lengths = token_files.compress(ids, 12, 1)
    assert token_files.expand(symbols, 12, rules).tolist() == ids.tolist()
    assert max(Counter(zip(symbols[:-1].tolist(), symbols[1:].tolist())).values()) < token_files.LEAST_COUNT


def test_pair_grammar_round_trip():
    for ids in ([], [5], [5, 5, 5, 5, 5] * 40, [1, 2, 3, 9] * 50 + [2, 3] * 9):
        ids = np.array(ids, np.uint32)
        symbols, rules, lengths = token_files.compress(ids, 10, 9)
        assert token_files.expand(symbols, 10, rules).tolist() == ids.tolist()
        assert token_files.span(symbols, 10, lengths).sum() == len(ids)


def test_pairs_are_replaced_until_none_is_frequent():
    passage = np.random.default_rng(3).permutation(1000).astype(np.uint32)
    ids = np.tile(np.append(passage, 1000).astype(np.uint32), 20)
    symbols, rules, lengths = token_files.compress(ids, 1001, 1000)
    assert len(symbols) == 40 and lengths.max() == 1000
    assert token_files.expand(symbols, 1001, rules).tolist() == ids.tolist()
    row = {"base": 1001, "rules": rules.astype("<u4").tobytes(), "lengths": lengths.astype("<u4").tobytes(), "symbols": symbols.astype("<u4").tobytes(), "sizes": [1001] * 20}
    block = token_files.Block(row)
    assert all(block.document(d).tolist() == ids[:1001].tolist() == whole.tolist() for d, whole in enumerate(block.documents()))


def test_benchmark_leaks_within_the_edit_budget(spark, empty):
    item = "what is the capital of the invented country in this test question"
    # Made-up leak: two letters changed, upper case, other white space.
    leak = "before " + item.replace("capital", "kapitol").upper().replace(" ", "\n ") + " after"
    docs = spark.createDataFrame([(1, leak), (2, item), (3, "a clean text"), (4, None), (5, item[:40])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "")], "item_id long, text string")
    assert {tuple(r) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(1, 7, 2), (2, 7, 0)}
    assert {r.doc_id for r in decontaminate.remove_leaks(docs, benchmark).collect()} == {3, 4, 5}
    assert decontaminate.find_leaks(empty, benchmark).count() == decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_whole_words(spark):
    # Made-up questions.
    benchmark = spark.createDataFrame([(1, "Who is Ada?"), (2, "art of war"), (3, "\u6771\u4eac\u306f")], "item_id long, text string")
    texts = ["so: who  is ADA? She", "who is Adam?", "part of war", "art of wars, art of war.", "art of warts", "\u4eca\u6771\u4eac\u306f\u6674", "who was Ada?"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {tuple(r) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(0, 1, 0), (3, 2, 0), (5, 3, 0)}


def test_edit_distance_equals_dynamic_programming():
    draw = random.Random(2)
    for _ in range(500):
        item, passage = ("".join(draw.choices("abc", k=draw.randint(1, n))) for n in (12, 25))
        row = [0] * (len(passage) + 1)
        for i, a in enumerate(item):
            new = [i + 1]
            for j, b in enumerate(passage):
                new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
            row = new
        assert decontaminate.best_distance(item, passage) == min(row)


def test_language_spans_and_odd_texts(spark, empty):
    # Made-up languages: each has syllables of its own.
    draw = random.Random(1)
    word = lambda lang: "".join(draw.choices({"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ver"]}[lang], k=3))
    prose = lambda lang, n=30: " ".join(word(lang) for _ in range(n))
    known = spark.createDataFrame([(i, prose(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)] + [(99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string")
    model = language.train(known)
    rows = [(0, prose("aa")), (1, prose("bb", 40) + " " + prose("aa", 10)), (2, None), (3, "12 .. !"), (4, ""), (5, "при вет"), (6, word("bb")), (7, "3 \u00d7 4 = 12"), (8, "\u0661\u0662\u0663"), (9, "\u0967\u0968"), (10, "\u0928 1")]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 3, 4, 6)] == ["aa", "bb", "und", "und", "und", "bb"]
    assert [got[i].lang_pred == "und" for i in (7, 8, 9, 10)] == [True, True, True, False]
    assert [(s.first_word, s.last_word, s.lang) for s in got[1].lang_spans] == [(0, 39, "bb"), (40, 49, "aa")]
    assert got[5].lang_pred in ("aa", "bb") and all(0 <= r.score <= 1 for r in got.values())
    unknown = language.identify(spark.createDataFrame(rows, "doc_id long, text string"), language.train(known.limit(0)))
    assert {r.lang_pred for r in unknown.collect()} == {"und"}
    assert language.identify(empty, model).count() == 0


def test_quality_on_held_out_texts(spark, empty):
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(2, 7)))
    # Made-up junk: a mark behind every word.
    texts = [" ".join(word() + ("#*" if bad else "") for _ in range(40)) for bad in [False, False, True] * 80]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 2)) for i in range(120)] + [(900, 1), (None, 0), (5000, 0)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert len(got) == 242 and all(0 <= r.score <= 1 for r in got.values())
    assert np.mean([got[i].predicted == int(i % 3 != 2) for i in range(120, 240)]) > 0.95
    assert quality.score(docs, quality.train(docs, labels.limit(0))).count() == 242
    assert quality.score(empty, quality.train(empty, labels)).count() == 0


def test_shards_are_even_whole_and_split_hot_groups(spark, empty):
    draw = random.Random(5)
    rows = [(i, "hot text " * 20 if i % 3 == 0 else None if i % 50 == 1 else "w " * draw.randint(0, 200)) for i in range(6000)]
    got = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=8).toPandas()
    assert sorted(got.doc_id) == list(range(6000))
    by = got.groupby("shard")
    assert by["size"].sum().max() < 1.05 * by["size"].sum().min() and by.size().max() < 1.1 * by.size().min()
    assert all(sorted(x) == list(range(len(x))) for _, x in by.slot)
    assert shards.assign_shards(empty, shards=8).count() == 0


@pytest.mark.parametrize("block", [2048, 5])
def test_top_k_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", block)
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 8 * block)
    draw = np.random.default_rng(7)
    vectors = [v.tolist() for v in draw.normal(0, 0.2, (400, 10)).round(1)]
    rows = [*enumerate(vectors), (900, None), (901, [None] * 10), (902, [float("nan")] * 10), (903, []), (904, vectors[3]), (905, vectors[3][:4])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = {i: np.pad(np.floor(np.array(v, np.float32).astype(float) * 256), (0, 10 - len(v))) for i, v in rows if v is not None and not any(x is None or x != x for x in v)}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in nearest.top_k(table, table.where("vec_id % 50 = 0")).collect()} == want
    assert nearest.top_k(table.limit(0), table.limit(0)).count() == 0


def test_url_rules_and_scores(spark):
    urls = {
        "HTTP://www.Example.NET/en/1?x=/": ("www.example.net", "/en/1", "example.net/en/", "allow"), "https://a.net/": ("a.net", "/", "net/", "block"),
        "https://a.net": ("a.net", "", None, "allow"), "https://badexample.com/de/": ("badexample.com", "/de/", None, "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    weights = url_filter.train(url_filter.labelled_urls(spark))
    pages = spark.createDataFrame([(u,) for u in urls], "url string").withColumn("host", F.lit(3))
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/")]
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, weights, rules).collect()} == urls
    new = spark.createDataFrame([("https://the-casino-bets.test/slots",), ("https://blog.lectures.test/en/12",)], "url string")
    assert [r.verdict for r in url_filter.judge(new, weights, []).orderBy(F.desc("url")).collect()] == ["block", "allow"]


def test_unwanted_hosts_that_are_no_examples_are_caught(spark):
    names = ["casino-win", "free-bets", "ads-track", "spam-farm", "cheap-pills", "adult-x"]
    labelled = [r.url for r in url_filter.labelled_urls(spark).collect()]
    assert not [u for u in labelled if any(name in u for name in names)]
    pages = spark.createDataFrame([(f"https://{name}.{end}/en/33.html",) for name in names for end in ("test", "example")], "url string")
    judged = url_filter.judge(pages, url_filter.train(url_filter.labelled_urls(spark)), [])
    assert {r.verdict for r in judged.collect()} == {"block"}
