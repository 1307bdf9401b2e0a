"""Each corpus operator against a plain calculation, on small made-up rows that include odd ones."""

import math
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlift.llm import chat, embeddings, mixing, ngram_join, ngram_lm, packing, records, sketches, toxicity, urls
from ledgerlift.llm.components import connected_components
from ledgerlift.llm.tokens import default_tokenizer, encoder

WORDS = [f"w{i}" for i in range(400)]
BASE = " ".join(WORDS[:120])
NEAR = BASE.replace("w60 ", "changed ")
# Made-up texts: null, empty, blank, short, equal, near and unrelated ones.
TEXTS = [None, "", " \t\n ", "One two", "ONE  two\n", BASE, NEAR, BASE.upper(), " ".join(WORDS[200:330]), "w1 " * 300, "naïve café\r\n\n  done  "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3], "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer())


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def test_word_cache_encodes_like_the_tokenizer(tokenizer):
    rng = np.random.default_rng(3)
    parts = ["a", "Don't", " ", "  ", "\n", "\t ", "é", "42", "!?", " ", "日本", "x" * 90, " \n ", "<|endoftext|>"]
    for _ in range(500):
        text = "".join(rng.choice(parts, 12))
        assert np.frombuffer(encoder(default_tokenizer()).encode(text), "<u4").tolist() == _ids(tokenizer, text), repr(text)


def test_packing_places_every_token_once(docs, tokenizer):
    rows = packing.pack_documents(docs, size=64).collect()
    found, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        found[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        filled[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        assert sum((ids for _, ids in sorted(found[i])), []) == _ids(tokenizer, text) + [1]
    for pieces in filled.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64


def test_packing_leaves_little_room():
    lengths = np.random.default_rng(1).integers(1, 5000, 500).tolist()
    bins = packing.pack_lengths(lengths)
    assert sum(n for b in bins for _, _, n in b) == sum(lengths)
    assert sum(2048 - sum(n for _, _, n in b) for b in bins) < 2048 + len(bins) * packing.LARGEST_GAP
    assert packing.pack_lengths([]) == []


def test_records_round_trip_in_order_and_shuffled(spark, docs, tokenizer, tmp_path):
    records.write_records(docs, f"{tmp_path}/r")
    want, start = {}, 0
    for i, text in enumerate(TEXTS):
        want[i] = (start, _ids(tokenizer, text) + [2])
        start += len(want[i][1])
    ids = lambda r: np.frombuffer(r.ids, "<u4").tolist()
    assert {r.doc_id: (r.start, ids(r)) for r in records.read_records(spark, f"{tmp_path}/r").collect()} == want
    drawn = records.read_shuffled(spark, f"{tmp_path}/r", seed=1).collect()
    assert {r.doc_id: ids(r) for r in drawn} == {i: x for i, (_, x) in want.items()}
    assert [r.doc_id for r in drawn] != sorted(want)


def test_damaged_record_is_noticed():
    data = bytearray(records.frame(None, struct.pack("<2I", 5, 70_000)) + b"\n")
    doc_id, ids, end = records.unframe(memoryview(data))
    assert (doc_id, ids.tolist(), end) == (None, [5, 70_000], len(data))
    data[20] ^= 1
    with pytest.raises(ValueError):
        records.unframe(memoryview(data))


def test_shingle_join_matches_brute_force(docs):
    sets = []
    for text in TEXTS:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in _words(text)]
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_one_of_similar_stays_whatever_the_ids(spark):
    other = " ".join(WORDS[200:330])
    rows = [(7, BASE), (3, BASE), (3, BASE), (None, NEAR), (3, other), (8, ""), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted(map(tuple, got)) == sorted([(3, BASE), (3, other), (8, ""), (8, "")])


def test_signature_tree_misses_no_link():
    rng = np.random.default_rng(2)
    bases = [rng.integers(0, 1 << 62, 200).astype(np.uint64) for _ in range(6)]
    sets = []
    for _ in range(60):
        s = bases[rng.integers(6)].copy()
        at = rng.permutation(200)[: rng.integers(0, 60)]
        s[at] = rng.integers(0, 1 << 62, len(at)).astype(np.uint64)
        sets.append(np.unique(s))
    links = ngram_join.linked_sets(sets, list(range(60)))
    every = [(i, j) for i in range(60) for j in range(i) if ngram_join.overlap_links(sets[i], sets[j])]

    def groups(pairs):
        own = list(range(60))
        for i, j in pairs:
            old, new = own[i], own[j]
            own = [new if g == old else g for g in own]
        return sorted(Counter(own).values())

    assert groups(links) == groups(every) and len(links) < 60


def test_mix_reaches_its_targets_and_repeats(spark):
    rows = [(i, "x " * (1 + i % 37), "abc"[min(2, i % 10)]) for i in range(900)] + [(1000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = lambda **more: mixing.mix_sources(docs, mixing.cycled_weights(docs), **more)
    first = mix().collect()
    assert sorted(first) == sorted(mix().collect())
    taken, target = Counter(), {}
    for r in first:
        assert 0 <= r.copies <= 3 and r.size == len(_words(r.text))
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 20 for s in "abc")
    assert math.isclose(sum(target[s] for s in "abc"), sum(r.size for r in first))
    liked = mix(preference=F.when(F.col("doc_id") % 2 == 0, 2.0).otherwise(1.0)).where("source = 'c'").groupBy(F.col("doc_id") % 2).agg(F.avg("copies"))
    even, odd = (dict(liked.collect())[k] for k in (0, 1))
    assert even > odd


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(20, 16))
    x = base[rng.integers(0, 20, 200)] + rng.normal(size=(200, 16)) * rng.choice([0, 0.2, 0.4], (200, 1))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(400, x[0].tolist(), None)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.93) & (np.arange(200)[:, None] % 2 == np.arange(200) % 2)
    group = np.arange(200)
    for _ in range(200):
        group = np.array([group[row].min() for row in linked])
    assert all(got[i] == (linked[i].sum() - 1, group[i], group[i] == i) for i in range(200))
    assert all(got[i] == (0, i, True) for i in [*range(300, 306), 400])


def test_vectors_that_vary_in_few_directions_keep_all_links(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "VECTORS_A_CELL", 100)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1200, 4)) @ rng.normal(size=(4, 96))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    got = embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate(((x @ x.T >= 0.93).sum(1) - 1).tolist()))


def test_language_model_matches_plain_counts(docs):
    texts = [[w.lower() for w in _words(t)] for t in TEXTS]
    grams = lambda t: Counter(tuple(t[i : i + n]) for n in range(1, 6) for i in range(len(t) - n + 1))
    counts = sum(map(grams, texts), Counter())
    total = sum(map(len, texts))
    for r in ngram_lm.score_documents(docs).collect():
        words, value = texts[r.doc_id], 0.0
        own = grams(words)
        for i, w in enumerate(words):
            score = math.log(max(counts[w,] - own[w,], 0.5) / max(1, total - len(words)))
            for n in range(1, min(i, 4) + 1):
                run = tuple(words[i - n : i + 1])
                seen, before = counts[run] - own[run], counts[run[:-1]] - own[run[:-1]]
                score = math.log(seen / max(1, before)) if seen else score + math.log(0.4)
            value += score
        assert r.n_words == len(words) and math.isclose(r.log_score, value, rel_tol=1e-9, abs_tol=1e-9)


def test_language_model_counts_across_groups_and_partitions(docs, monkeypatch):
    whole = {r.doc_id: r for r in ngram_lm.score_documents(docs).collect()}
    monkeypatch.setattr(ngram_lm, "GROUP_CHARS", 700)
    monkeypatch.setattr(ngram_lm, "PART_WORDS", 200)
    parted = {r.doc_id: r for r in ngram_lm.score_documents(docs).collect()}
    assert parted.keys() == whole.keys() == set(range(len(TEXTS)))
    for key, r in parted.items():
        assert r.n_words == whole[key].n_words and math.isclose(r.log_score, whole[key].log_score, rel_tol=1e-9, abs_tol=1e-9)


def test_language_model_sends_only_shared_ngrams():
    # Made-up texts: two groups that share the words "a b c" and nothing else.
    bits = 40
    groups = [ngram_lm.Grams([b"a b c d e f", b"g h"], 5), ngram_lm.Grams([b"x y a b c z"], 5)]
    prints = [np.unique(g.hashes[: g.ends[2]] >> np.uint64(ngram_lm.HASH_BITS - bits)) for g in groups]
    for group, own, other in zip(groups, prints, reversed(prints)):
        group.count(np.isin(own, other), bits)
    asked = [g.asked_hashes.tolist() for g in groups]
    assert asked[0] == asked[1] and len(asked[0]) == 6
    packed = ngram_lm.packed_sorted(groups[0].asked_hashes)
    assert ngram_lm.unpacked_sorted(packed, 6).tolist() == asked[0]


def test_sketches_estimate_and_merge(spark, docs):
    sketched = sketches.with_sketch(docs, "text", "s")
    rows = {r.doc_id: r.s for r in sketched.collect()}
    assert rows[0] == rows[1] == rows[2] == [] and len(rows[3]) == 1 and len(rows[5]) == 116
    pair = spark.createDataFrame([(rows[5], rows[6], rows[8])], "a array<long>, b array<long>, c array<long>")
    near, far, inside = pair.select(sketches.resemblance("a", "b"), sketches.resemblance("a", "c"), sketches.containment("a", "b")).first()
    assert near > 0.85 and far == 0 and inside > 0.9
    parts = sketches.merge_sketches(sketched.where("doc_id IN (5, 8)").withColumn("k", F.lit(1)), ["k"], "s").first()
    assert parts.s == sorted({*rows[5], *rows[8]})[: sketches.KEPT]


def test_next_document_wraps_around(spark):
    docs = spark.createDataFrame([(i * 7, f"t{i}") for i in range(3000)], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in sketches.with_next(docs, ["text"]).collect()}
    assert got == {i * 7: f"t{(i - 1) % 3000}" for i in range(3000)}


def test_a_far_id_leaves_ranges_even(spark):
    ids = spark.range(8000).select(F.when(F.col("id") == 0, 1 << 50).otherwise(F.col("id")).alias("doc_id"))
    sizes = [r["count"] for r in ids.groupBy(sketches.id_range(ids).alias("r")).count().collect()]
    assert max(sizes) < 2 * sketches.NEIGHBOURS
    docs = ids.withColumn("text", F.col("doc_id").cast("string"))
    got = {r.doc_id: r.next_text for r in sketches.with_next(docs, ["text"]).collect()}
    assert got == {i: str(i - 1) for i in range(2, 8000)} | {1: str(1 << 50), 1 << 50: "7999"}


def test_chat_keeps_the_longest_snapshot(spark):
    # Made-up conversations: 1 is a beginning of 2, 3 equals 2, 4 differs in its last turn.
    turns = {1: ["hi", "yes?"], 2: ["hi", "yes?", "bye"], 3: ["hi", "yes?", "bye"], 4: ["hi", "no"], 5: [None]}
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", t) for c, ts in turns.items() for i, t in enumerate(ts)]
    got = {r.conv_id: r for r in chat.collapse_conversations(spark.createDataFrame(rows + rows[:1], "conv_id long, turn long, role string, text string")).collect()}
    assert sorted(got) == [2, 4, 5] and got[2].n_logged == 2
    assert got[4].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"


def test_chat_turns_without_an_id_stay_apart(spark):
    # Made-up turns: "hi" begins conversation 1, "yo" equals conversation 2, "a" comes twice.
    rows = [(1, 0, "user", "hi"), (1, 1, "user", "bye"), (2, 0, "user", "yo")] + [(None, i, "user", t) for i, t in enumerate(["hi", "yo", "a", "b", "a"])]
    got = chat.collapse_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    said = lambda *texts: "".join(f"<|im_start|>user\n{t}<|im_end|>\n" for t in texts)
    assert {(r.conv_id, r.n_turns, r.n_logged, r.text) for r in got} == {
        (1, 2, 1, said("hi", "bye")), (2, 1, 2, said("yo")), (None, 1, 2, said("a")), (None, 1, 1, said("b")),
    }


def test_url_rules_and_aliases(spark):
    link = '<html><link rel="canonical" href="{}"></html>'
    moved = '<meta http-equiv="refresh" content="0; url=/en/x">'
    rows = [
        (1, "https://a.example.org/p", link.format("http://b.net/es/1")),
        (2, "http://b.net/es/1#top", None),
        (3, "HTTP://WWW.Example.COM/en/x?q", link.format("http://b.net/es/1")),
        (4, "http://sub.example.com/en/y", moved),
        (5, "no scheme", ""), (6, None, None), (7, "http://c.org", link.format("http://d.org/")),
    ]
    rules = spark.createDataFrame(urls.HOST_RULES, "host string, path string, action string")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_pages(pages, rules).collect()}
    assert got == {
        1: ("a.example.org", "/p", None, "block"), 2: ("b.net", "/es/1", "net/es/", "block"),
        3: ("www.example.com", "/en/x", "www.example.com/en/", "allow"), 4: ("sub.example.com", "/en/y", "example.com/en/", "block"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("c.org", "", None, "allow"),
    }


@pytest.mark.parametrize("page,link,blocked", [
    ("http://a.org/1", "https://M.NET:443/es/y", "https://m.net/es/y"),
    ("http://a.org/1", "HTTP://m.net:80/x/./q/../../es/", "http://m.net/es/"),
    ("http://m.net/es/a", "?p=2#top", "http://m.net/es/a?p=2"),
    ("http://m.net/es/a/b", "../c/.", "http://m.net/es/c/"),
    ("http://m.net/es/a", "../../../up", "http://m.net/up"),
    ("http://m.net?q=/", "//N.net", "http://n.net/"),
])
def test_links_find_their_page_however_it_is_spelled(spark, page, link, blocked):
    html = f'<link rel="canonical" href="{link}">'
    pages = spark.createDataFrame([(1, page, html)], "page_id long, url string, html string")
    assert urls.page_links(pages).first().b == blocked


def test_block_reaches_another_spelling(spark):
    rows = [(1, "http://free.org/a", '<link rel="canonical" href="https://Bad.org/x/../y">'), (2, "https://bad.org/y", ""), (3, "http://FREE.org:80/a#part", "")]
    rules = spark.createDataFrame([("bad.org", "/y", "block")], "host string, path string, action string")
    judged = urls.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules)
    assert {r.page_id: r.verdict for r in judged.collect()} == {1: "block", 2: "block", 3: "block"}


def test_toxicity_catches_unseen_forms():
    # Made-up texts in which words that begin with "grumbl" stand for insults.
    rng = np.random.default_rng(0)
    def labelled(n, endings):
        texts = [rng.choice(WORDS, 60).tolist() for _ in range(n)]
        for i, words in enumerate(texts):
            if i % 2:
                words[rng.integers(60)] = "grumbl" + endings[i % len(endings)]
        return [" ".join(words) for words in texts], np.arange(n) % 2

    model = toxicity.train(*labelled(1000, ["ax", "ex", "ix", "ox", "ux"]))
    clean = [" ".join(rng.choice(WORDS, 20)) for _ in range(200)]
    for unseen in ("grumbled", "grumblzzy", "grumblings"):
        assert all(model.score(f"{text} {unseen}") > model.score(text) for text in clean)
    assert 0 <= model.score(None) == model.score("") <= 1
    assert toxicity.train([], np.zeros(0)).score("anything") < 0.5


def test_subwords_cover_a_long_run_of_letters():
    start = "x" * 100
    assert set(toxicity.subwords(start + "grumbled")) > set(toxicity.subwords("grumbled")[-4:])


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_record_job_gives_what_the_files_hold(spark, data_root, tokenizer):
    folder, before, texts = f"{data_root}/sf0.001", 0, {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array(_ids(tokenizer, r.text) + [2], "<u4")
        texts[r.doc_id] = before, len(ids), zlib.crc32(ids)
        before += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in records.token_records(spark, folder).collect()} == texts


def test_mix_tells_documents_without_an_id_apart(spark):
    rows = [(None, "x " * 9 + str(i), "a", i) for i in range(40)] + [(i, "y " * 10, "b", i) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _of int")
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs)).collect()
    for source in "ab":
        taken = sum(r.copies * r.size for r in mixed if r.source == source)
        assert abs(taken - next(r.target for r in mixed if r.source == source)) <= 10
    assert sorted(r._of for r in mixed) == sorted(r[3] for r in rows)


def test_chat_keeps_repeats_of_unnumbered_turns(spark):
    # Made-up turns; the numbered one was logged twice.
    rows = [(1, None, "user", t) for t in ("ok", "fine", "ok")] + [(2, 0, "user", "hello")] * 2
    got = {r.conv_id: r for r in chat.collapse_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (got[1].n_turns, got[1].text.count("ok"), got[2].n_turns) == (3, 2, 1)


def test_packing_takes_small_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id smallint, text string")
    assert {r.doc_id for r in packing.pack_documents(docs).collect()} == {1, None}


def test_toxicity_training_holds_each_word_once():
    texts = [" ".join(f"word{i}" for i in range(n)) for n in (30, 40, 50)]
    passages, _ = toxicity._passages(texts)
    assert len({id(w) for p in passages for w in p}) == 50
    held = toxicity._Subwords(["one", "", "another"])
    assert [g.tolist() for g in held] == [toxicity.subwords(w) for w in ("one", "", "another")]


def test_toxicity_learns_from_whole_texts(spark, monkeypatch):
    texts = [" ".join(f"w{i}" for i in range(n)) for n in (1, 24, 25, 700)]
    passages, source = toxicity._passages(texts)
    for i, text in enumerate(texts):
        assert {w for p, s in zip(passages, source) if s == i for w in p} == set(text.split())
    docs = spark.createDataFrame([(i // 2, "x" * 100) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    assert toxicity.labelled_sample(docs, labels, 5).groupBy("toxic").count().collect() == [(0, 5), (1, 5)]
    monkeypatch.setattr(toxicity, "SAMPLE_BYTES", 350)
    assert toxicity.labelled_sample(docs, labels).count() == 6
