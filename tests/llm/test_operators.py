"""Operators against plain Python versions of their definitions, on odd rows. All texts are made up."""

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from searchlight.llm import (blocks, bpe, chat, decontaminate, jobs, language, ngram_model, pii, quality, sharding,
                             simhash, token_counts)
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_tokens string, component_id string"


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, one row twice and one without id, with columns named like the operators' results."""
    rows = [(i, t, None if i % 3 else "en", None, len(t or ""), "own", "own", "own") for i, t in enumerate(plain.ODD_TEXTS)]
    return spark.createDataFrame(rows + [rows[9], (None, "no id", *rows[0][2:])], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


def texts(rows):
    return {r["doc_id"]: r for r in rows.collect() if r["doc_id"] is not None}


def test_pii_matches_its_patterns(odd, empty):
    for i, row in texts(pii.find_pii(odd)).items():
        want = plain.pii(plain.ODD_TEXTS[i])
        basic = [s for s in row["pii"] if s["kind"] in jobs.BASE_KINDS]
        assert [sum(s["kind"] == k for s in basic) for k in jobs.BASE_KINDS] == want[:4]
        assert plain.sha(",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in basic)) == want[4]
    found = {s["kind"] for r in texts(pii.find_pii(odd)).values() for s in r["pii"]}
    assert found == set(pii.KINDS)
    redacted = texts(pii.redact_documents(odd))
    assert redacted[18]["text"] == "[IBAN]" and redacted[0]["text"] is None
    assert redacted[9]["text"] == plain.ODD_TEXTS[9] and redacted[9]["score"] == "own"
    assert pii.find_pii(empty).count() == 0


def test_fingerprints_and_components_match_brute_force(spark, odd, empty):
    rows = texts(simhash.near_duplicates(odd))
    prints = {i: r["fingerprint"] % (1 << 64) for i, r in rows.items()}
    assert prints == {i: plain.fingerprint(plain.ODD_TEXTS[i]) for i in prints}
    assert {i: r["component_id"] for i, r in rows.items()} == plain.components(prints)
    kept = simhash.keep_one(odd)
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(plain.components(prints).values()))
    assert simhash.near_duplicates(empty).count() == 0


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    lines = [" ".join(f"{topic}{n}" for n in range(40)) for topic in "abcd"]
    rows = [(1, lines[0]), (1, lines[0]), (2, lines[0]), (2, lines[1]), (None, lines[1]), (None, lines[2]), (None, lines[2]),
            (None, lines[3]), (3, None), (4, "")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, lines[0]), (2, lines[1]), (None, lines[2]), (None, lines[3]), (3, None)], key=str)


@pytest.mark.parametrize("max_bits", [2, 4])
def test_no_link_is_lost_among_clustered_fingerprints(spark, max_bits):
    rng, prints = random.Random(5), set()
    for centre in [rng.getrandbits(64) for _ in range(40)]:
        for _ in range(12):
            prints.add(centre)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                centre ^= 1 << bit
    prints = sorted(simhash.signed(p) for p in prints)
    made = spark.createDataFrame([(p,) for p in prints], "fp long")
    got = {r["fp"]: r["label"] for r in simhash.link_fingerprints(made, max_bits).collect()}
    want = plain.components({p: p % (1 << 64) for p in prints}, max_bits)
    groups = lambda labels: {frozenset(k for k in labels if labels[k] == v) for v in set(labels.values())}
    assert groups(got) == groups(want)


def test_quality_measurements_match_brute_force(odd, empty):
    entries = quality.ledger(odd)
    for i, r in texts(entries.withColumn("bad", ~quality.passes("base"))).items():
        assert [r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "bad")] == \
            plain.quality(plain.ODD_TEXTS[i]), i
    failed = [r["failed"] for r in entries.collect()]
    for row in quality.ablation(entries, "2").collect():
        bit = 1 << list(quality.rules()).index(row["rule"])
        assert row["failing"] == sum(f & bit > 0 for f in failed)
        assert row["failing_only_this"] == sum(f == bit for f in failed)
    assert quality.ledger(empty).count() == 0


def test_tokens_are_those_of_the_public_library(spark, odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS_FILE)
    ranks = bpe.read_ranks(spark, path)
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, r in texts(bpe.decode_documents(bpe.encode_documents(odd, path), path)).items():
        text = plain.ODD_TEXTS[i] or ""
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == own.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()
    rng = random.Random(3)
    for size in (2, 30, 199, 400):
        piece = bytes(rng.choice(b"aabetn s\xc3\xa9") for _ in range(size))
        assert bpe.merge_short(piece, ranks) == bpe.merge_long(piece, ranks)
    assert bpe.encode_documents(empty, path).count() == 0


def test_token_counts_are_those_of_the_best_segmentation(odd, empty):
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁ab": -4.0, "bab": -3.5, "▁a": -2.2, "é": -5.0}

    def best(word):
        byte = min(pieces.values()) - 1
        ways = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(ways[end - 1][0] + size * byte, -(-ways[end - 1][1] + size))]
            options += [(ways[s][0] + pieces[word[s:end]], ways[s][1] - 1) for s in range(end) if word[s:end] in pieces]
            ways.append(max(options))
        return -ways[-1][1]

    words = {"▁" + "".join(random.Random(n).choices("abé😀", k=n % 9)) for n in range(200)}
    assert token_counts.trie_counts(words, pieces) == {w: best(w) for w in words}
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECES_FILE)
    rows = texts(token_counts.count_tokens(odd, path))
    assert all(r["n_words"] == len((plain.ODD_TEXTS[i] or "").split()) <= r["n_tokens"] for i, r in rows.items())
    assert token_counts.count_tokens(empty, path).count() == 0


def test_scores(odd, empty):
    training = F.coalesce(jobs.fold() != 1, F.lit(True))
    known = odd.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    want = plain.unigram_scores(list(enumerate(plain.ODD_TEXTS)))
    for i, r in texts(ngram_model.score_documents(known, training)).items():
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == want[i][:3]
        assert math.isclose(r["base_score"], want[i][3], rel_tol=1e-9) and r["score"] <= 0
    assert ngram_model.score_documents(odd, training).count() == odd.count()
    assert ngram_model.score_documents(empty, training).count() == 0


@pytest.mark.parametrize("block_bytes", [1, 2000, 1 << 30])
def test_filter_counts_are_right_to_a_factor_of_two(monkeypatch, block_bytes):
    monkeypatch.setattr(ngram_model, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(ngram_model, "PROBES_AT_ONCE", 500)
    rows = [(random.Random(n).getrandbits(63) - (1 << 62), n % 90 + 1) for n in range(3000)]
    keys, counts = np.array([k for k, _ in rows]).view(np.uint64), np.array([n for _, n in rows])
    own = ngram_model.segment_of(keys, 7)
    filled = [(s, ngram_model.fill_segment(keys[own == s], counts[own == s])) for s in set(own.tolist())]
    read = lambda asked: ngram_model.read_counts(ngram_model.filter_blocks(filled), asked, 7)
    got = read(keys)
    assert all(g >= n / 2 for g, (_, n) in zip(got, rows))
    assert np.mean([g > 2 * n for g, (_, n) in zip(got, rows)]) < 0.05
    unseen = np.random.default_rng(1).integers(0, 1 << 63, 3000).astype(np.uint64)
    assert np.mean(read(unseen) > 0) < 0.03


def test_each_block_of_the_filter_is_read_once_for_many_texts(monkeypatch):
    rng = random.Random(3)
    batches = [pd.Series([" ".join(rng.choices("abcdefghij", k=rng.randrange(30))) for _ in range(50)]) for _ in range(20)]
    everything = [t for batch in batches for t in batch]
    # The plain model: exact counts, known to readers as the middle of their power of two.
    words = [[*t.split(), "</s>"] for t in everything]
    single, pair = Counter(w for ws in words for w in ws), Counter(p for ws in words for p in zip(["<s>", *ws], ws))
    seen = lambda n: n if n < 2 else 2 ** (n.bit_length() - 1) * math.sqrt(2)
    whole, weight = 9999.0, ngram_model.PAIR_WEIGHT
    want = [sum(math.log10(weight * min(seen(pair[a, b]) / seen(single["</s>" if a == "<s>" else a]), 1)
                           + (1 - weight) * (seen(single[b]) + 0.5) / whole) for a, b in zip(["<s>", *ws], ws)) for ws in words]

    hashes, ends = ngram_model.Tokens()(everything)
    keys, counts = np.unique(np.concatenate((hashes, ngram_model.pair_keys(ngram_model.predecessors(hashes, ends), hashes))), return_counts=True)
    own = ngram_model.segment_of(keys, 40)
    monkeypatch.setattr(ngram_model, "BLOCK_BYTES", 1)
    filled = [(s, ngram_model.fill_segment(keys[own == s], counts[own == s])) for s in sorted(set(own.tolist()), reverse=True)]
    reads = Counter()

    def blocks():
        for block in ngram_model.filter_blocks(filled):
            reads.update(block[0].tolist())
            yield block

    for tokens, passes in ((1 << 30, 1), (len(hashes) // 3, 3)):
        monkeypatch.setattr(ngram_model, "TOKENS_IN_PASS", tokens)
        reads.clear()
        got = pd.concat(ngram_model.score_texts(iter(batches), hashes[:0], np.zeros(0), blocks, 40, whole))
        assert got["n_tokens"].tolist() == list(map(len, words))
        assert np.mean(np.isclose(got["score"], want)) > 0.8  # a filter can take a key for a more frequent one
        assert got["score"].sum() == pytest.approx(sum(want), rel=0.01)
        assert len(reads) == len(filled) and set(reads.values()) <= {passes, passes + 1}


def test_scoring_many_texts_needs_little_memory_for_each_token():
    batches = [pd.Series([" ".join(map(str, range(n, n + 1000))) for n in range(at, at + 100)]) for at in range(0, 1500, 100)]
    tracemalloc.start()
    try:
        tokens = sum(part["n_tokens"].sum() for part in ngram_model.score_texts(
            iter(batches), np.zeros(0, np.uint64), np.zeros(0), lambda: iter(()), 40, 9999.0))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert tokens == 1_501_500
    assert peak / tokens < 60  # bytes


def test_pairs_seen_once_count_however_the_filter_is_split(spark, monkeypatch):
    words = [f"w{n}" for n in range(2000)]
    docs = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(words[::-1]))], "doc_id long, text string")
    # Under the model each word has count 1, and in the learned order each pair too; the end token as well.
    smoothed = (1 - ngram_model.PAIR_WEIGHT) * 1.5 / (2001 + 0.5 * 2002)
    want = [2001 * math.log10(ngram_model.PAIR_WEIGHT + smoothed), 2001 * math.log10(smoothed)]
    for segment_text, block_bytes in ((500_000, 32_000_000), (1000, 1)):
        monkeypatch.setattr(ngram_model, "SEGMENT_TEXT", segment_text)
        monkeypatch.setattr(ngram_model, "BLOCK_BYTES", block_bytes)
        got = texts(ngram_model.score_documents(docs, F.col("doc_id") == 0))
        assert [got[0]["score"], got[1]["score"]] == pytest.approx(want, rel=0.02)


def test_conversations_come_back(spark):
    hard = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", "<~s> <~~/s> <|im_end|", "", None, "a\n\nb", "~<", "<|im_start|>"]
    rows = [(c, t, role, hard[(c + t) % len(hard)]) for c in range(8) for t, role in enumerate(["user", "assistant", None, "assistant", "odd\nrole~1"])]
    made = chat.format_conversations(spark.createDataFrame(rows + [rows[0]], "conv_id long, turn long, role string, text string"))
    read = made.withColumns({"turns": chat.parse(F.col("formatted")), "learned": chat.learned_text(F.col("formatted"), F.col("loss_spans"))})
    for r in read.collect():
        own = sorted([(t, role or "", text or "") for c, t, role, text in rows + [rows[0]] if c == r["conv_id"]])
        assert [(t["role"], t["text"]) for t in r["turns"]] == [o[1:] for o in own] and r["n_turns"] == len(own)
        assert r["learned"] == "".join(o[2] for o in own if o[1] == "assistant")
        assert "</s>" not in r["formatted"] and r["formatted"].count("<|im_end|>") == len(own)
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_shards_are_equal_and_gapless(spark, odd, empty):
    words = random.Random(1)
    rows = [(i, "copy " * 20 if i % 3 == 0 else "x" * words.randint(0, 400), words.choice(["en", "de", None]), "s") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for shards in (5, 8):
        got = sharding.shard_documents(docs, shards=shards).toPandas()
        assert len(got) == 3000 and set(got["shard"]) == set(range(shards))
        assert got.groupby("shard")["size"].sum().agg(["min", "max"]).diff().iloc[1] <= 0.05 * got["size"].sum() / shards
        assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert sharding.shard_documents(odd, target_bytes=5000).count() == odd.count()
    assert sharding.shard_documents(empty, shards=8).count() == 0


def test_edit_distance():
    def full(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = random.Random(6)
    for _ in range(300):
        a, b = (rng.choices((1, 2, 3), k=rng.randint(0, 9)) for _ in range(2))
        for most in (0, 1, 3, 9):
            assert decontaminate.edit_distance(a, b, most) == min(full(a, b), most + 1)


def test_benchmark_items_are_found_despite_edits(spark, odd):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(400)]
    items = [(n, " ".join(rng.choices(vocabulary, k=rng.randint(10, 40)))) for n in range(30)]
    docs, want = [], {}
    for doc in range(300):
        words = rng.choices(vocabulary, k=60)
        if doc % 3 == 0:
            item, text = items[doc % 30]
            copy = text.split()
            for _ in range(int(decontaminate.MAX_EDITS * len(copy)) // 2):
                copy[rng.randrange(len(copy))] = "changed"
            words[20:20] = [w.upper() + "," for w in copy]
            want[doc] = item
        docs.append((doc, " ".join(words)))
    benchmark = spark.createDataFrame([*items, (90, None), (91, "too short")], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    hits = {r["doc_id"]: {h["item_id"] for h in r["benchmark_hits"]} for r in decontaminate.find_benchmark_items(table, benchmark).collect()}
    assert np.mean([want[d] in hits[d] for d in want]) >= 0.97
    assert not any(hits[d] for d in hits if d not in want)
    assert decontaminate.drop_contaminated(odd, benchmark).count() == odd.count()
    assert decontaminate.drop_contaminated(odd, benchmark.limit(0)).count() == odd.count()


@pytest.mark.parametrize("kind", ["removed together", "removed", "added together", "added", "replaced"])
def test_copies_with_the_most_edits_are_found(kind):
    rng = random.Random(8)
    vocabulary = [f"w{n}" for n in range(400)]
    items = [rng.choices(vocabulary, k=rng.randint(15, 40)) for _ in range(30)]
    texts, most = [], []
    for n in range(300):
        copy = list(items[n % 30])
        edits = decontaminate.allowed_edits(len(copy))
        most.append(edits)
        if kind.endswith("together"):
            at = rng.randrange(5, len(copy) - edits - 5)
            copy[at:at + edits * kind.startswith("removed")] = ["new"] * edits * kind.startswith("added")
        else:
            for at in sorted(rng.sample(range(len(copy)), edits), reverse=True):
                copy[at:at + (kind != "added")] = [] if kind == "removed" else ["new"]
        before, after = rng.choices(vocabulary, k=n % 7), rng.choices(vocabulary, k=n % 3 * 20)
        texts.append(" ".join(before + copy + after))
    found = decontaminate.Benchmark([(n, " ".join(item)) for n, item in enumerate(items)]).search(texts)
    hits = [{h["item_id"]: h for h in own} for own in found]
    assert np.mean([n % 30 in own for n, own in enumerate(hits)]) >= 0.97
    assert all(own[n % 30]["distance"] <= most[n] for n, own in enumerate(hits) if n % 30 in own)
    assert all(h["first_word"] + h["n_words"] <= len(text.split()) for text, own in zip(texts, found) for h in own)


def test_short_items_and_items_without_id_are_found(spark):
    long = "one two three four five six seven eight nine ten"
    items = [(1, "Blue whales sing"), (None, long), (None, "paris"), (3, "水是生命之源我们每天都要喝水"), (4, "水是"), (5, " ")]
    asked = ["all blue whales, sing!", "blue whales", "sing paris", f"x {long} y", "因为水是生命之源我们每天都要喝水。", "blue", "whales sing", None]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    hits = {i: [(h["item_id"], h["first_word"], h["n_words"]) for h in r["benchmark_hits"]]
            for i, r in texts(decontaminate.find_benchmark_items(docs, benchmark)).items()}
    assert hits == {0: [(1, 1, 3)], 1: [], 2: [(None, 1, 1)], 3: [(None, 1, 10)], 4: [(3, 2, 14), (4, 2, 2)], 5: [], 6: [], 7: []}
    assert sorted(texts(decontaminate.drop_contaminated(docs, benchmark))) == [1, 5, 6, 7]


def test_held_out_texts_get_their_language(spark, odd, empty):
    common = {"en": "the of and that with this from have which water", "de": "der die und das nicht mit sich auch wird wasser",
              "fr": "les des une dans pour que avec leur cette eau", "es": "los las una por para que con del esta agua"}
    rng = random.Random(4)
    make = lambda lang, n: " ".join(rng.choices(common[lang].split(), k=n))
    train = spark.createDataFrame([(lang, make(lang, 60)) for lang in common for _ in range(30)], "lang string, text string")
    model = language.train(train)
    asked = [(i, lang, make(lang, 12)) for i, lang in enumerate(list(common) * 10)]
    got = texts(language.identify(spark.createDataFrame(asked, "doc_id long, truth string, text string"), model))
    assert np.mean([r["lang_pred"] == r["truth"] for r in got.values()]) >= 0.95
    rows = texts(language.identify(odd, model))
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in plain.ODD_TEXTS[i] or "")) for i, r in rows.items())
    assert language.identify(odd, language.train(empty)).where("lang_pred != 'und'").count() == 0


def test_languages_outside_the_known_families_are_told_apart(spark):
    words = {"en": "water house with that", "el": "νερό σπίτι με αυτό", "ka": "წყალი სახლი ეს რომ", "vi": "nước nhà với rằng"}
    model = language.train(spark.createDataFrame([(lang, text) for lang, text in words.items() for _ in range(3)], "lang string, text string"))
    assert model.families == {"germanic": ["en"], "other": ["el", "ka", "vi"]} and len(model.duels) == 1 + 3
    got = language.identify(spark.createDataFrame(list(words.items()), "truth string, text string"), model).collect()
    assert all(r["lang_pred"] == r["truth"] for r in got)


def test_copies_of_a_text_are_learned_once(spark):
    rows = [("en", f"the same text number {n % 3}") for n in range(900)] + [("de", "noch ein Text")]
    sample = language.training_sample(spark.createDataFrame(rows, "lang string, text string"), 300)
    assert sorted(r["lang"] for r in sample.collect()) == ["de", "en", "en", "en"]


def test_documents_stay_when_no_language_can_be_learned(spark, odd):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, unlabelled, "")
    assert kept.columns == odd.columns and kept.where("lang IS NOT NULL").count() == 0
    assert set(texts(kept)) == {i for i, text in enumerate(plain.ODD_TEXTS) if any(c.isalpha() for c in text or "")}


def test_texts_travel_in_small_batches_unless_the_session_has_a_limit(spark):
    docs = spark.range(1)
    before = spark.conf.get(blocks.BATCH_BYTES_SETTING, None)
    try:
        spark.conf.unset(blocks.BATCH_BYTES_SETTING)
        blocks.in_small_batches(docs)
        assert spark.conf.get(blocks.BATCH_BYTES_SETTING) == blocks.BATCH_BYTES
        spark.conf.set(blocks.BATCH_BYTES_SETTING, "1m")
        blocks.in_small_batches(docs)
        assert spark.conf.get(blocks.BATCH_BYTES_SETTING) == "1m"
    finally:
        spark.conf.set(blocks.BATCH_BYTES_SETTING, before or blocks.BATCH_BYTES)
