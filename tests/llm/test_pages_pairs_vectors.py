"""Page texts, token alignment and hard negatives against plain versions. All pages, texts and vectors are made up."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from searchlight.llm import hard_negatives, html_text, jobs, sharding, token_alignment

PAGE = ("<html><head><title>t</title></head><body><header>Site</header><nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav>"
        "<article class='post id-{n}'><h1>Title {n}</h1>{body}<div class='share-box'>Share</div></article>"
        "<div class=comments><article class=comment><p>Nice {n}</p></article></div><aside>More</aside>"
        "<form>Mail <input></form><script>var a = '</p>';</script><footer>&copy; us</footer></body></html>")
PLAIN = ("<body><div><a href=/>Home</a> <a href=/n>News</a></div><div id=text><h2>Head {n}</h2>{body}</div>"
         "<div class=cookie-notice>We use cookies</div><div id=legal>All rights reserved, as ever</div>")
BODIES = ["<p>One &amp; two<p>three\n <b>bold</b>&nbsp;end</p>", "<p>a &lt;b&gt; c</p><h2>Sub</h2><p>d</p><ul><li>x<li>y</ul>", "<p>only <!-- no <p> --> this"]
TEXTS = ["One & two\n\nthree bold end", "a <b> c\n\nSub\n\nd\n\nx\n\ny", "only this"]


def test_main_text_of_pages(spark):
    rows = [(n, "https://a.example/x", PAGE.format(n=n, body=b), "own") for n, b in enumerate(BODIES)]
    rows += [(10 + n, "http://b.example", PLAIN.format(n=n, body=b), "own") for n, b in enumerate(BODIES)]
    rows += [(20, None, None, None), (21, "http://b.example/q?x", "", "own"), (22, "odd url", "<p>a" + "<div>" * 500 + "deep", "own"), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, part string").repartition(4)
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    for n, text in enumerate(TEXTS):
        assert found[n] == f"Title {n}\n\n{text}"
        assert found[10 + n] == f"Head {n}\n\n{text}"
    assert found[20] == found[21] == "" and found[22] == "a\n\ndeep"
    kept = html_text.extract_text(pages)
    assert kept.columns == [*pages.columns, "text"] and kept.count() == len(rows)
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_mismatches_become_optional_repeated_or_slots():
    wrapper = None
    for page in ("<ul><li>a</ul><p>x</p>", "<ul><li>b<li>c</ul><div>ad</div><p>x</p>", "<p>x</p><h2>s</h2><p>y</p>"):
        new = html_text.page_wrapper(html_text.blocks_of(page))
        wrapper = html_text.align_wrappers(wrapper, new) if wrapper else new
    assert html_text.written(wrapper) == "ul(li(#)+)? div(#)? (p(#)+ h2(#)?)+"


@pytest.mark.parametrize("page", ["<a " * 50_000, "<!--" * 50_000, "<script>" * 50_000, "<noscript>" * 50_000, "<div>" * 50_000, "<a \"" * 50_001])
def test_broken_pages_take_linear_time(page):
    assert html_text.main_text(page, {"#": True}) == ""


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_alignment(texts):
    """Groups and linked pairs of each text, by comparing token ends one by one."""
    first = Tokenizer.from_file(vocabulary(jobs.BYTE_LEVEL_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=vocabulary(jobs.PIECES_FILE))
    size_a = {n: len(t) for t, n in first.get_vocab().items()}  # one character stands for one byte
    result = []
    for text in texts:
        whole = " " + (text or "")
        b = second.encode(text or "")
        pieces = [bytes([int(second.id_to_piece(n)[3:5], 16)]) if second.is_byte(n) else second.id_to_piece(n).replace("▁", " ").encode() for n in b]
        if not text or b"".join(pieces) != whole.encode():
            result.append(None)
            continue
        a = first.encode(whole, add_special_tokens=False).ids
        ends_a, ends_b = np.cumsum([size_a[n] for n in a]), np.cumsum([len(p) for p in pieces])
        cuts = [0, *sorted(set(ends_a.tolist()) & set(ends_b.tolist()))]
        result.append([([n for n, e in zip(a, ends_a) if lo < e <= hi], [n for n, e in zip(b, ends_b) if lo < e <= hi])
                       for lo, hi in zip(cuts, cuts[1:])])
    return result


@pytest.mark.parametrize("at_hand", [3, 1_000_000])
def test_token_alignment_matches_plain_version(spark, at_hand):
    texts = [None, "", " ", "The cat sat.", "The cat sat.", "  two  spaces\n\n", "naïve façade ßtraße", "<|endoftext|> </s> <s>",
             "ﬁ ligature and ½", "日本語のテキスト 😀", "a" * 3000, "▁ low line", "x\x00y", "The dog sat on the cat. " * 40]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(None, "The cat sat.", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copies string").repartition(3)
    found = token_alignment.align_documents(docs, vocabulary(jobs.BYTE_LEVEL_FILE), vocabulary(jobs.PIECES_FILE), at_hand=at_hand)
    assert found.count() == len(rows)
    want = plain_alignment([t for _, t, _ in rows])
    held = Counter(p for groups in want if groups for p in {(a, b) for x, y in groups for a in x for b in y})
    for row in found.where("doc_id IS NOT NULL").collect():
        groups = want[row["doc_id"]] or []
        links = [(a, b) for x, y in groups for a in x for b in y]
        assert row["groups"] == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert [row[m] for m in token_alignment.MEASURES] == [
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
            sum(held[p] == max(n for q, n in held.items() if q[0] == p[0]) for p in set(links) for _ in range(links.count(p))),
            sum(held[p] for p in links)]
    assert token_alignment.align_documents(docs.limit(0), vocabulary(jobs.BYTE_LEVEL_FILE), vocabulary(jobs.PIECES_FILE)).count() == 0


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 7)
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(12, 6))
    vectors = np.round(middles[rng.integers(0, 12, 900)] + 0.2 * rng.normal(size=(900, 6)), 1)
    vectors[::3] = vectors[0]  # a third of all rows alike
    labels = rng.integers(0, 4, 900).tolist()
    rows = [(i, v.tolist(), n) for i, (v, n) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (1000, [1.0] * 6, None), (1100, [float("nan")] * 6, 1), (1200, [None] * 6, 1), (None, [1.0] * 6, 1), rows[30], rows[31]]
    found = hard_negatives.mine(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(4),
                                F.col("vec_id") % 30 == 0)
    whole = np.floor(vectors * 256).astype(int)
    want = []
    for anchor in range(0, 900, 30):
        scores = (whole @ whole[anchor]).tolist()
        ranked = sorted(range(900), key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if labels[i] == labels[anchor] and i != anchor][:5]:
            fits = [i for i in ranked if labels[i] != labels[anchor] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            want += [(anchor, p, r, i, scores[p], scores[i]) for r, i in enumerate(fits[:5], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert hard_negatives.mine(spark.createDataFrame(odd[:4], "vec_id long, embedding array<double>, label int"), F.lit(True)).count() == 0


def test_tree_leaves_out_far_subtrees():
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(8, 5))[rng.integers(0, 8, 4000)] * 100 + rng.normal(size=(4000, 5))).round()
    tree = hard_negatives.SplitTree(rows[:1000], 4.0, float((rows ** 2).sum(axis=1).max()))
    leaf, tree.ranges = tree.place(rows)
    scores = rows[:50] @ rows.T
    low = np.sort(scores, axis=1)[:, -10]
    visits = tree.visits(rows[:50], np.zeros(50), tree.radius(rows[:50], low))
    assert all(visits[i, leaf[j]] for i, j in zip(*np.nonzero(scores >= low[:, None])))
    assert visits.mean() < 0.5


def test_copies_share_a_shard(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text number "), (F.col("id") % 20_000)).alias("text"),
                                      F.lit("en").alias("lang"))
    placed = sharding.shard_documents(docs, shards=8)
    shards = placed.join(docs, "doc_id").groupBy("text").agg(F.count_distinct("shard").alias("n"), F.max("size").alias("size"),
                                                             F.first("text_crc32").alias("crc"))
    assert shards.where("n > 1").count() == 0
    assert all(r["size"] == len(r["text"]) + 1 and r["crc"] == zlib.crc32(r["text"].encode()) for r in shards.limit(500).collect())
    sizes = [r["s"] for r in placed.groupBy("shard").agg(F.sum("size").alias("s")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)
