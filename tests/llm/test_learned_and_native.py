"""Toxicity, likeness, page text, chat formatting and mixing."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import numpy as np

from playlog.llm import chat, html_text, lm_scores, mixing, toxicity
from playlog.llm.html_blocks import blocks
from playlog.llm.queries import held_out, toxicity_model
from pyspark.sql import functions as F


def auc(scores, labels):
    order = np.argsort(np.argsort(scores)) + 1
    n = labels.sum()
    return (order[labels].sum() - n * (n + 1) / 2) / n / (~labels).sum()


def test_toxicity_on_held_out_labels(spark, tables):
    folder = tables["sf0.01"]
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity_model(documents, labels)
    rows = toxicity.score_toxicity(documents, model).join(labels, "doc_id").where(held_out()).toPandas()
    assert auc(rows["score"].to_numpy(), rows["toxic"].to_numpy() == 1) > 0.7
    assert ((rows["score"] >= 0.3) & (rows["toxic"] == 0)).mean() < 0.05


def test_toxicity_learns_from_positive_and_unlabelled_texts(spark):
    # Made-up texts: "xylobad" and its inflections stand for insults.
    rng = np.random.default_rng(1)
    rows = []
    for i in range(1200):
        words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(30)]
        if i % 5 == 0:
            words[3] = "Xylobad" + "abcdefgh"[i // 5 % 8]
        rows.append((i, " ".join(words)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    confirmed = spark.range(0, 600, 5).withColumnRenamed("id", "doc_id")
    model = toxicity.train_toxicity(documents, confirmed, 0.2)
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "word " * 50_000)], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(documents.unionByName(odd), model).collect()}
    assert np.mean([(scores[i] >= 0.3) == (i % 5 == 0) for i in range(1200)]) > 0.99
    assert scores[-1] == scores[-2] == scores[-3] < 0.3
    nothing = toxicity.train_toxicity(documents, confirmed.limit(0), 0.0)
    assert nothing.scores(documents.limit(1).toArrow()["text"].combine_chunks())[0] < 1e-6


def test_likeness_tells_held_out_texts_apart(spark):
    rng = np.random.default_rng(3)
    kinds = [[f"w{k}" for k in range(200)], [f"w{k}" for k in range(199, -1, -1)]]
    rows = []
    for i in range(400):
        at = rng.integers(0, 190, 20)
        rows.append((i, " ".join(w for a in at for w in kinds[i % 2][a : a + 6])))
    documents = spark.createDataFrame([*rows, (400, None), (401, " ")], "doc_id long, text string")
    targets = spark.range(0, 200, 2).withColumnRenamed("id", "doc_id")
    found = {r["doc_id"]: r for r in lm_scores.score_difference(documents, targets).collect()}
    later = np.arange(200, 400)
    assert auc(-np.array([found[i]["difference"] for i in later]), later % 2 == 0) > 0.95
    assert found[400]["difference"] is None and found[401]["n_tokens"] == 0
    assert lm_scores.score_difference(documents.limit(0), targets).count() == 0


def test_likeness_counts_every_word_as_itself(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{int(k)}" for k in rng.zipf(1.3, n) % 5000) for n in rng.integers(0, 120, 600)]
    rows = [*enumerate(texts), (7, texts[7]), (8, "another text of one id")]
    words = [text.split() for _, text in rows]
    vocabulary = len({w for ws in words for w in ws})
    assert vocabulary > 2000
    pairs, single, context = ([Counter(), Counter()] for _ in range(3))
    for (i, _), ws in zip(rows, words, strict=True):
        pairs[i % 3 == 0].update(zip([None, *ws], ws))
        single[i % 3 == 0].update(ws)
        context[i % 3 == 0].update([None, *ws][:-1] if ws else [])
    n = [sum(c.values()) for c in single]
    expected = []
    for (i, _), ws in zip(rows, words, strict=True):
        losses = []
        for side, scale in ((1, 1.0), (0, n[1] / n[0])):
            loss = 0.0
            for a, b in zip([None, *ws], ws):
                prior = lm_scores.PRIOR * (scale * single[side][b] + 1) / (scale * n[side] + vocabulary)
                loss -= np.log((scale * pairs[side][a, b] + prior) / (scale * context[side][a] + lm_scores.PRIOR))
            losses.append(loss / len(ws) if ws else -1.0)
        expected.append((i, len(ws), *losses))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    targets = spark.range(0, 600, 3).withColumnRenamed("id", "doc_id")
    found = lm_scores.score_difference(documents, targets).drop("difference").fillna(-1.0).collect()
    assert np.allclose(sorted(map(tuple, found)), sorted(expected), atol=1e-5)


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><ul><li><a href="/">Home</a><li><a href=x>News
</a></ul></nav><div class="ad">Buy now, it is cheap.</div><article><h1>A &amp; B</h1><p>First   line<br>goes <b>on</i> here.
<p>Second, caf&eacute; &lt;3.</p></article><section class="comments"><p>Nice article, thank you!</p></section><footer>&copy; me</footer>"""


def test_page_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<article><p>" + "long text. " * 100_000)]
    found = {r["page_id"]: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1]["text"] == "A & B\n\nFirst line goes on here.\n\nSecond, café <3."
    assert found[2]["text"] == found[3]["text"] == ""
    assert found[4]["n_chars"] == 11 * 100_000 - 1


def test_labeller_on_unseen_pages():
    rng = np.random.default_rng(77)
    pages = [html_text.random_page(rng) for _ in range(200)]
    found = html_text.trained_labeller().label([html_text.features(p) for p, _ in pages])
    assert np.mean(np.concatenate(found) == np.concatenate([y for _, y in pages])) > 0.98


def test_blocks_of_broken_markup():
    assert [b.text for b in blocks("<p>a<div>b</p>c</span></div>d<li>e<li>f &am")] == ["a", "b", "c", "d", "e", "f &am"]
    assert blocks("<style>p{}</style><!-- x -->") == []


def test_silent_elements_stay_silent_at_any_depth():
    # Made-up markup: texts that are no part of the page.
    nested = "<noscript><div><ul><li>no</li></ul></div></noscript><svg><g><g><g><g><text>no</text></g></g></g></g></svg>"
    deep = "<div>" * 600 + "<script>no()</script><b>yes</b>" + "</div>" * 600
    assert [b.text for b in blocks(f"<p>one</p>{nested}<p>two</p>{deep}<p>three</p>")] == ["one", "two", "yes", "three"]


def test_every_speaker_becomes_the_assistant(spark):
    # A made-up dialogue of three speakers.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 3, "cid", None), (1, 3, "cid", None), (2, 0, None, "?"), (None, 0, "ann", "x")]
    segments = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    rows = segments.collect()
    assert len(rows) == 3 * 4 + 1 + 1
    for r in rows:
        learned = r["segment"][r["learn_from"] : r["learn_to"]]
        assert bool(learned) == (r["role"] == "assistant") and (not learned or learned.endswith(chat.END))
        assert r["segment"].count(chat.END) == 1
    text = {r["perspective"]: r["text"] for r in chat.whole_dialogues(segments).where("conv_id = 1").collect()}
    assert text["bob"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=cid\n<|im_end|>\n"
    )


def test_budgets_go_to_siblings_before_relatives(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10.0), ("a", "y", 1000.0), ("b", "x", 30.0), ("b", "y", 20.0)], "top string, leaf string, capacity double"
    )
    found = {(r["top"], r["leaf"]): r["budget"] for r in mixing.leaf_budgets(leaves, ["top", "leaf"], {"top": {"a": 1.0, "b": 1.0}}, 80.0).collect()}
    assert found == {("a", "x"): 10.0, ("a", "y"): 30.0, ("b", "x"): 20.0, ("b", "y"): 20.0}
    found = {(r["top"], r["leaf"]): r["budget"] for r in mixing.leaf_budgets(leaves, ["top", "leaf"], {}, 200.0).collect()}
    assert found == {("a", "x"): 10.0, ("a", "y"): 140.0, ("b", "x"): 30.0, ("b", "y"): 20.0}


def test_mixing_meets_weights_and_repeats_small_sources(spark):
    rows = [(i, "word " * (i % 7 + 1), "big" if i % 10 else "small", "s") for i in range(5000)] + [(5000, None, None, "s"), (5001, "", "big", "s")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, epoch string")
    chosen = mixing.mix_sources(documents, ["source"], {"source": {"big": 3.0, "small": 1.0}}, max_epochs=4)
    sums = {r["source"]: r["n"] for r in chosen.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    total = sum(len((t or "").split()) for _, t, _, _ in rows)
    assert abs(sums["small"] - total / 4) < 8 and abs(sums["big"] - total * 3 / 4) < 8
    assert chosen.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    assert chosen.where("source = 'small'").agg(F.max("epoch")).first()[0] == 3
    assert mixing.mix_sources(documents.limit(0), ["source"], {}).count() == 0


def test_pipeline_mix_repeats_scarce_kinds_up_to_their_weights(spark):
    sizes = {"note": (100, 60), "article": (400, 120), "long read": (4000, 4)}
    rows = [(kind, "word " * n) for kind, (n, count) in sizes.items() for _ in range(count)]
    documents = spark.createDataFrame([(i, text, "en", "s") for i, (_, text) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.mix(spark, documents, "")
    assert mixed.columns == documents.columns
    words = {kind: 0 for kind in sizes}
    for r in mixed.select("doc_id").collect():
        words[rows[r["doc_id"]][0]] += sizes[rows[r["doc_id"]][0]][0]
    total = sum(n * count for n, count in sizes.values())
    for kind, share in (("note", 0.1), ("article", 0.6), ("long read", 0.3)):
        assert total * share - sizes[kind][0] <= words[kind] <= total * share
