"""Language identification, scoring, mixing and page text, on small made-up rows."""

import math
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossframe.llm import text_scoring
from lossframe.llm.html_text import extract_text, visible_text
from lossframe.llm.language_id import learn_profiles, predict_language
from lossframe.llm.source_mixing import mix_sources
from lossframe.llm.text_scoring import BitMixer, score_texts


def test_language_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    train = docs.filter("doc_id % 2 = 0")
    profiles = learn_profiles(train)
    right = predict_language(docs.filter("doc_id % 2 = 1"), profiles).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 ?!"), (4, "the")], "doc_id long, text string")
    assert [row.lang_pred == "und" for row in predict_language(odd, profiles).orderBy("doc_id").collect()] == [True, True, True, False]
    assert {row.lang_pred for row in predict_language(odd, learn_profiles(train.limit(0))).collect()} == {"und"}


def test_scores(spark):
    texts = ["The cat sat on the mat"] * 3 + ["the dog", "", None, "zebra zebra the", "the dog"]
    docs = spark.createDataFrame([(min(i, 6), text) for i, text in enumerate(texts)], "doc_id long, text string")
    tokens = lambda text: (text or "").lower().split() + [None]
    counts = Counter(token for text in texts[:4] for token in tokens(text))
    total = sum(counts.values())
    rows = score_texts(docs, docs.filter("doc_id < 4")).collect()
    assert len(rows) == len(texts)
    got = sorted((row.doc_id, row.n_tokens, row.n_known, round(row.base_score, 9)) for row in rows)
    assert got == sorted((min(i, 6), len(tokens(text)), sum(counts[token] > 0 for token in tokens(text)),
                          round(sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens(text)), 9))
                         for i, text in enumerate(texts))
    scores = {row.doc_id: row.score / max(1, row.n_bytes) for row in rows}
    assert scores[4] == scores[5] == 0 > scores[0]
    assert all(row.train_tokens == total for row in rows)


def test_contexts_share_no_counts():
    events = Counter(bytes(random.Random(i).choices(b"ab\xc3", k=5)) for i in range(500))
    keys = np.array([int.from_bytes(event, "big") for event in events], dtype=np.uint64)
    pairs = np.zeros(1 << 16)
    for event, n in events.items():
        pairs[event[3] << 8 | event[4]] += n
    counts = BitMixer(pairs)._counts(keys, np.array(list(events.values())))
    for i, event in enumerate(events):
        for order in (1, 2, 3, 4):
            for known in range(9):
                assert counts[known, order - 1, i] == sum(
                    n for other, n in events.items() if other[4 - order:4] == event[4 - order:4] and other[4] >> 8 - known == event[4] >> 8 - known)


def test_long_texts_teach_the_mixer_and_rare_events_are_joined(spark, monkeypatch):
    words = random.Random(1).choices(["tree", "house", "river", "stone", "bread", "water"], k=9000)
    docs, training = [spark.createDataFrame([(1, " ".join(part))], "doc_id long, text string") for part in (words[:50], words[50:])]
    score = lambda: score_texts(docs, training).first().score
    learned = score()
    monkeypatch.setattr(text_scoring, "FREQUENT_EVENTS", 0)
    assert score() == pytest.approx(learned)
    monkeypatch.setattr(text_scoring, "ROUNDS", 0)
    assert score() < learned


def test_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), source) for i, source in enumerate(["a"] * 900 + ["b"] * 300 + [None] * 20 + ["c"] * 300)]
    docs = spark.createDataFrame([*rows, (-1, None, "a"), (-2, "", "b")], "doc_id long, text string, source string")
    mixed = mix_sources(docs)
    by_source = {row.source: row for row in mixed.groupBy("source").agg(
        F.sum("size").alias("size"), F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()}
    total = sum(row["size"] for row in by_source.values())
    assert sum(row.target for row in by_source.values()) == pytest.approx(total)
    # Weights a 1, b 2, c 3, null 1: the small source without a name stops at three times its size.
    assert by_source[None].target == 3 * by_source[None]["size"]
    assert by_source["b"].target == pytest.approx(2 * by_source["a"].target)
    assert all(abs(row.taken - row.target) <= 4 and row.most <= 3 for row in by_source.values())
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(map(tuple, mix_sources(docs.repartition(3)).collect()), key=str)
    assert mix_sources(docs.limit(0)).count() == 0


def test_visible_text_keeps_the_layout(spark):
    page = """<head><title>t</title></head><h1>Head</h1>in <b>line</b>&amp;more<p>one<p>two<br>three<ul><li>a<li>b<ol start=3><li>c</ol></ul>
    <table><tr><th>Name<th>Qty<tr><td>apple pie<td>3</table><div style="display:none">no</div><i hidden>no</i><script>"</p>"</script></section>end"""
    assert visible_text(page) == ("Head\n\nin line&more\n\none\n\ntwo\nthree\n\n* a\n* b\n   3. c\n\nName       Qty\napple pie  3\n\nend")
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<div>" * 5000 + "deep"), (4, "<td>cell</table><li>x <"), (5, "plain")], "page_id long, html string")
    assert [row.text for row in extract_text(pages).orderBy("page_id").collect()] == ["", "", "deep", "cell\n* x <", "plain"]


def test_cells_without_a_row_get_one():
    assert visible_text("<table><th>A<th>B<tr><td>1<td>2</table>") == "A  B\n1  2"
    for part in ("thead", "tbody", "tfoot"):
        assert visible_text(f"<table><td>A<td>B<{part}><td>1<td>2</table>end") == "A  B\n1  2\n\nend"
    assert visible_text("<table><tr><td>x<td><table><td>A</td></tr><td>B</table><td>y</table>") == "x  A  y\n   B"


def test_a_head_without_end_tag_ends_at_the_body():
    for body in ("<body>seen", "<p>seen", "seen", "<noscript><img src=x></noscript><div>seen</div>"):
        assert visible_text(f"<html><head><meta charset=utf-8><title>no</title><style>no</style><script>no</script>\n{body}") == "seen"
    assert visible_text("<head><template><p>no</p></template></head><body>seen") == "seen"


def test_text_of_drawings_and_formulas():
    drawing = """<svg><title/><title>no</title><desc>no</desc><metadata>no</metadata><path style="display:none"/><text>one</text><text>two</text></svg>"""
    assert visible_text(f"<p>see {drawing}, end") == "see one two, end"
    formula = "<math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></semantics></math>"
    assert visible_text(f"so {formula}.<desc>kept</desc>") == "so x=1.kept"


def test_long_and_deep_pages_take_time_by_length():
    for part in ("<a ", "<div>", "<b>x</b>", "<svg><g>", "<p><table><div>", "<a '", "<td>", '<i title="> '):
        page = part * (1_000_000 // len(part))
        start = time.process_time()
        visible_text(page)
        assert time.process_time() - start < 30, part


def test_texts_are_not_read_again_for_the_scores(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "two three")], "doc_id long, text string")
    assert "MapInArrow" not in score_texts(docs, docs)._jdf.queryExecution().executedPlan().toString()
