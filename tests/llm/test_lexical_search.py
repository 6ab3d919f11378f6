"""Ranked search against scoring every document for every query, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from lossframe.llm import lexical_search
from lossframe.llm.lexical_search import best_documents

SCHEMA = "doc_id long, text string, bag string, m int"


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _texts():
    pick = random.Random(2)
    texts = [" ".join(pick.choice(["Ab", "cé", "d", "ΣΑΣ", "fgh", "ij", "k_l"]) + str(pick.randrange(6)) for _ in range(pick.randrange(1, 40))) for _ in range(80)]
    # Copies, texts that only differ outside the query terms, odd ones and a very long one.
    return texts + [texts[3]] * 30 + [texts[5] + f" other{i}" for i in range(25)] + ["", None, "?!", "d1", "D1;", " ".join(texts) * 20]


def _expected(texts, queries, top):
    bags = {i: Counter(_terms(text)) for i, text in enumerate(texts) if _terms(text)}
    n_docs, n_terms = len(bags), sum(sum(bag.values()) for bag in bags.values())
    df = Counter(term for bag in bags.values() for term in bag)
    found = set()
    for item, text in queries:
        scored = []
        for doc, bag in bags.items():
            m = 75 + 25 * sum(bag.values()) * n_docs // n_terms
            scored.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1))) * (10**9 * bag[term] // (1000 * bag[term] + 12 * m))
                                for term in _terms(text) if bag[term]), doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1) if score < 0}
    return found


@pytest.mark.parametrize("at_once, block_bytes", [(1 << 20, 1 << 20), (50, 60)])
def test_ranks_match_scoring_every_document(spark, monkeypatch, at_once, block_bytes):
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    texts = _texts()
    queries = [(1, texts[3]), (2, texts[5].upper()), (3, "d1 d1 D1 fgh2"), (4, "none of these"), (5, None), (6, ""), (7, "σας1 ΣΑΣ1 ab2")]
    docs = spark.createDataFrame([(i, text, "extra", 1) for i, text in enumerate(texts)], SCHEMA)
    got = best_documents(docs, spark.createDataFrame([*queries, queries[0]], "item_id long, text string"), 20).collect()
    assert sorted(map(tuple, got)) == sorted(_expected(texts, queries, 20))


def test_documents_without_id_come_last_and_empty_tables_give_nothing(spark):
    docs = spark.createDataFrame([(None, "a b", "", 1), (7, "a b", "", 1), (7, "a b", "", 1), (9, "c", "", 1)], SCHEMA)
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [row.doc_id for row in best_documents(docs, queries).orderBy("rank").collect()] == [7, 7, None]
    assert best_documents(docs.limit(0), queries).count() == 0
    assert best_documents(docs, queries.limit(0)).count() == 0
