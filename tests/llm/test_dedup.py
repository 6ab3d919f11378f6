"""Deduplication and decontamination against brute force, on small made-up texts."""

import random
import re

import numpy as np
import pytest

from lossframe.llm.decontamination import mark_contaminated
from lossframe.llm.embedding_dedup import near_duplicate_vectors
from lossframe.llm.line_dedup import drop_repeated_lines
from lossframe.llm.simhash_dedup import near_duplicate_groups
from lossframe.llm.substring_dedup import drop_repeated_passages
from lossframe.llm.suffix_dedup import drop_repeated_strings


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _texts():
    """Random texts with shared passages at odd offsets, copies, near copies, runs and odd rows."""
    pick = random.Random(1)
    words = lambda n: [pick.choice(["ab", "cé", "d", "Ee", "fgh", "ij", "klm", "n"]) + str(pick.randrange(40)) for _ in range(n)]
    passage, texts = words(70), []
    for _ in range(12):
        texts.append(" ".join(words(pick.randrange(60)) + passage[pick.randrange(30):] + words(pick.randrange(60))))
    changed = texts[3].split()
    changed[5] = "changed"
    texts += [texts[3], " ".join(changed), "same " * 80, "x" * 400, "", None, " \n\t ", "one", "one", "a b\nc d e f\n\na b\nf e d c"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns, with names that the operators use themselves, must not matter.
    rows = [(i, text, "extra", i) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, hashes string, n_words int")


def test_passages_of_earlier_documents_go(docs):
    seen, want = {}, {}
    for i, text in enumerate(_texts()):
        words = _words(text)
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, window in enumerate(windows) if seen.get(window, i) < i for j in range(50)}
        for window in windows:
            seen.setdefault(window, i)
        want[i] = (" ".join(word for k, word in enumerate(words) if k not in gone), len(words), len(gone))
    got = drop_repeated_passages(docs).collect()
    assert {row.doc_id: (row.text, row.n_words, row.n_removed) for row in got} == want


def test_repeated_strings_go(docs):
    seen, want = set(), {}
    for i, text in enumerate(_texts()):
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k:k + 100])
        spans = sum(k - 1 not in gone for k in gone)
        want[i] = (bytes(byte for k, byte in enumerate(data) if k not in gone), len(data), len(gone), spans)
    got = drop_repeated_strings(docs).collect()
    assert {row.doc_id: (bytes(row.kept), row.n_bytes, row.n_removed, row.n_spans) for row in got} == want


def test_similar_lines_go(docs):
    earlier, want = [], {}
    for i, text in enumerate(_texts()):
        kept, lines = [], (text or "").split("\n")
        for line in lines:
            words = set(_words(line))
            if not words or not any(5 * len(words & other) >= 4 * len(words | other) for other in earlier):
                kept.append(line)
            if words:
                earlier.append(words)
        want[i] = None if text is None else "\n".join(kept)
    got = drop_repeated_lines(docs)
    assert set(docs.columns) <= set(got.columns)
    assert {row.doc_id: row.text for row in got.collect()} == want


def test_near_copies_form_groups_in_trees_of_any_size(docs):
    rows = near_duplicate_groups(docs).collect()
    prints, group = {row.doc_id: int(row.fingerprint, 16) for row in rows}, {row.doc_id: row.doc_id for row in rows}
    for _ in group:
        for a in group:
            group[a] = min(group[b] for b in group if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {row.doc_id: row.component_id for row in rows} == group
    assert prints[_texts().index("")] == 0 and group[12] == 3
    split = near_duplicate_groups(docs, tree_size=2).collect()
    assert {row.doc_id: row.component_id for row in split} == group


def test_benchmark_windows_are_marked(spark, docs):
    passage = _texts()[0].split()
    items = [(1, " ".join(passage[-30:-15]).upper()), (2, "ONE"), (3, "?!"), (4, None), (5, "not in any text at all but long enough for one window")]
    marked = mark_contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    lower = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    for row in marked:
        words, hit, found = lower(row.text), set(), set()
        for item, text in items:
            item_words = lower(text)
            size = min(10, len(item_words))
            for k in range(len(item_words) - size + 1 if size else 0):
                for j in range(len(words) - size + 1):
                    if words[j:j + size] == item_words[k:k + size]:
                        hit.update(range(j, j + size))
                        found.add(str(item))
        assert (row.n_hit, row.item_ids) == (len(hit), sorted(found))


def test_letters_that_change_with_their_neighbours_are_the_same_word(spark):
    """A capital sigma at the end of a word has a small form of its own; only A-Z are lower-cased."""
    words = [f"ΛΟΓΟΣ{'ΑΒΓΔΕΖΗΘΙΚ'[i]}Σ" for i in range(10)]
    docs = spark.createDataFrame([(1, ".".join(words)), (2, " ".join(words)), (3, "ΟΣ.a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words)), (2, "ΟΣ")], "item_id long, text string")
    assert {row.doc_id: row.n_hit for row in mark_contaminated(docs, items).collect()} == {1: 10, 2: 10, 3: 1}


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((5, 16))
    vectors = [(centres[i % 5] + 0.3 * rng.standard_normal(16)).tolist() for i in range(60)]
    vectors += [vectors[0], vectors[0], [0.0] * 16, None, [None] * 16, [float("nan")] * 16, [1.0, 2.0]]
    rows = near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"), bucket_size=4).collect()
    usable = [i for i in range(62)]
    unit = np.array([vectors[i] for i in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = {row.vec_id: row.n_links for row in rows}
    want = {i: int(near[i].sum()) - 1 if i in usable else 0 for i in range(len(vectors))}
    assert all(found[i] <= want[i] for i in want) and sum(found.values()) >= 0.99 * sum(want.values())
    assert [row.component_id for row in rows if row.vec_id in (60, 61)] == [row.component_id for row in rows if row.vec_id == 0] * 2


def test_empty_tables_give_empty_results(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    for result in (drop_repeated_passages(none), drop_repeated_strings(none), drop_repeated_lines(none), near_duplicate_groups(none),
                   mark_contaminated(none, items), near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert result.count() == 0
    assert mark_contaminated(docs, items).filter("n_hit > 0").count() == 0
