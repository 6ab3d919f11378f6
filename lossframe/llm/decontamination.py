"""Finding benchmark passages in training text by winnowing, with DataFrame functions only.

A window is ``window`` consecutive words of a benchmark item; an item with fewer words is one
window.  Each text keeps, of every ``window - gram + 1`` neighbouring word k-grams, the smallest
hash.  Two texts that share a window share the k-grams in it and so keep the same one: joining
those few hashes finds every document that can hold a window.  Only these documents are then
matched window by window, on the words themselves.  Items shorter than a window are found by
their longest word instead.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.  A null or
empty text has no words and an item without words has no window.  A benchmark row without item_id
marks words but is not listed.  Repeated rows each get the same result.  Columns other than doc_id,
item_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossframe.llm.tables import read_table
from lossframe.session import checkpoint_root

WINDOW = 10
GRAM = 5
#: Up to so many rows, hashes, windows or ids are broadcast; more are joined by key.
BROADCAST_ROWS = 500_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _each(count: Column, body: Callable[[Column], Column]) -> Column:
    """[body(0), ..., body(count - 1)]; ``count`` is at least 1."""
    return F.transform(F.sequence(F.lit(0), count - 1), body)


def _fingerprints(text: Column, window: int, gram: int, every_word: bool) -> Column:
    """The winnowed k-gram hashes of a text, and the hash of each word if asked for."""
    def winnow(hashes: Column) -> Column:
        grams = _each(F.size(hashes) - gram + 1, lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(gram)]))
        near = window - gram + 1
        kept = _with(grams, lambda g: _each(F.size(g) - near + 1, lambda i: F.least(*[F.get(g, i + j) for j in range(near)])))
        kept = F.when(F.size(hashes) >= window, F.array_distinct(kept)).otherwise(F.array().cast("array<bigint>"))
        return F.concat(kept, F.array_distinct(hashes)) if every_word else kept

    return _with(F.transform(_split(text), lambda word: F.xxhash64(_rough(word))), winnow)


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def _rough(word: Column) -> Column:
    """A word with all letters lower-cased, which is faster and can only add candidates.  Whole texts must not be
    lower-cased so: a capital sigma changes to one of two letters, depending on what stands beside it."""
    return F.lower(word)


def _words(text: Column) -> Column:
    return _split(F.translate(text, UPPER, LOWER))


def _windows(text: Column, lengths: list[int]) -> Column:
    """(at, until, words) of every run of so many words, for each of the lengths."""
    def runs(words: Column, n: int) -> Column:
        found = _each(F.size(words) - n + 1, lambda i: F.struct(
            i.alias("at"), (i + n).alias("until"), F.array_join(F.slice(words, i + 1, n), " ").alias("words")))
        return F.when(F.size(words) >= n, found)

    def all_runs(words: Column) -> Column:
        return F.flatten(F.filter(F.array(*[runs(words, n) for n in lengths]), lambda part: part.isNotNull()))

    return _with(_words(text), all_runs)


def _sized(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """(doc_id, version, spans, item_ids): the documents that hold benchmark windows, with the
    word ranges [at, until) of the windows found and the ids of their items as text.  ``version``
    is the xxhash64 of the document's text."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).filter("text is not null")
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
             .withColumn("n", F.size(_words(F.col("text")))).filter("n > 0").checkpoint())
    lengths = sorted(row["n"] for row in items.select(F.least("n", F.lit(window)).alias("n")).distinct().collect())
    if not lengths:
        return docs.select("doc_id", F.xxhash64("text").alias("version"), F.array(F.struct(F.lit(0).alias("at"), F.lit(0).alias("until"))).alias("spans"),
                           F.array(F.lit("")).alias("item_ids")).limit(0)

    longest = F.array_max(F.transform(_split(F.col("text")), lambda word: F.struct(F.length(_rough(word)), _rough(word).alias("word"))))["word"]
    marks = F.when(F.col("n") >= window, _fingerprints(F.col("text"), window, gram, False)).otherwise(F.array(F.xxhash64(longest)))
    marks = items.select(F.explode(marks).alias("mark")).distinct().checkpoint()
    candidates = (docs.select("doc_id", F.explode(_fingerprints(F.col("text"), window, gram, lengths[0] < window)).alias("mark"))
                  .join(_sized(marks), "mark", "left_semi").select(F.col("doc_id").alias("candidate")).distinct().checkpoint())

    own = F.when(F.col("n") >= window, _windows(F.col("text"), [window]))
    for n in lengths:
        if n < window:
            own = own.when(F.col("n") == n, _windows(F.col("text"), [n]))
    wanted = (items.select("item_id", F.explode(own).alias("run")).groupBy(F.col("run.words").alias("words"))
              .agg(F.collect_set("item_id").alias("item_ids")).checkpoint())
    found = (docs.join(_sized(candidates), F.col("doc_id").eqNullSafe(F.col("candidate")), "left_semi")
             .select("doc_id", F.xxhash64("text").alias("version"), F.explode(_windows(F.col("text"), lengths)).alias("run"))
             .select("doc_id", "version", "run.*").join(_sized(wanted), "words"))
    return (found.groupBy("doc_id", "version")
            .agg(F.sort_array(F.collect_set(F.struct("at", "until"))).alias("spans"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids")))


def _covered(spans: Column) -> Column:
    """How many words lie in at least one of the sorted ranges."""
    start = F.struct(F.lit(0).alias("until"), F.lit(0).alias("words"))
    return F.aggregate(spans, start, lambda seen, span: F.struct(
        F.greatest(seen["until"], span["until"]).alias("until"),
        (seen["words"] + F.greatest(F.lit(0), span["until"] - F.greatest(seen["until"], span["at"]))).alias("words")))["words"]


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``docs`` with n_hit (words inside benchmark windows) and item_ids (sorted text ids)."""
    hits = benchmark_hits(docs, benchmark, window, gram).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), _covered(F.col("spans")).cast("long").alias("n_hit"), "item_ids").checkpoint()
    text = F.col("text").cast("string")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_version"))
    marked = docs.drop("n_hit", "item_ids").join(_sized(hits), same, "left")
    return (marked.withColumn("n_hit", F.coalesce("n_hit", F.lit(0)))
            .withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>"))).drop("_id", "_version"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id", F.coalesce(F.size(_words(F.col("text"))), F.lit(0)).cast("long").alias("n_words"),
        "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
