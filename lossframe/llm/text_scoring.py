"""Language-model scores of documents, by mixing context-count bit predictors.

The model predicts a text bit by bit.  For several lengths of context (``ORDERS``) it knows how often
a 0 and a 1 followed that context and the bits of the next byte seen so far in the training texts.
The counts are a table with a row for every byte and the bytes before it (an event), so they grow
with the texts and no two contexts share a count.  A logistic mixer turns the counts' odds into one
probability; which of its weight sets is used depends on the bit's place and on the longest context
with evidence.  A last table refines that probability by what really followed.  Mixer and table are
fitted to all events of all training texts, in a few rounds of Newton's method whose sums are
aggregated over the partitions, leaving out of the counts the very bit that is learned.

An event's probability does not depend on the document that holds it.  It is computed once, and the
documents' events are joined to it; the most frequent ones are looked up in place.

Beside it stands a unigram word score with add-one smoothing.  The ``FREQUENT`` most common words are
looked up in place; the counts of all others are joined by key.

A null or empty text has no bytes (score 0) and one token, the end.  Repeated rows each get the same
scores.  Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossframe.llm import token_arrays as ta
from lossframe.llm.language_id import held_out
from lossframe.llm.tables import read_table, stored
from lossframe.session import checkpoint_root

#: Context lengths in bytes, one predictor each; 7 at most.
ORDERS = (1, 2, 3, 4)
LONGEST = max(ORDERS)
FREQUENT = 1 << 16
FREQUENT_EVENTS = 1 << 20
ROUNDS = 3
REFINER_STEPS = 33
MERGE_KEYS = 1 << 22
CHUNK_EVENTS = 1 << 16
END = np.uint64(1)
#: Set in the hashes of words, and in no event.
WORD = np.uint64(1 << 63)


def _context_keys(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For every byte: itself in the low 8 bits, the LONGEST bytes before it above (0 before the text)."""
    keys = data.astype(np.uint64)
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    for back in range(1, LONGEST + 1):
        before = np.zeros(len(data), dtype=np.uint64)
        before[back:] = data[:-back]
        before[place < back] = 0
        keys |= before << np.uint64(8 * back)
    return keys


class BitMixer:
    """The mixed bit predictor, given the counts of whole groups of events.

    ``pairs`` has the counts of each byte after each other one.  Longer contexts are counted from the
    events at hand, which must be all those that share their last two context bytes."""

    def __init__(self, pairs: np.ndarray):
        self.pairs = [pairs.reshape(256, 1 << known, -1).sum(axis=2) for known in range(9)]
        self.weights = np.full((8, len(ORDERS) + 1, len(ORDERS) + 1), 1.0 / len(ORDERS))
        self.refined = np.tile(self._logistic(np.linspace(-8, 8, REFINER_STEPS)), (8, 1))

    @staticmethod
    def _logistic(odds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-odds))

    def _counts(self, keys: np.ndarray, times: np.ndarray) -> np.ndarray:
        """By number of known bits, order and key: how often the context came with these bits."""
        counts = np.empty((9, len(ORDERS), len(keys)))
        byte, before = (keys & np.uint64(255)).astype(np.int64), (keys >> np.uint64(8) & np.uint64(255)).astype(np.int64)
        for i, order in enumerate(ORDERS):
            if order == 1:
                for known in range(9):
                    counts[known, i] = self.pairs[known][before, byte >> 8 - known]
                continue
            events = keys & np.uint64((1 << 8 * (order + 1)) - 1)
            by = np.argsort(events)
            events, running = events[by], np.concatenate([[0], np.cumsum(times[by])])
            for known in range(9):
                nodes = events >> np.uint64(8 - known)
                edges = np.concatenate([[0], np.flatnonzero(nodes[1:] != nodes[:-1]) + 1, [len(nodes)]])
                counts[known, i, by] = np.repeat(np.diff(running[edges]), np.diff(edges))
        return counts

    def _bits(self, keys: np.ndarray, times: np.ndarray, learning: bool) -> Iterator[tuple]:
        """For each bit: its place and value, the predictors' log odds with a bias, the weight set and the mixed odds."""
        counts = self._counts(keys, times)
        if learning:
            keys, counts = keys[times > 0], counts[:, :, times > 0]
        for bit in range(8):
            value = (keys >> np.uint64(7 - bit) & np.uint64(1)).astype(np.int64)
            same, other = counts[bit + 1] - learning, counts[bit] - counts[bit + 1]
            odds = np.log((same + 0.05) / (other + 0.05)) * (2 * value - 1)
            sets = ((same + other) > 0).sum(axis=0)
            inputs = np.vstack([odds, np.full((1, len(keys)), 0.3)])
            yield bit, value, inputs, sets, (self.weights[bit, sets].T * inputs).sum(axis=0)

    @staticmethod
    def _place(odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = (np.clip(odds, -7.999, 7.999) + 8) * ((REFINER_STEPS - 1) / 16)
        low = place.astype(np.int64)
        return low, place - low

    def slopes(self, keys: np.ndarray, times: np.ndarray) -> np.ndarray:
        """For each weight set, the first and second derivatives of the events' log probability."""
        size = len(ORDERS) + 1
        sums, often = np.zeros((8, size, size, size + 1)), times[times > 0]
        for bit, value, inputs, sets, odds in self._bits(keys, times, True):
            one = self._logistic(odds)
            for chosen in range(size):
                at = np.flatnonzero(sets == chosen)
                part = inputs[:, at]
                sums[bit, chosen, :, 0] = part @ ((value - one) * often)[at]
                sums[bit, chosen, :, 1:] = part * (one * (1 - one) * often)[at] @ part.T
        return sums

    def step(self, sums: np.ndarray) -> None:
        """One round of Newton's method; the start values count as much as a few bits."""
        pull = 1.0 / len(ORDERS) - self.weights
        self.weights += np.linalg.solve(sums[..., 1:] + np.eye(len(ORDERS) + 1), (sums[..., 0] + pull)[..., None])[..., 0]

    def outcomes(self, keys: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How many bits, and how many ones, came at each step of the refining table."""
        sums, often = np.zeros((2, 8, REFINER_STEPS)), times[times > 0]
        for bit, value, _, _, odds in self._bits(keys, times, True):
            low, part = self._place(odds)
            near = low + (part > 0.5)
            sums[0, bit] = np.bincount(near, often, minlength=REFINER_STEPS)
            sums[1, bit] = np.bincount(near, often * value, minlength=REFINER_STEPS)
        return sums

    def refine(self, sums: np.ndarray) -> None:
        self.refined = (sums[1] + 200 * self.refined) / (sums[0] + 200)

    def log10_probability(self, keys: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Of each key's byte, given the bytes before it."""
        total = np.zeros(len(keys))
        for bit, value, _, _, odds in self._bits(keys, times, False):
            low, part = self._place(odds)
            refined = self.refined[bit, low] * (1 - part) + self.refined[bit, low + 1] * part
            one = np.clip((self._logistic(odds) + refined) / 2, 1e-6, 1 - 1e-6)
            total += np.log10(np.where(value == 1, one, 1 - one))
        return total


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The events of a partition's texts, each with its times; an event may come more than once."""
    keys, times = [], []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        found, where = np.unique(np.concatenate(keys), return_inverse=True)
        return found, np.bincount(where, np.concatenate(times), minlength=len(found)).astype(np.int64)

    def rows(found: np.ndarray, number: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(found), CHUNK_EVENTS):
            part = slice(at, at + CHUNK_EVENTS)
            yield pa.RecordBatch.from_arrays([pa.array(found[part].view(np.int64)), pa.array(number[part])], ["event", "n"])

    for batch in batches:
        for _, data, bounds in ta.text_slices(batch):
            found, number = np.unique(_context_keys(data, bounds), return_counts=True)
            keys.append(found), times.append(number)
            if sum(map(len, keys)) > MERGE_KEYS:
                found, number = merged()
                keys[:], times[:] = [found], [number]
                if len(found) > MERGE_KEYS // 2:
                    yield from rows(found, number)
                    keys.clear(), times.clear()
    if keys:
        yield from rows(*merged())


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(keys, times in training, times in documents) of whole groups, from rows in order of their group."""
    held, size = [], 0
    for batch in batches:
        held.append([batch.column(name).to_numpy() for name in ("event", "n", "asked")])
        size += batch.num_rows
        if size >= CHUNK_EVENTS:
            keys, *counts = map(np.concatenate, zip(*held))
            group = keys >> 8 & 0xFFFF
            cut = np.flatnonzero(group != group[-1])
            cut = cut[-1] + 1 if len(cut) else 0
            if cut:
                yield keys[:cut].view(np.uint64), *[count[:cut] for count in counts]
            held, size = [[keys[cut:], *[count[cut:] for count in counts]]], len(keys) - cut
    if size:
        keys, *counts = map(np.concatenate, zip(*held))
        yield keys.view(np.uint64), *counts


def event_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(token, asked, value): each event of ``docs``, its times there and its log probability after ``training``."""
    group = F.shiftright("event", 8).bitwiseAND(0xFFFF)
    counted = [texts.select("text").mapInArrow(_count_events, "event long, n long") for texts in (training, docs)]
    events = (counted[0].withColumn("asked", F.lit(0).cast("long"))
              .union(counted[1].select("event", F.lit(0).cast("long"), "n")).withColumn("group", group)
              .repartition("group").groupBy("group", "event").agg(F.sum("n").alias("n"), F.sum("asked").alias("asked"))
              .sortWithinPartitions("group").select("event", "n", "asked").checkpoint())
    pairs = np.zeros(1 << 16)
    for row in events.groupBy(F.col("event").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).toArrow().to_batches():
        pairs[row.column("pair").to_numpy()] = row.column("n").to_numpy()
    mixer = BitMixer(pairs)

    def summed(measure: str, shape: tuple[int, ...]) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for keys, times, _ in _groups(batches):
                sums += getattr(mixer, measure)(keys, times)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size), pa.int32()), pa.array(sums.ravel())], ["i", "x"])

        found, total = events.mapInArrow(add, "i int, x double").groupBy("i").agg(F.sum("x").alias("x")).toArrow(), np.zeros(shape)
        total.ravel()[found.column("i").to_numpy()] = found.column("x").to_numpy()
        return total

    size = len(ORDERS) + 1
    for _ in range(ROUNDS):
        mixer.step(summed("slopes", (8, size, size, size + 1)))
    mixer.refine(summed("outcomes", (2, 8, REFINER_STEPS)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, times, asked in _groups(batches):
            wanted = asked > 0
            values = mixer.log10_probability(keys, times)[wanted]
            yield pa.RecordBatch.from_arrays([pa.array(keys[wanted].view(np.int64)), pa.array(asked[wanted]), pa.array(values)],
                                             ["token", "asked", "value"])

    return events.mapInArrow(score, "token long, asked long, value double").checkpoint()


def _most_frequent(events: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The events that come most often, at most FREQUENT_EVENTS, in order, and their values."""
    level = F.floor(F.log2("asked")).cast("int")
    least, room = 63, FREQUENT_EVENTS
    for row in sorted(events.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    top = events.filter(level >= least).select("token", "value").toArrow()
    keys = top.column("token").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], top.column("value").to_numpy()[order]


def _found(known: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted ones are known, and their values (any value for the others)."""
    if not len(known):
        return np.zeros(len(wanted), dtype=bool), np.zeros(len(wanted), dtype=values.dtype)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return known[at] == wanted, values[at]


def _tokens(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, owners, tokens): the word hashes of some rows' texts, each with its row's number,
    and then one end for every row."""
    for rows, data, text_bounds in ta.text_slices(batch):
        starts, ends, bounds = ta.find_words(data, text_bounds)
        data = ta.LOWER_CASE[data]
        owners = np.concatenate([np.repeat(np.arange(len(rows)), np.diff(bounds)), np.arange(len(rows))])
        yield rows, owners, np.concatenate([ta.word_hashes(data, starts, ends), np.full(len(rows), END)]) | WORD


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [tokens for _, _, tokens in _tokens(batch)]
        if parts:
            tokens, times = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(times, pa.int64())], ["token", "n"])


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs``."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs, training = [rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                      for rows in (docs, training)]
    counts = training.mapInArrow(_count_tokens, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    events = event_scores(docs, training)
    top = counts.orderBy(F.desc("n"), "token").limit(FREQUENT).toArrow()
    order = np.argsort(top.column("token").to_numpy().view(np.uint64))
    shared = spark.sparkContext.broadcast(
        (top.column("token").to_numpy().view(np.uint64)[order], top.column("n").to_numpy()[order], *_most_frequent(events)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, with the sums of what is looked up in place, and one for each of its other tokens."""
        for batch in batches:
            for (_, data, bounds), (rows, owners, tokens) in zip(ta.text_slices(batch), _tokens(batch)):
                keys = _context_keys(data, bounds)
                found, times = _found(*shared.value[:2], tokens)
                common, values = _found(*shared.value[2:], keys)
                logs = np.where(found, np.log10(times + 1.0), 0.0)
                running = np.concatenate([[0.0], np.cumsum(np.where(common, values, 0.0))])
                sums = [pa.array(np.diff(bounds), pa.int64()), pa.array(np.bincount(owners, minlength=len(rows)), pa.int64()),
                        pa.array(np.bincount(owners, found, minlength=len(rows)).astype(np.int64)),
                        pa.array(np.bincount(owners, logs, minlength=len(rows))), pa.array(running[bounds[1:]] - running[bounds[:-1]])]
                none = [pa.nulls(len(rows), kind) for kind in (pa.int64(), pa.int32())]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("version"), *none, *sums], columns)
                owners = np.concatenate([owners[~found], np.repeat(np.arange(len(rows)), np.diff(bounds))[~common]])
                tokens = np.concatenate([tokens[~found], keys[~common]])
                order = np.lexsort((tokens, owners))
                owners, tokens = owners[order], tokens[order]
                new = np.flatnonzero(np.concatenate([[True], (owners[1:] != owners[:-1]) | (tokens[1:] != tokens[:-1])])[:len(tokens)])
                picked = pa.array(owners[new])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(picked), rows.column("version").take(picked), pa.array(tokens[new].view(np.int64)),
                     pa.array(np.diff(np.append(new, len(tokens))), pa.int32()), *[pa.nulls(len(new), one.type) for one in sums]], columns)

    versioned = docs.withColumn("version", F.xxhash64("text"))
    copies = versioned.groupBy("doc_id", "version").agg(F.count("*").alias("copies"))
    values = counts.select("token", F.log10(F.col("n") + 1).alias("value")).union(events.select("token", "value"))
    word = F.col("token") < 0
    sums = "n_bytes long, n_tokens long, common long, common_logs double, score double"
    columns = ["doc_id", "version", "token", "times", *[one.split()[0] for one in sums.split(", ")]]
    looked_up = stored(versioned.mapInArrow(look_up, f"doc_id long, version long, token long, times int, {sums}"), "text-tokens")
    rest = (looked_up.filter("token is not null").select("doc_id", "version", "token", "times").join(values, "token")
            .groupBy("doc_id", "version")
            .agg(F.sum(F.when(word, F.col("times"))).alias("rare"), F.sum(F.when(word, F.col("times") * F.col("value"))).alias("rare_logs"),
                 F.sum(F.when(~word, F.col("times") * F.col("value"))).alias("rare_score")))
    rest = rest.join(copies, _same(rest, copies)).select(rest.doc_id.alias("_id"), rest.version.alias("_version"), "rare", "rare_logs", "rare_score", "copies")
    scored = looked_up.filter("token is null").drop("token", "times")
    part = lambda name: F.coalesce(F.col(name) / F.col("copies"), F.lit(0))
    return (scored.join(rest, scored.doc_id.eqNullSafe(rest._id) & (scored.version == rest._version), "left")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("common") + part("rare")).cast("long").alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("common_logs") + part("rare_logs") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
                    (F.col("score") + part("rare_score")).alias("score")))


def _same(left: DataFrame, right: DataFrame):
    return left.doc_id.eqNullSafe(right.doc_id) & (left.version == right.version)


def text_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores of every document by a model of six folds of seven."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_texts(docs, docs.filter(~held_out(7, 2)))
    bits = -F.col("score") / F.lit(float(np.log10(2))) / F.col("n_bytes")
    return scores.withColumns({"held_out": held_out(7, 2), "bits_per_byte": F.when(F.col("n_bytes") > 0, bits)})
