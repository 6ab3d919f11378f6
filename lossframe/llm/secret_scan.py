"""Secrets in text: patterns for known forms, and a small convolutional network for the rest.

Three patterns find values assigned to a name such as ``password`` or ``token``, cloud access keys, and
long hexadecimal strings.  Every other long run of key characters is a candidate.  A character network
reads each candidate whole, with the text around it, and adds those that look like a secret.

The network learns from findings with a label.  By default these are the patterns' own findings against the
candidates that no pattern covers, with and without the text before them, so that a value is known without
its name too.  All different findings count.  They are dealt into two halves by their values.  Each half
teaches one network and turns the scores of the other one into probabilities, so every finding is judged by a
network that has not learned from its value.  The threshold is the highest one that still keeps the wanted
share of each kind of finding.

The tasks work out the slopes of the loss where the findings are; only their sums reach the driver.  Unless both
halves have findings of both labels there is no network, and only the patterns count.

Positions are code points, the end exclusive.  Null and empty texts have no secrets.  Each row is searched by
itself, so repeated rows and null ids do no harm.  Only the columns doc_id and text are used.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossframe.session import scratch_path
from lossframe.llm.tables import read_table, stored

#: The kinds of findings, in the order in which findings that start together are listed.
KINDS = ("assign", "access", "hex", "model")
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SHORTEST_ASSIGNED = 6
#: So many characters before and after a candidate are read with it.
AROUND = 16
RECALL = 0.98
#: The networks are fitted anew ROUNDS times, in PASSES over all findings, with a step of RATE after each of the PARTS.
ROUNDS, PASSES, PARTS, RATE = 4, 8, 4, 0.03
#: Scores are rounded down to a multiple of 1 / STEPS and end at HIGHEST, so that few different ones are counted.
STEPS, HIGHEST = 64, 100
#: Slopes are added up as multiples of 1 / FINE: such sums are exact, so their order does not change the networks.
FINE = 2.0**44

FILTERS, WIDTH = 24, 5
#: Symbols: 0 between texts, ASCII as it is, one for all others; the second half stands for those inside the candidate.
OTHER = 128
SYMBOLS = 2 * (OTHER + 1)
AT_ONCE = 1 << 13
FOUND = "array<struct<kind:string,start:int,end:int>>"
CANDIDATES = "array<struct<kind:string,start:int,end:int,around:string,at:int,until:int>>"


def known_secrets(text: str) -> Iterator[tuple[str, int, int, int, int]]:
    """(kind, start, end, value_start, value_end) of what the patterns find."""
    for match in ASSIGNED.finditer(text):
        if len(match[2]) >= SHORTEST_ASSIGNED:
            yield "assign", *match.span(), *match.span(2)
    for kind, pattern in (("access", ACCESS_KEY), ("hex", HEXADECIMAL)):
        for match in pattern.finditer(text):
            yield kind, *match.span(), *match.span()


def _searched(docs: DataFrame) -> DataFrame:
    """(doc_id, known, seen): what the patterns find, and all values to learn from or to judge with the text
    around them; those that no pattern covers have the kind ``model``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, seen = [], []
            for text in batch.column("text").to_pylist():
                found = sorted(known_secrets(text or ""), key=lambda one: (one[1], KINDS.index(one[0])))
                values, covered = [], 0
                for kind, start, end, value, until in found:
                    if value >= covered:
                        values.append((kind, value, until))
                    covered = max(covered, end)
                values += _uncovered(text or "", [(start, end) for _, start, end, _, _ in found])
                known.append([{"kind": kind, "start": start, "end": end} for kind, start, end, _, _ in found])
                seen.append([{"kind": kind, "start": start, "end": end, "around": text[max(0, start - AROUND):end + AROUND],
                              "at": min(start, AROUND), "until": min(start, AROUND) + end - start} for kind, start, end in values])
            types = [pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), *more]))
                     for more in ([], [("around", pa.string()), ("at", pa.int32()), ("until", pa.int32())])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(known, types[0]), pa.array(seen, types[1])], ["doc_id", "known", "seen"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, known {FOUND}, seen {CANDIDATES}")


def _uncovered(text: str, spans: list[tuple[int, int]]) -> Iterator[tuple[str, int, int]]:
    """The candidates that overlap none of the ``spans``, which are in order of their start."""
    at, reach = 0, 0
    for match in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][0] < match.end():
            reach, at = max(reach, spans[at][1]), at + 1
        if reach <= match.start():
            yield "model", *match.span()


def symbols_of(around: np.ndarray, at: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, owner) of all texts in a row, with a gap behind each; ``at`` to ``until`` is the candidate."""
    gap = "\0" * (WIDTH - 1)
    lengths = np.array([len(text) for text in around])
    starts = np.cumsum(lengths + len(gap)) - lengths - len(gap)
    symbols = np.clip(np.frombuffer((gap.join(around) + gap).encode("utf-32-le"), dtype=np.uint32), 1, OTHER).astype(np.int32)
    inside = np.zeros(len(symbols) + 1, dtype=np.int32)
    np.add.at(inside, starts + at, OTHER + 1)
    np.add.at(inside, starts + until, -OTHER - 1)
    symbols += np.cumsum(inside[:-1], dtype=np.int32)
    symbols[((starts + lengths)[:, None] + np.arange(len(gap))).ravel()] = 0
    return symbols, np.repeat(np.arange(len(around)), lengths + len(gap))


class SecretNetwork:
    """One convolution over characters, its highest value in each text, and a logistic layer."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.weights = [random.normal(0, 0.1, (WIDTH, SYMBOLS, FILTERS)).astype(np.float32), np.zeros(FILTERS, dtype=np.float32),
                        random.normal(0, 0.3, FILTERS).astype(np.float32), np.zeros(1, dtype=np.float32)]
        self.scale, self.shift = 1.0, 0.0

    def _highest(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest value of each filter in each text, and a place where it stands."""
        highest = np.full((owner[-1] + 1, FILTERS), -np.inf, dtype=np.float32)
        places = np.zeros(highest.shape, dtype=np.int64)
        for at in range(0, len(symbols) - WIDTH + 1, AT_ONCE):
            part = symbols[at:at + AT_ONCE + WIDTH - 1]
            count = len(part) - WIDTH + 1
            values = self.weights[0][0].take(part[:count], axis=0)
            for k in range(1, WIDTH):
                values += self.weights[0][k].take(part[k:k + count], axis=0)
            values[part[:count] == 0] = -np.inf
            texts, first = np.unique(owner[at:at + count], return_index=True)
            highest[texts] = np.maximum(highest[texts], np.maximum.reduceat(values, first))
            place, channel = np.divmod(np.flatnonzero(values == highest[owner[at:at + count]]), FILTERS)
            places[owner[at + place], channel] = at + place
        return highest, places

    def raw_scores(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return self._scores(np.maximum(self._highest(symbols, owner)[0] + self.weights[1], 0))

    def _scores(self, active: np.ndarray) -> np.ndarray:
        # A matrix product would round differently with other texts in the batch.
        return (active * self.weights[2]).sum(axis=1) + self.weights[3]

    def probabilities(self, raw: np.ndarray) -> np.ndarray:
        return _logistic(self.scale * raw + self.shift)

    def slopes(self, symbols: np.ndarray, owner: np.ndarray, secret: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Of the weighted loss, by each of the weights, in one row and times FINE.  A finding without a known form counts
        the less, the more it looks like a secret: some are."""
        highest, places = self._highest(symbols, owner)
        active = np.maximum(highest + self.weights[1], 0)
        chance = _logistic(self._scores(active).astype(np.float64))
        error = FINE * weight * np.where(secret, chance - 1, chance * (1 - chance) ** 2)
        pulled = np.rint(error[:, None] * self.weights[2] * (active > 0))
        tables = [np.bincount((symbols[places + k] * FILTERS + np.arange(FILTERS)).ravel(), pulled.ravel(), SYMBOLS * FILTERS) for k in range(WIDTH)]
        return np.concatenate([*tables, pulled.sum(axis=0), np.rint(active * error[:, None]).sum(axis=0), [np.rint(error).sum()]])

    def calibrate(self, raw: np.ndarray, secret: np.ndarray, count: np.ndarray) -> None:
        """Fits scale and shift to scores of unseen findings, each of which stands ``count`` times."""
        # Targets just inside 0 and 1 keep the fit finite where the scores separate the labels.
        target = np.where(secret, (count[secret].sum() + 1) / (count[secret].sum() + 2), 1 / (count[~secret].sum() + 2))
        inputs, fit = np.stack([raw, np.ones_like(raw)], axis=1), np.array([1.0, 0.0])
        for _ in range(50):
            chance = _logistic(inputs @ fit)
            curve = (inputs * (count * chance * (1 - chance))[:, None]).T @ inputs + 1e-6 * np.eye(2)
            fit = fit - np.clip(np.linalg.solve(curve, inputs.T @ (count * (chance - target))), -1, 1)
        self.scale, self.shift = max(fit[0], 1e-3), fit[1]


class SecretJudge:
    """Two networks, each for the values of the half that it has not learned from, and their threshold."""

    def __init__(self):
        self.networks, self.threshold = (SecretNetwork(), SecretNetwork()), 0.5

    def raw_scores(self, around: np.ndarray, at: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(raw, half): the score of each candidate, and the half that its value belongs to."""
        half = np.array([zlib.crc32(text[first:last].encode()) % 2 for text, first, last in zip(around, at, until)])
        raw = np.zeros(len(half))
        for i, network in enumerate(self.networks):
            if (half == i).any():
                raw[half == i] = network.raw_scores(*symbols_of(around[half == i], at[half == i], until[half == i]))
        return raw, half

    def probabilities(self, around: np.ndarray, at: np.ndarray, until: np.ndarray) -> np.ndarray:
        raw, half = self.raw_scores(around, at, until)
        return np.where(half == 0, *(network.probabilities(raw) for network in self.networks))

    def learn(self, findings: DataFrame) -> bool:
        """Fits the weights by Adam, with its usual constants; False if a half lacks findings of a label."""
        count = {(row["half"], row["secret"]): row["count"] for row in findings.groupBy("half", (F.col("kind") != "model").alias("secret")).count().collect()}
        if len(count) < 4:
            return False
        share = np.array([[1 / count[half, secret] for secret in (False, True)] for half in (0, 1)])
        shapes = [weight.shape for weight in self.networks[0].weights]
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        weights = np.stack([np.concatenate([weight.ravel() for weight in network.weights]) for network in self.networks]).astype(np.float64)
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, PASSES * PARTS + 1):
            slope = _slopes(findings.filter(F.col("part") == step % PARTS), self.networks, share)
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            weights -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            for network, row in zip(self.networks, weights.astype(np.float32)):
                network.weights = [part.reshape(shape) for part, shape in zip(np.split(row, ends[:-1]), shapes)]
        return True

    def calibrate(self, scored: DataFrame, recall: float) -> list[float]:
        """Fits the probabilities, and the threshold to the recall of each kind; returns the lowest score of each
        half that reaches it."""
        rows = scored.select("kind", "half", F.explode(F.array("score", "unnamed")).alias("score")).groupBy("kind", "half", "score").count().orderBy("kind", "half", "score").collect()
        kind, half, raw, count = (np.array([row[name] for row in rows]) for name in ("kind", "half", "score", "count"))
        chance = np.zeros(len(rows))
        for i, network in enumerate(self.networks):
            network.calibrate(raw[half == i], kind[half == i] != "model", count[half == i])
            chance[half == i] = network.probabilities(raw[half == i])
        self.threshold = 1.0
        for one in set(kind) - {"model"}:
            order = np.argsort(chance[kind == one], kind="stable")
            below = np.cumsum(count[kind == one][order])
            self.threshold = min(self.threshold, chance[kind == one][order][np.searchsorted(below, int((1 - recall) * below[-1]), side="right")])
        return [float(raw[(half == i) & (chance >= self.threshold)].min(initial=np.inf)) for i in (0, 1)]


def _both_ways(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(around, at, until) of the findings as they stand, then with blanks in place of what comes before them."""
    around, at, until = batch.column("around").to_pylist(), batch.column("at").to_numpy(), batch.column("until").to_numpy()
    unnamed = [" " * first + text[first:] for text, first in zip(around, at)]
    return np.array(around + unnamed, dtype=object), np.tile(at, 2), np.tile(until, 2)


def _slopes(findings: DataFrame, networks: tuple[SecretNetwork, SecretNetwork], share: np.ndarray) -> np.ndarray:
    """The slopes of each network over the half that it learns from.  Both labels weigh the same."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values, half = _both_ways(batch), np.tile(batch.column("half").to_numpy(), 2)
            secret = np.tile(np.array(batch.column("kind").to_pylist(), dtype=object) != "model", 2)
            for i, network in enumerate(networks):
                taught = half != i
                if taught.any():
                    total += (np.arange(2) == i)[:, None] * network.slopes(*symbols_of(*(value[taught] for value in values)), secret[taught], share[1 - i][secret[taught].astype(int)])
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["slopes"])

    rows = findings.select("kind", "around", "at", "until", "half").mapInArrow(add_up, "slopes binary").collect()
    return sum((np.frombuffer(row["slopes"]).reshape(2, -1) for row in rows), np.zeros((2, 1))) / FINE


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _dealt(findings: DataFrame) -> DataFrame:
    """``findings`` written to a new folder by their part, and read back; each part is spread over all cores."""
    path = scratch_path(findings.sparkSession, "secret-findings")
    findings.repartition(findings.sparkSession.sparkContext.defaultParallelism).write.partitionBy("part").parquet(path)
    return findings.sparkSession.read.schema(findings.schema).parquet(path)


def learn_secrets(findings: DataFrame, recall: float = RECALL) -> SecretJudge | None:
    """The networks for findings (kind, around, at, until); the kind ``model`` marks those that are no secrets."""
    value = F.expr("encode(substring(around, at + 1, until - at), 'UTF-8')")
    known = _dealt(findings.select("kind", "around", "at", "until").distinct().select("*", (F.crc32(value) % 2).cast("int").alias("half"), F.pmod(F.xxhash64("around"), F.lit(PARTS)).cast("int").alias("part"), F.lit(True).alias("taught")))
    judge = None
    for _ in range(ROUNDS):
        fresh = SecretJudge()
        if not fresh.learn(known.filter("taught")):
            break
        judge = fresh

        def score(batches: Iterator[pa.RecordBatch], judge: SecretJudge = judge) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                raw, _ = judge.raw_scores(*_both_ways(batch))
                for name, scores in zip(("score", "unnamed"), np.split(np.floor(np.clip(raw, -HIGHEST, HIGHEST) * STEPS) / STEPS, 2)):
                    batch = batch.append_column(name, pa.array(scores))
                yield batch

        names = ", ".join(f"{name} {kind}" for name, kind in known.drop("score", "unnamed").dtypes)
        scored = _dealt(known.drop("score", "unnamed").mapInArrow(score, f"{names}, score double, unnamed double"))
        limits = judge.calibrate(scored.filter("taught"), recall)
        # Some of the findings without a known form are secrets: those that look like one teach the next networks nothing.
        known = scored.withColumn("taught", (F.col("kind") != "model") | (F.greatest("score", "unnamed") < F.when(F.col("half") == 0, limits[0]).otherwise(limits[1])))
    return judge


def find_secrets(docs: DataFrame, judge: SecretJudge | None = None) -> DataFrame:
    """(doc_id, secrets): the (kind, start, end) of all secrets of each text, in order.  Without a
    ``judge``, one is learned from the patterns' findings in these texts."""
    searched = stored(_searched(docs), "secret-candidates")
    judge = judge or learn_secrets(searched.select(F.explode("seen").alias("one")).select("one.*"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("known").to_pylist()
            open_ones = [(row, one) for row, seen in enumerate(batch.column("seen").to_pylist()) for one in seen if one["kind"] == "model"]
            if judge and open_ones:
                chances = judge.probabilities(*(np.array([one[name] for _, one in open_ones], dtype=kind) for name, kind in (("around", object), ("at", int), ("until", int))))
                for (row, one), chance in zip(open_ones, chances):
                    if chance >= judge.threshold:
                        known[row].append({name: one[name] for name in ("kind", "start", "end")})
            secrets = [sorted(found, key=lambda one: (one["start"], KINDS.index(one["kind"]))) for found in known]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(secrets, batch.schema.field("known").type)], ["doc_id", "secrets"])

    return searched.mapInArrow(add, f"doc_id {searched.schema['doc_id'].dataType.simpleString()}, secrets {FOUND}")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document, counted by kind and listed."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda one: one["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in KINDS],
                        F.sha2(listed(F.filter("secrets", lambda one: one["kind"] != "model")), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
