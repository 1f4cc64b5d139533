"""Quality rules: drop documents that fixed rules or an isolation forest reject.

Each text is reduced to counts (words, symbols, repeated lines, repeated
eight-word windows and so on). Two fixed rules reject texts that are very short
or mostly repetition. The others are judged by an isolation forest over ratios
of symbols, punctuation and capitals: random splits isolate unusual documents
after few steps. The score at which a document counts as junk is calibrated on
labelled documents. The ratios of the other counts must lie near those of good
labelled documents. They are no features of the forest, as good documents vary
in them so much that it would then miss much of the junk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.words import window_hashes, word_hashes
from isobar.session import ensure_checkpoint_dir
from isobar.sources.tables import load

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks", "n_lines"]
COUNTS_SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)

FIT_ROWS = 20_000  # labelled documents the forest is grown from, about, if there are more
TREES = 100
TREE_ROWS = 256
SCORE_STEPS = 1000
USUAL = [0.5, 99.5]  # percentiles of good documents between which a ratio is usual
LEAST_RANGE = 0.2  # a ratio may leave the usual range by the range's width, or by this if that is more
GOOD_LOSS_WEIGHT = 20.0  # losing a share of good documents costs this many times missing that share of junk


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The counts named in COUNTS for one UTF-8 text; all zero for none."""
    if not text:
        return (0,) * len(COUNTS)
    seen = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    blanks = int(seen[[9, 10, 11, 12, 13, 32]].sum())
    code_points = len(text) - int(seen[0x80:0xC0].sum())
    marks = int(seen[33:48].sum() + seen[58:65].sum() + seen[91:97].sum() + seen[123:127].sum())
    lines = [x for x in text.split(b"\n") if x.strip()]
    words = word_hashes(text)
    return (
        len(words), code_points - blanks, int(seen[list(SYMBOLS)].sum()), len(lines) - len(set(lines)),
        repeated_words(words), int(seen[65:91].sum()), int(seen[48:58].sum()), marks, len(lines),
    )


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a REPEAT_WINDOW-word window found at least twice in the text."""
    windows = window_hashes(words, REPEAT_WINDOW)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    found = np.zeros(len(windows), dtype=bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    at = np.flatnonzero(found)
    steps[at] += 1
    steps[at + REPEAT_WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(steps[:-1])))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_counts(t) for t in batch.column(1).to_pylist()]
        columns = np.array(rows, dtype=np.int64).reshape(-1, len(COUNTS)).T
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["doc_id", *COUNTS])


def count_texts(docs: DataFrame) -> DataFrame:
    """One row of counts for each document; reads only doc_id and text."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(_count_batches, COUNTS_SCHEMA)


def ratios(counts: np.ndarray) -> np.ndarray:
    """Features of the forest (symbols and punctuation per word, share of capitals), one row per row of counts."""
    words, chars, symbols, _, _, upper, _, marks, _ = counts.astype(np.float64).T
    return np.column_stack([symbols / np.maximum(words, 1), marks / np.maximum(words, 1), upper / np.maximum(chars, 1)])


def shape(counts: np.ndarray) -> np.ndarray:
    """Share of digits, doublings of word length, shares of repeated lines and words, and lines per word."""
    words, chars, _, dup_lines, repeated, _, digits, _, lines = counts.astype(np.float64).T
    words, chars, all_lines = (np.maximum(x, 1) for x in (words, chars, lines))
    return np.column_stack([digits / chars, np.log2(chars / words), dup_lines / all_lines, repeated / words, lines / words])


class IsolationForest:
    """Trees of random splits; documents isolated after few splits score near 1."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, sample: int = TREE_ROWS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.expected = _mean_path(min(sample, len(rows)))
        self.depth = int(np.ceil(np.log2(max(2, min(sample, len(rows))))))
        self.trees = [self._grow(rows[rng.permutation(len(rows))[:sample]], rng) for _ in range(trees)]

    def _grow(self, rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        """Arrays feature, cut, left child and path length; a leaf is its own child."""
        nodes: list[list[float]] = []

        def add(part: np.ndarray, depth: int) -> int:
            at = len(nodes)
            nodes.append([0, 0.0, at, at, depth + _mean_path(len(part))])
            low, high = part.min(axis=0), part.max(axis=0)
            varied = np.flatnonzero(high > low)
            if depth < self.depth and len(part) > 1 and len(varied):
                f = int(rng.choice(varied))
                cut = rng.uniform(low[f], high[f])
                below = part[:, f] <= cut
                nodes[at][:4] = [f, cut, add(part[below], depth + 1), add(part[~below], depth + 1)]
            return at

        add(rows, 0)
        feature, cut, left, right, path = map(np.array, zip(*nodes))
        return feature.astype(np.int64), cut, left.astype(np.int64), right.astype(np.int64), path

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly score from 0 to 1 for each row."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, left, right, path in self.trees:
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = np.where(rows[each, feature[node]] <= cut[node], left[node], right[node])
            total += path[node]
        return 2.0 ** (-total / len(self.trees) / max(self.expected, 1e-9))


def _mean_path(n: int) -> float:
    """Mean depth at which a random split tree over n rows isolates one of them."""
    return 0.0 if n <= 1 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else 1.0


@dataclass
class QualityModel:
    """A grown forest, the highest score that still counts as good, and the limits of each ratio of shape()."""

    forest: IsolationForest | None
    highest: float
    limits: tuple[np.ndarray | float, np.ndarray | float] = (-np.inf, np.inf)

    def judge(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For rows of counts: whether a fixed rule rejects them, their score, and whether they are kept."""
        failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
        score = self.forest.score(ratios(counts)) if self.forest else np.zeros(len(counts))
        others = shape(counts)
        score[((others < self.limits[0]) | (others > self.limits[1])).any(axis=1)] = 1.0
        return failed, score, ~failed & (score <= self.highest)


def _base_passed() -> F.Column:
    return (F.col("n_words") >= MIN_WORDS) & (100 * F.col("n_repeat_words") <= MAX_REPEATED_PERCENT * F.col("n_words"))


def fit(counts: DataFrame, labels: DataFrame) -> QualityModel:
    """Grow the forest and calibrate its threshold on documents with a quality label (1 good, 0 junk).

    The forest is grown from all labelled documents, or from about FIT_ROWS of
    them chosen by a hash of their id; the limits of the other ratios come from the
    good ones among these. The threshold comes from the scores of all labelled
    documents. Without labels of both kinds only the fixed rules reject.
    """
    quality = labels.where("quality in (0, 1)").select("doc_id", "quality")
    labelled = counts.where(_base_passed()).join(quality, "doc_id")
    one_in = max(1, -(-labelled.count() // FIT_ROWS))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select(*COUNTS, "quality").toPandas().sort_values(COUNTS)
    if not len(sample):
        return QualityModel(None, 1.0)
    model = QualityModel(IsolationForest(ratios(sample[COUNTS].to_numpy())), 1.0)
    step = F.floor(F.col("score") * SCORE_STEPS).cast("int").alias("step")
    found = verdicts(labelled, model, "quality").groupBy(step, "quality").count().collect()
    by_step = np.zeros((2, SCORE_STEPS + 2))
    for row in found:
        by_step[row.quality, row.step + 1] += row["count"]
    totals = by_step.sum(axis=1)
    if totals.all():
        above = 1 - np.cumsum(by_step, axis=1) / totals[:, None]
        model.highest = int(np.argmax(above[0] - GOOD_LOSS_WEIGHT * above[1])) / SCORE_STEPS
        good = sample.loc[sample["quality"] == 1, COUNTS].to_numpy()
        if len(good):
            low, high = np.percentile(shape(good), USUAL, axis=0)
            margin = np.maximum(high - low, LEAST_RANGE)
            model.limits = low - margin, high + margin
    return model


def verdicts(counts: DataFrame, model: QualityModel, *more: str) -> DataFrame:
    """Counts with base_failed, score and kept; ``more`` names columns carried along."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS])
            columns = [*batch.columns, *map(pa.array, model.judge(rows))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "base_failed", "score", "kept"])

    given = counts.select("doc_id", *COUNTS, *more)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in given.schema)
    return given.mapInArrow(judge, schema + ", base_failed boolean, score double, kept boolean")


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document with its counts, base_failed, score and kept.

    The score is the forest's, or 1 if another ratio is beyond its limits.
    A null or empty text has no words and fails the fixed rules. Repeated rows
    are judged each for itself, and alike, as only the text counts. An empty
    table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = count_texts(docs).checkpoint()
    return verdicts(counts, fit(counts, labels))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose text passes the fixed rules and the forest, with all their columns."""
    ensure_checkpoint_dir(docs.sparkSession)
    model = fit(count_texts(docs).checkpoint(), labels)

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        counts = np.array([text_counts(t) for t in texts.to_pylist()], dtype=np.int64).reshape(-1, len(COUNTS))
        return pa.array(model.judge(counts)[2])

    return docs.where(good(F.col("text").cast("binary")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts of the documents table, calibrated on the labels table."""
    judged = judge_documents(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
    first = ["doc_id", *COUNTS[:5], "base_failed", "kept", "score"]
    return judged.select(*first)
