"""Collocations of each language, mined from a vertically partitioned suffix tree.

A phrase of two to four words scores high if its words occur together more often
than apart. The phrase counts come from a suffix tree that is cut off at four
words and never built whole. Words are counted first, then pairs and triples by their hashes, which
tells the branches that can be frequent; suffixes end where one can't. They are
dealt out by their first two words, or by three where one pair begins a large share
of all suffixes, so that each group of such prefixes builds its subtrees alone.
Sorted, a group's suffixes are the leaves of its subtrees from left to right;
the count of an inner node, a shorter phrase, is the sum of the leaves below it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.llm.words import LOWER_ASCII, mix
from isobar.session import ensure_checkpoint_dir
from isobar.sources.tables import load

MOST_WORDS = 4
LEAST_COUNT = 30
PART_OF_LONGER = 80  # percent of a phrase's occurrences inside one longer phrase that make it a mere part of that one
REPORTED = 2000  # phrases per language
NO_LANGUAGE = "und"

SHARE = 10_000  # a pair that is over one SHAREth of all words has its suffixes dealt out by three words
FILTER_BITS = 1 << 26  # however many words and pairs are frequent; a full filter only spares less work
WORDS_AT_A_TIME = 1 << 14
WORDS_NUMBERED = 1 << 16  # four word numbers fit in 64 bits
SUFFIXES_HELD = 1 << 22
CODES = 1 << 31  # pairs or triples that share a code are frequent together; the tree then tells them apart
GROUPS = 1 << 16  # of prefixes

BREAK = b"\xff"  # in no UTF-8 text
_BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", BREAK * 10)


def _words(text: bytes) -> list[bytes]:
    """Words in lower-case ASCII, with BREAK between pieces of the text."""
    return text.translate(LOWER_ASCII).translate(_BREAKS).replace(BREAK, b" \xff ").split()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word in each language, in parts that Spark adds up."""
    counts: dict[str, Counter] = {}

    def part() -> pa.RecordBatch:
        rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items() if word != BREAK]
        counts.clear()
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.int64()))], names=["lang", "phrase", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = _words(text.as_py() or b"")
            for at in range(0, len(words), SUFFIXES_HELD):
                counts.setdefault(lang, Counter()).update(words[at : at + SUFFIXES_HELD])
                if sum(map(len, counts.values())) > WORDS_NUMBERED * 4:
                    yield part()
    yield part()


def _word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh64_intdigest(lang.encode() + b" " + word)


def _codes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Codes of runs of words, from the hashes of their first, second, ... words."""
    for other in others:
        first = mix(first * np.uint64(31) + other) & np.uint64(CODES - 1)
    return first


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [_word_hash(lang, word) for lang, word in zip(*(c.to_pylist() for c in batch.columns))]
        yield pa.RecordBatch.from_arrays([pa.array(np.array(hashes, dtype=np.uint64).view(np.int64))], names=["hash"])


def _filter(hashes: DataFrame) -> np.ndarray:
    """A bit for each hash, packed in FILTER_BITS / 8 bytes."""
    bits = hashes.select(F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit"))
    slots = bits.groupBy(F.expr("bit div 64").alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    out[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return out.view(np.uint8)


def _passes(hashes, bits: np.ndarray):
    at = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


class _Suffixes(dict):
    """Numbers the frequent words of one language and counts the suffixes that begin with two of them or more.

    Number 0 stands for breaks and for rare words: no phrase with one is frequent.
    ``runs`` are filters of frequent pairs, triples and so on. While longer runs
    have none yet, runs of one word more are counted, by their codes; with all of
    them, suffixes of up to MOST_WORDS words that end before a rare run.
    """

    def __init__(self, lang: str, words: np.ndarray, runs: list[np.ndarray], common: np.ndarray | None):
        self.lang, self.runs, self.common = lang, runs, common
        self.frequent = memoryview(words)  # its items are plain integers, which are quicker than numpy's one at a time
        self.most = len(runs) + 2
        self.shortest = 2 if self.most == MOST_WORDS else self.most
        self.hashes = np.zeros(WORDS_NUMBERED, dtype=np.uint64)
        self.start()

    def start(self) -> None:
        self.clear()
        self.names, self.suffixes, self.held = [None], [], 0
        self[BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        number, code = 0, _word_hash(self.lang, word)
        bit = code & (FILTER_BITS - 1)
        if self.frequent[bit >> 3] >> (bit & 7) & 1:
            number = len(self.names)
            self.names.append(word)
            self.hashes[number] = code
        self[word] = number
        return number

    def add(self, words: list[bytes]) -> Iterator[pa.RecordBatch]:
        """Count the suffixes that begin at each word; now and then give what has been counted."""
        for at in range(0, len(words), WORDS_AT_A_TIME):
            if len(self.names) + WORDS_AT_A_TIME + self.most > WORDS_NUMBERED or self.held > SUFFIXES_HELD or len(self) > SUFFIXES_HELD // 4:
                yield self.part()
            here = words[at : at + WORDS_AT_A_TIME + self.most - 1]
            n = min(len(here), WORDS_AT_A_TIME)
            numbers = np.zeros(n + self.most, dtype=np.uint64)
            numbers[: len(here)] = list(map(self.__getitem__, here))
            hashes, known = self.hashes[numbers], numbers > 0
            frequent = []  # for each length from two words, whether the run that begins at a word can be frequent
            codes = hashes
            for length, run in enumerate(self.runs, 2):
                codes = _codes(codes[:-1], hashes[length - 1 :])
                frequent.append(_passes(codes, run))
            paths, goes_on = numbers[:n].copy(), known[:n].copy()
            for i in range(1, self.most):
                goes_on &= known[i : i + n]
                for length, passes in enumerate(frequent[:i], 2):
                    goes_on &= passes[i + 1 - length : i + 1 - length + n]
                paths |= np.where(goes_on, numbers[i : i + n], np.uint64(0)) << np.uint64(16 * i)
            self.suffixes.append(paths[paths >> np.uint64(16 * (self.shortest - 1)) > 0])
            self.held += len(self.suffixes[-1])

    def part(self) -> pa.RecordBatch:
        """The suffixes so far with their counts, and the group of prefixes that each belongs to; or the codes of runs."""
        paths, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.suffixes]), return_counts=True)
        numbers = [((paths >> np.uint64(16 * i)) & np.uint64(0xFFFF)).astype(np.int64) for i in range(self.most)]
        names = pa.array(self.names, pa.binary())
        hashes = [self.hashes[n] for n in numbers]
        if self.most < MOST_WORDS:
            codes = _codes(*hashes)
            self.start()
            return pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int32)), pa.array(counts.astype(np.int32))], names=["code", "n"])
        suffixes = pc.binary_join_element_wise(*(names.take(pa.array(n)) for n in numbers), pa.scalar(b" ", pa.binary()), null_handling="skip")
        codes = _codes(*hashes[:2])
        prefix = np.where(np.isin(codes, self.common), _codes(*hashes[:3]), codes)
        self.start()
        columns = [pa.array([self.lang] * len(paths), pa.string()), pa.array((prefix % GROUPS).astype(np.int32)), suffixes, pa.array(counts.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "group", "phrase", "n"])


def _suffixes(texts: DataFrame, words: np.ndarray, runs: list[np.ndarray], common: np.ndarray | None = None) -> DataFrame:
    """Suffixes (lang, group, phrase, n), counted in parts; while filters of ``runs`` are lacking, codes of the next runs (code, n)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, _Suffixes] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if lang not in languages:
                    languages[lang] = _Suffixes(lang, words, runs, common)
                yield from languages[lang].add(_words(text.as_py() or b""))
                while sum(x.held for x in languages.values()) > SUFFIXES_HELD:
                    yield max(languages.values(), key=lambda x: x.held).part()
        yield from (x.part() for x in languages.values())

    return texts.mapInArrow(counted, "code int, n int" if len(runs) + 2 < MOST_WORDS else "lang string, group int, phrase binary, n long")


def _subtree_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of two words or more with the sum of their leaves, from the leaves in order.

    Rare ones are left out, except pairs: those dealt out by three words have parts in several groups.
    """
    lang, path, totals, found = None, [], [], []

    def close(depth: int) -> None:
        while len(path) > depth:
            total = totals.pop()
            if len(path) == 2 or len(path) > 2 and total >= LEAST_COUNT:
                found.append((lang, b" ".join(path), total))
            path.pop()
            if totals:
                totals[-1] += total

    def part() -> pa.RecordBatch:
        columns = list(zip(*found)) or [(), (), ()]
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.int64()))], names=["lang", "phrase", "n"])

    for batch in batches:
        for leaf_lang, suffix, n in zip(*(c.to_pylist() for c in batch.columns)):
            words = suffix.split(b" ")
            common = 0
            if leaf_lang == lang:
                while common < min(len(path), len(words)) and path[common] == words[common]:
                    common += 1
            close(common)
            lang = leaf_lang
            path.extend(words[common:])
            totals.extend([0] * (len(words) - common))
            totals[-1] += n
        yield part()
    close(0)
    yield part()


def phrase_counts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n) of all single words, and of all longer phrases with LEAST_COUNT occurrences."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))
    frequent = F.col("n") >= LEAST_COUNT
    words = texts.mapInArrow(_word_counts, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n")).checkpoint()
    word_filter = _filter(words.where(frequent).select("lang", "phrase").mapInArrow(_word_hashes, "hash long"))
    runs, found = [], []
    while len(runs) + 2 < MOST_WORDS:
        codes = _suffixes(texts, word_filter, runs).groupBy("code").agg(F.sum("n").alias("n")).where(frequent)
        found.append(codes.select(F.col("code").cast("long").alias("hash"), "n").checkpoint())
        runs.append(_filter(found[-1]))

    total = words.agg(F.sum("n")).first()[0] or 0
    common = found[0].where(F.col("n") > total // SHARE).select("hash").toArrow()["hash"].to_numpy().astype(np.uint64)  # at most SHARE rows
    leaves = _suffixes(texts, word_filter, runs, common)
    groups = leaves.repartition("lang", "group").sortWithinPartitions("lang", "phrase").select("lang", "phrase", "n")
    nodes = groups.mapInArrow(_subtree_nodes, "lang string, phrase binary, n long")
    return words, nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(frequent).checkpoint()


def collocations(docs: DataFrame, reported: int = REPORTED) -> DataFrame:
    """Each language's best phrases: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut,
    and ``n`` all words of the language. The score is 2,000,000 a / (l + r), so a
    million means that neither part occurs without the other. A phrase that
    mostly occurs inside one longer phrase is left out. Words are in lower-case
    ASCII; phrases don't cross punctuation or line ends. Null texts have no words;
    a null lang counts as NO_LANGUAGE. Repeated rows count each. Equal scores
    go by count, then by phrase. An empty table gives no rows.
    """
    words, counts = phrase_counts(docs)
    total = words.groupBy("lang").agg(F.sum("n").alias("total"))
    phrases = counts.select("lang", F.col("phrase").cast("string").alias("phrase"), F.col("n").alias("a"))
    phrases = phrases.withColumn("length", F.size(F.split("phrase", " ", -1)))
    single = words.where(F.col("n") >= LEAST_COUNT).select("lang", F.col("phrase").cast("string").alias("phrase"), F.col("n").alias("a"))
    known = single.union(phrases.select("lang", "phrase", "a"))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - length)"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    score = F.expr("cast(a as decimal(38, 0)) * 2000000 div (l + r)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr("""
        flatten(transform(sequence(2, length - 1), n -> transform(sequence(1, length - n + 1),
            first -> array_join(slice(split(phrase, ' ', -1), first, n), ' '))))""")
    parts = phrases.where("length > 2").select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), F.col("a").alias("longer"))
    parts = parts.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    whole = weakest.join(parts, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < PART_OF_LONGER * F.col("a"), F.lit(True)))

    best_first = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = whole.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= reported)
    return ranked.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), F.col("cut.score").cast("long").alias("score")
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best collocations of each language of the documents table."""
    return collocations(load(spark, tables_dir, "documents"))
