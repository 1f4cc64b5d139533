"""Exact token counts of texts and of all their prefixes.

A byte-pair tokenizer doesn't simply cut off when its text does: a shorter text
may need other tokens. Which token comes last, however, follows for each prefix
from the shorter ones: it is the one that the tokenizer leaves unmerged with the
last token before it. One pass so finds the count at every prefix, and the
stored counts tell where to cut a text for any budget without encoding again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from isobar.sources.tables import load

MODEL_FILE = "piece_bpe_32k.model"
LIMIT = 4096  # tokens

SPACE = "▁"  # what the vocabulary writes for a space
LONGEST_KEPT = 64  # code points of a word whose counts are remembered
WORDS_KEPT = 1 << 19
HEAD = 7  # words with the same first code points share the counts there
NEVER = float("-inf")

_COUNTS_SCHEMA = "doc_id long, n_bytes long, n_tokens long, steps binary"


class PrefixCounts(dict):
    """Maps a word to the change of the token count at each of its code points, as signed bytes.

    Takes byte-pair models that write spaces as SPACE, only at the start of
    tokens, and spell unknown characters in bytes.
    """

    def __init__(self, model: bytes):
        vocabulary = SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        plain = [i for i in ids if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) or vocabulary.is_unused(i))]
        self.scores = {vocabulary.id_to_piece(i): vocabulary.get_score(i) for i in plain}
        self.endings: dict = {}  # tokens by their code points from the last to the first, each under the key ""
        for token in self.scores:
            node = self.endings
            for character in reversed(token):
                node = node.setdefault(character, {})
            node[""] = token
        if not any(map(vocabulary.is_byte, ids)) or any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("the tokenizer's tokens cross words, or it has no tokens for single bytes")
        self.stays = lru_cache(1 << 18)(self._stays)
        self.merges = lru_cache(1 << 16)(self._merges)
        self.head = lru_cache(1 << 18)(lambda head: self._count(head, [""], [0]))
        # No token joins a word to the next space, nor a line feed to anything if none holds one.
        alone = "" if any("\n" in piece for piece in self.scores) else "\n"
        self.words = re.compile(f"{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+|\n").findall

    def _merges(self, token: str) -> list[tuple] | None:
        """The first part, the last part and the next merge's score, at each moment of the token's making.

        Of all neighbours that make a token, those with the best score merge first. None if that doesn't give the token.
        """
        parts, moments = list(token), []
        while len(parts) > 1:
            found = [(-self.scores[both], i) for i, both in enumerate(map(str.__add__, parts, parts[1:])) if both in self.scores]
            if not found:
                return None
            score, i = min(found)
            moments.append((parts[0], parts[-1], -score))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*moments, (token, token, NEVER)]

    def _stays(self, before: str, token: str) -> bool:
        """Whether the tokenizer leaves the token as it is, next to the token before it."""
        left, right = self.merges(before) if before else [("", "", NEVER)], self.merges(token)
        if not left or not right:
            return False
        i = j = 0
        while True:
            (_, a, next_left), (b, _, next_right) = left[i], right[j]
            across = self.scores.get(a + b, NEVER) if a else NEVER
            if across > next_left and across >= next_right:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def _count(self, word: str, last: list[str], counts: list[int]) -> tuple[list[str], list[int]]:
        """Last token and token count of each prefix, from those of the shorter ones."""
        for end in range(len(counts), len(word) + 1):
            start, node, found = end, self.endings, None
            while start and (node := node.get(word[start - 1])):
                start -= 1
                if (token := node.get("")) and self.stays(last[start], token):
                    found = token
                    break
            if found:
                counts.append(counts[start] + 1)
            else:
                found = word[end - 1]
                counts.append(counts[-1] + len(found.encode()))
            last.append(found)
        return last, counts

    def __missing__(self, word: str) -> bytes:
        last, counts = self.head(word[:HEAD])
        if len(word) > HEAD:
            _, counts = self._count(word, last.copy(), counts.copy())
        steps = bytes([(b - a) & 255 for a, b in zip(counts, counts[1:])])
        if len(word) <= LONGEST_KEPT:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = steps
        return steps

    def steps(self, text: str) -> bytes:
        """One signed byte for each code point: how much the token count changes with it."""
        if not text:
            return b""
        # The tokenizer puts a space in front of the text.
        steps = b"".join(map(self.__getitem__, self.words(SPACE + text.replace(" ", SPACE))))
        return bytes([(steps[0] + steps[1]) % 256]) + steps[2:]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens and steps.

    ``steps`` has a signed byte for each code point of the text; the sum of the
    first k is the number of tokens that the first k code points have as a text of
    their own. A null text counts as an empty one, which has no tokens. Rows
    that repeat, or have no id, are counted each. An empty table gives no
    rows. The model file is read where the job is started.
    """
    model = Path(model_file).read_bytes()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PrefixCounts(model)
        for batch in batches:
            texts = [text or b"" for text in batch.column(1).to_pylist()]
            steps = [counts.steps(text.decode(errors="replace")) for text in texts]
            tokens = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
            columns = [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64()), pa.array(steps, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_tokens", "steps"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(counted, _COUNTS_SCHEMA)


def tokens_at(steps: Column | str, length: Column | int) -> Column:
    """Number of tokens of the first ``length`` code points, from the stored steps."""

    @F.pandas_udf("long")
    def total(steps: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(s, np.int8)[:n].sum(dtype=np.int64)) for s, n in zip(steps, lengths)])

    return total(steps, length if isinstance(length, Column) else F.lit(length))


def length_within(steps: Column | str, budget: Column | int) -> Column:
    """The most code points that a text can keep with at most ``budget`` tokens, from the stored steps."""

    @F.pandas_udf("long")
    def longest(steps: pd.Series, budgets: pd.Series) -> pd.Series:
        fits = [np.flatnonzero(np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64) <= n) for s, n in zip(steps, budgets)]
        return pd.Series([int(f[-1]) + 1 if len(f) else 0 for f in fits])

    return longest(steps, budget if isinstance(budget, Column) else F.lit(budget))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the documents table, and which texts exceed LIMIT.

    ``tokenizer_dir`` holds MODEL_FILE; it defaults to the environment variable TOKENIZER_DIR.
    """
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    counts = count_tokens(load(spark, tables_dir, "documents"), model_file)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
