"""Harmonic packing of tokenised documents into sequences of one length.

Documents are put into classes by how many of their length fit a sequence: one,
two, three and so on. Each class fills its own sequences with that number of
whole documents. The room left over takes a document that fits, or a part of one
that is too long for a sequence anyway; short documents are cut only when many
sequences wait. Each worker packs its own documents; what its unfilled
sequences hold at the end is put together into full ones and a few whose lengths
are powers of two.
"""

from __future__ import annotations

import base64
import os
from bisect import insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.sources.tables import load

SEQUENCE = 2048  # a power of two
LEAST_PIECE = 32  # ids of a part that a document is cut into; only a worker's last sequences hold shorter ones
GAPS_HELD = 16  # sequences that wait for a fitting document
END_OF_TEXT = 1
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPECIAL = "<|endoftext|>"  # one id, the last of the vocabulary
# Where the vocabulary splits texts: the published pattern of its tokenizer.
TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


def _encoding(ranks: bytes):
    """A byte-level tokenizer from lines of a token in base64 and its merge rank."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("texts", pat_str=TOKEN_PATTERN, mergeable_ranks=merges, special_tokens={SPECIAL: len(merges)})


def _split(piece: tuple, room: int) -> tuple[tuple | None, tuple | None]:
    """What of a piece goes into ``room``, and the rest; neither part is shorter than LEAST_PIECE."""
    if piece[2] <= room:
        return piece, None
    here = min(room, piece[2] - LEAST_PIECE)
    return (None, piece) if here < LEAST_PIECE else _split_at(piece, here)


def _split_at(piece: tuple, at: int) -> tuple[tuple, tuple]:
    doc_id, start, length, doc_tokens, ids = piece
    return (doc_id, start, at, doc_tokens, bytes(ids[: 4 * at])), (doc_id, start + at, length - at, doc_tokens, ids[4 * at :])


def _suits(length: int, room: int) -> bool:
    """Whether a whole piece leaves no room, or enough for another piece."""
    return length == room or room - length >= LEAST_PIECE


class Sequences:
    """One worker's sequences: places pieces (doc_id, start, length, doc_tokens, ids) and numbers the sequences from ``first``."""

    def __init__(self, first: int):
        self.next_id = first
        self.classes: dict[int, list[tuple]] = {}
        self.gaps: list[tuple[int, list[tuple]]] = []  # room and pieces of sequences that have their documents

    def _close(self, pieces: list[tuple]) -> list[tuple]:
        offset, placed = 0, []
        for piece in pieces:
            placed.append((*piece[:-1], self.next_id, offset, piece[-1]))
            offset += piece[2]
        self.next_id += 1
        return placed

    def _settle(self, pieces: list[tuple], room: int) -> list[tuple]:
        """Close a sequence, or keep it while its room can take another piece."""
        if room < LEAST_PIECE:
            return self._close(pieces)
        self.gaps.append((room, pieces))
        return []

    def add(self, piece: tuple | None) -> list[tuple]:
        """Take a document; return the placed pieces of the sequences that are full."""
        placed = []
        while piece and self.gaps:
            whole = [(room, i) for i, (room, _) in enumerate(self.gaps) if _suits(piece[2], room)]
            if not whole and piece[2] <= SEQUENCE and len(self.gaps) <= GAPS_HELD:
                break
            room, i = min(whole) if whole else max((room, i) for i, (room, _) in enumerate(self.gaps))
            pieces = self.gaps.pop(i)[1]
            here, piece = _split(piece, room)
            placed += self._settle([*pieces, here], room - here[2]) if here else self._close(pieces)
        while piece and piece[2] >= SEQUENCE:
            here, piece = _split(piece, SEQUENCE)
            placed += self._close([here])
        if piece:
            count = SEQUENCE // piece[2]
            waiting = self.classes.setdefault(count, [])
            waiting.append((*piece[:4], bytes(piece[4])))  # without the rest of its document
            if len(waiting) == count:
                placed += self._settle(self.classes.pop(count), SEQUENCE - sum(p[2] for p in waiting))
        return placed

    def finish(self) -> Iterator[list[tuple]]:
        """Place what unfilled sequences hold, in full ones and at last in powers of two, so without padding."""
        left = [p for pieces in [*self.classes.values(), *(pieces for _, pieces in self.gaps)] for p in pieces]
        left.sort(key=lambda p: p[2])
        total = sum(p[2] for p in left)
        sizes = [SEQUENCE] * (total // SEQUENCE) + [1 << b for b in reversed(range(SEQUENCE.bit_length() - 1)) if total >> b & 1]
        for room in sizes:
            pieces = []
            while room:
                # The longest piece that suits the room, else one that can be cut there.
                i = next((i for i in reversed(range(len(left))) if _suits(left[i][2], room)), len(left) - 1)
                piece = left.pop(i)
                if piece[2] > room:
                    piece, rest = _split_at(piece, room)
                    insort(left, rest, key=lambda p: p[2])
                pieces.append(piece)
                room -= piece[2]
            yield self._close(pieces)


def pack(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Pieces of all documents with their place: doc_id, start, length, doc_tokens, sequence_id, offset, token_ids.

    A document is its token ids and END_OF_TEXT; a null or empty text has only
    that. start counts the document's ids before the piece; offset is the
    piece's place in its sequence. A full sequence lacks fewer than LEAST_PIECE
    ids of SEQUENCE. token_ids are little-endian unsigned 32-bit
    integers. Every row is a document of its own, also where rows or ids
    repeat. An empty table gives no rows. The file of merge ranks is read where
    the job is started.
    """
    ranks = Path(ranks_file).read_bytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sequences = _encoding(ranks), Sequences(TaskContext.get().partitionId() << 40)
        for batch in batches:
            placed = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_OF_TEXT).astype("<u4")
                placed += sequences.add((doc_id, 0, len(tokens), len(tokens), memoryview(tokens.tobytes())))
                if len(placed) > 5000:
                    yield _as_batch(placed)
                    placed = []
            yield _as_batch(placed)
        for last in sequences.finish():
            yield _as_batch(last)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, _SCHEMA)


def _as_batch(placed: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*placed)) or [()] * 7
    arrays = [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(map(bytes, columns[6]), pa.binary())]
    return pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])


def document_packing(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Places of the pieces of the documents table, with a checksum of each piece's ids.

    ``tokenizer_dir`` holds RANKS_FILE; it defaults to the environment variable TOKENIZER_DIR.
    """
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    pieces = pack(load(spark, tables_dir, "documents"), ranks_file)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
