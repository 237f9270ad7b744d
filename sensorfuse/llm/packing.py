"""Pack tokenised documents into fixed-length training sequences with little padding.

Every document is tokenised once and closed with an end token. It is cut into pieces
of at most one sequence; full pieces fill a sequence alone, and the rest are packed
by first-fit decreasing. Groups of documents chosen at random are packed
independently, so no task sees more than one group. Within a group a tournament tree
over the sequences' free room finds the first one with enough of it in logarithmic
time.

Null texts count as empty: their only id is the end token. Repeated rows are packed
once each. An empty table gives an empty result. Columns other than the id and text
are ignored.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sensorfuse.llm.tables import materialise, python_workers

SEQUENCE_LENGTH = 4096
END_ID = 2
# Pieces packed together: enough for a good fit, and a small task at any corpus size.
GROUP_PIECES = 10_000

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordIds(dict):
    """Token ids of blank-free words as little-endian 32-bit text, encoded when first seen.

    For vocabularies that drop white space and split at punctuation, ids of a text are
    those of its words in order. Lower-casing ASCII first makes more words alike. In the
    lower-casing vocabularies this is meant for it changes no id, but for two kinds of text,
    which keep their case: special tokens such as ``<|endoftext|>`` are matched as written,
    and some letters, such as J with a caron, join their combining mark in lower case only.
    """

    WORDS_KEPT = 1_000_000
    LONGEST_KEPT = 64

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__({b"": b""})
        self.tokenizer = Tokenizer.from_str(tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in (b",", b".") and word[:-1].isalnum():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            found = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            ids = np.array(found, dtype="<u4").tobytes()
        if len(word) <= self.LONGEST_KEPT and len(self) < self.WORDS_KEPT:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        # bytes CC and CD begin the combining marks
        if not (b"<|" in text or b"\xcc" in text or b"\xcd" in text):
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace(b"\n", b" ").split(b" ")))


_WORD_IDS: dict[str, WordIds] = {}


def word_ids(tokenizer: str) -> WordIds:
    """One encoder per worker process and tokenizer (as JSON), so that later tasks reuse its words."""
    if tokenizer not in _WORD_IDS:
        _WORD_IDS[tokenizer] = WordIds(tokenizer)
    return _WORD_IDS[tokenizer]


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_length: int = SEQUENCE_LENGTH,
                 end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Each document's token ids in pieces of at most ``sequence_length``.

    ``ids`` (little-endian 32-bit ids) is added unless ``with_ids`` is off. The tokenizer's
    file is read here and sent along, so workers need no copy of it.
    """
    python_workers(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    end = np.array([end_id], dtype="<u4").tobytes()
    step = 4 * sequence_length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in batches:
            rows = []
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            for doc_id, text in zip(batch.column(0).to_pylist(), texts, strict=True):
                ids = encoder.encode(text or b"") + end
                for at in range(0, len(ids), step):
                    piece = ids[at : at + step]
                    row = (doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                    rows.append((*row, piece) if with_ids else row)
            columns = list(zip(*rows, strict=True))
            kinds = [pa.int64()] * 5 + [pa.binary()] * with_ids
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names
            )

    schema = PIECE_SCHEMA + (", ids binary" if with_ids else "")
    names = [part.split()[0] for part in schema.split(", ")]
    narrow = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return narrow.mapInArrow(cut, schema)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each item, longest items placed first.

    ``free`` is a tournament tree: each inner node holds the larger free room of its
    two children, so the walk from the root to the first bin that fits takes one
    comparison per level.
    """
    n = len(lengths)
    leaves = 1 << max(0, math.ceil(math.log2(max(n, 1))))
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH,
                group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``sequence_length``.

    Spark deals the pieces out evenly, whatever their ids, to as many groups as keep
    each near ``group_pieces``.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = [b for b in batches if b.num_rows]
        if group:
            # pieces of one length are placed in a fixed order, so that a repeated run gives the same sequences
            table = pa.Table.from_batches(group).sort_by([(c, "ascending") for c in ("doc_id", "start", "ids_crc32")])
            bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), sequence_length)
            ids = bins + (TaskContext.get().partitionId() << 32)
            table = table.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))
            yield from table.to_batches(max_chunksize=10_000)

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return pieces.repartition(groups).mapInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, with_ids: bool = True) -> DataFrame:
    """Documents (``doc_id``, ``text``) as pieces placed in training sequences.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that
    ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(materialise(token_pieces(docs, path, with_ids=with_ids), "token_pieces"))
