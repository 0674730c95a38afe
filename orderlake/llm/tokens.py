"""Token ids of a corpus in compressed files that decode in parallel.

A row of the files is a group of documents with one frequency table. The
group's blocks are coded independently, each with its lane states to start
from and a checksum, so any block can be read alone. Rows are in document
order and name their place in it.
"""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import chain, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm import rans
from orderlake.llm.text import slices, text_bytes

#: Ids of a group and of a block, at which the next begins. A document is never split over blocks.
GROUP_IDS, BLOCK_IDS = 2_000_000, 1_000_000
#: The id after every document.
END_ID = 0
#: Pieces of text whose ids a Python worker remembers during a task, and those that it keeps: the first ones, mostly frequent.
REMEMBERED, KEPT = 300_000, 200_000
#: Bytes of text whose pieces are looked up together.
TEXT_BYTES = 1_000_000
#: Words that are encoded as one text, which costs less than a text for each.
JOINED = 50

#: Kinds of characters.
SPACE, WORD, OTHER = range(3)

FILE_SCHEMA = (
    "part int, in_part int, n_ids long, table binary,"
    " blocks array<struct<doc_ids: array<long>, lengths: array<long>, words: binary, states: binary, checksum: long>>"
)


@cache
def _kinds() -> np.ndarray:
    """The kind of every character by its code point."""
    chars = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    return np.select([np.strings.isspace(chars), np.strings.isalnum(chars)], [np.uint8(SPACE), np.uint8(WORD)], np.uint8(OTHER))


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Cut texts, given as UTF-8 with their ``bounds``, where a byte-level tokenizer always begins a new token.

    That is before white space that follows none, after a single line feed,
    carriage return or tab, and between a letter or digit and an ASCII sign.
    Returns where each piece begins, and the end of the last.
    """
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    kind = _kinds()[chars]
    if len(chars) < len(data):  # the same kind for all bytes of a character
        kind = np.repeat(kind, np.diff(np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))))
    cut = np.zeros(len(data) + 1, bool)
    space = (data == 32) | (data == 9) | (data == 10) | (data == 13)
    cut[1:-1] = space[1:] & (kind[:-1] != SPACE) | (kind[1:] == OTHER) & (kind[:-1] == WORD) & (data[1:] < 128)
    cut[bounds] = True
    cut[1:-1] |= cut[:-2] & (space & (data != 32))[:-1] & (kind[1:] != SPACE)
    return np.flatnonzero(cut)


class Encoder:
    """A byte-level tokenizer that encodes a repeated piece of text once. Ids come as little-endian 32-bit bytes."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.bytes_of = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.bytes_of[list(vocabulary.values())] = [len(token) for token in vocabulary]  # a character stands for a byte
        self.known: dict[str, int] = {}  # a piece's place: its ids are self.ids[self.ends[place] : self.ends[place + 1]]
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        data, bounds = text_bytes(texts)
        starts = piece_starts(data, bounds)
        cut = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        place = self._places(cut.dictionary.to_numpy(zero_copy_only=False))[cut.indices.to_numpy()]
        size = np.diff(self.ends)[place]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.ends[place] - ends[:-1], size) + np.arange(ends[-1])]
        return [ids[a:b].tobytes() for a, b in pairwise(ends[np.searchsorted(starts, bounds)].tolist())]

    def forget(self) -> None:
        """Drop all but the pieces learned first."""
        self.known = dict(islice(self.known.items(), KEPT))
        self.ends = self.ends[: len(self.known) + 1].copy()
        self.ids = self.ids[: self.ends[-1]].copy()

    def _places(self, pieces: np.ndarray) -> np.ndarray:
        """The places of different pieces, which are learned if need be."""
        if len(self.known) > REMEMBERED:
            self.forget()
        places = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(places < 0)
        new = pieces[missing].tolist()
        words = [p for p in new if p[0] == " " and p[1:2].strip() and p[-1:].strip()]
        if not self._learn(words, JOINED):
            words = []
        self._learn(list(set(new).difference(words)), 1)
        places[missing] = np.fromiter(map(self.known.__getitem__, new), np.int64, len(new))
        return places

    def _learn(self, new: list[str], together: int) -> bool:
        """Encode pieces, ``together`` of them as one text; False if its tokens do not end where the pieces do."""
        found = self.tokenizer.encode_batch_fast(["".join(new[i : i + together]) for i in range(0, len(new), together)], add_special_tokens=False)
        lists = [f.ids for f in found]
        ids = np.fromiter(chain.from_iterable(lists), "<u4", sum(map(len, lists)))
        if together == 1:
            ends = np.cumsum([0, *map(len, lists)])
        else:
            token_ends = np.concatenate([[0], np.cumsum(self.bytes_of[ids])])
            piece_ends = np.cumsum([0, *[len(p.encode()) for p in new]])
            ends = np.searchsorted(token_ends, piece_ends)
            if token_ends[-1] != piece_ends[-1] or (token_ends[ends] != piece_ends).any():
                return False
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.ids, self.ends = np.concatenate([self.ids, ids]), np.concatenate([self.ends, self.ends[-1] + ends[1:]])
        return True


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """The encoder of this Python worker, which takes longer to make than to keep."""
    return Encoder(definition)


def _group(part: int, in_part: int, docs: list[tuple[int, bytes]]) -> dict:
    ids = np.frombuffer(b"".join(d for _, d in docs), "<u4")
    table = rans.frequency_table(np.bincount(ids))
    ends = np.cumsum([len(d) // 4 for _, d in docs])
    blocks, a = [], 0
    while a < len(docs):
        start = ends[a - 1] if a else 0
        b = max(a + 1, int(np.searchsorted(ends, start + BLOCK_IDS, side="right")))
        own = ids[start : ends[b - 1]]
        words, states = rans.encode(own, table)
        lengths = [len(d) // 4 for _, d in docs[a:b]]
        blocks.append({"doc_ids": [i for i, _ in docs[a:b]], "lengths": lengths, "words": words.tobytes(), "states": states.tobytes(), "checksum": zlib.crc32(own)})
        a = b
    return {"part": part, "in_part": in_part, "n_ids": len(ids), "table": zlib.compress(table.astype("<u4").tobytes(), 1), "blocks": blocks}


def _encode(file_name: str, schema: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(file_name), encoding="utf-8") as file:
            encoder = shared_encoder(file.read())
        part, in_part, docs, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for rows in slices(batch.column(1), TEXT_BYTES):
                for doc_id, found in zip(batch.column(0)[rows].to_pylist(), encoder(batch.column(1)[rows]), strict=True):
                    docs.append((doc_id, found + END_ID.to_bytes(4, "little")))
                    size += len(found) // 4 + 1
                    if size >= GROUP_IDS:
                        yield pa.RecordBatch.from_pylist([_group(part, in_part, docs)], schema)
                        in_part, docs, size = in_part + 1, [], 0
        encoder.forget()  # workers live on and would keep the memory
        if docs:
            yield pa.RecordBatch.from_pylist([_group(part, in_part, docs)], schema)

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", order: list[Column] | None = None) -> None:
    """Encode every whole text with a byte-level tokenizer and write the ids to ``path``.

    Documents follow each other by ``order``, or by ``id_col``. An end id
    closes each; a null or empty text is the end id alone. ``tokenizer_file``
    is the definition's path on the driver.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    schema = to_arrow_schema(StructType.fromDDL(FILE_SCHEMA))
    keys = order or [F.col(id_col)]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *[k.alias(f"key{i}") for i, k in enumerate(keys)])
    names = [f"key{i}" for i in range(len(keys))]
    ordered = texts.repartitionByRange(*names).sortWithinPartitions(*names).select("id", "text")
    ordered.mapInArrow(_encode(tokenizer_file.rpartition("/")[2], schema), FILE_SCHEMA).write.option("compression", "none").parquet(path)


def read_block(block: dict, table: np.ndarray, ids_at: np.ndarray) -> np.ndarray:
    """The ids of a block; raises ValueError when they do not match its checksum."""
    words, states = np.frombuffer(block["words"], np.uint32), np.frombuffer(block["states"], np.uint64)
    ids = rans.decode(words, states, sum(block["lengths"]), table, ids_at)
    if zlib.crc32(ids) != block["checksum"]:
        raise ValueError(f"damaged block of documents {block['doc_ids'][0]} to {block['doc_ids'][-1]}")
    return ids


def _decode(with_ids: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table = np.frombuffer(zlib.decompress(row["table"]), "<u4").astype(np.int64)
                ids_at, start = rans.slots(table), 0
                for block in row["blocks"]:
                    ids = read_block(block, table, ids_at)
                    ends = np.cumsum(block["lengths"])
                    begins = ends - block["lengths"]
                    own = [ids[a:b] for a, b in zip(begins, ends, strict=True)]
                    n = len(own)
                    columns = [pa.array([row["part"]] * n, pa.int32()), pa.array([row["in_part"]] * n, pa.int32()), pa.array(block["doc_ids"], pa.int64()), pa.array(start + begins), pa.array(block["lengths"], pa.int64()), pa.array([zlib.crc32(x) for x in own], pa.int64())]
                    names = ["part", "in_part", "id", "offset", "n_tokens", "ids_crc32"]
                    if with_ids:
                        columns.append(pa.array(own, pa.list_(pa.int32())))
                        names.append("ids")
                    yield pa.RecordBatch.from_arrays(columns, names)
                    start += len(ids)

    return run


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Decode files made by ``write_tokens``: a row per document with its place in the sequence of all ids.

    Columns are ``id_col``, ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32`` (checksum of its ids as
    little-endian 32-bit integers), and ``ids`` on request.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    schema = "part int, in_part int, id long, offset long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    before = Window.orderBy("part", "in_part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each group of two million ids
    groups = files.select("part", "in_part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    found = files.mapInArrow(_decode(with_ids), schema).join(groups, ["part", "in_part"])
    return found.select(F.col("id").alias(id_col), (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
