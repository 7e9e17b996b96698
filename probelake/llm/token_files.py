"""Documents as token ids in binary files that a training job can read from any position.

A file holds its ids in chunks of a fixed number.  The bytes (or bits) of a
chunk are transposed into planes, one for each byte (bit) of an id, and every
plane is compressed by itself: high bytes are nearly constant, so their planes
shrink to almost nothing.  At the end stand an index of the chunks and a list
of the documents::

    chunks      planes one after the other, each a zstandard frame
    chunks*     where each chunk starts, and the size of its planes
    documents*  doc_id and number of ids, in file order
    trailer     sizes of the two parts above, ids per chunk, planes per id, magic

    * Arrow streams
"""

from __future__ import annotations

import functools
import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from probelake.llm.tables import saved
from probelake.session import workspace

MAGIC = b"IDPLANES"
TRAILER = struct.Struct("<QQII8s")
ID = np.dtype("<u4")
CHUNK = 1 << 16
# Documents encoded at a time.
DOCUMENTS = 256
# Characters of words whose ids a Python process remembers.
REMEMBERED = 1 << 24
# White space as the split pattern of byte-level tokenizers sees it, then the characters up to the next.
SPACE, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
WORD = re.compile(f"{SPACE}*{OTHER}+|{SPACE}+")


class Encoder:
    """Token ids of texts, as bytes.

    Byte-level tokenizers never join the characters before and after the start
    of white space.  For these, texts are cut there, and words seen
    before are looked up instead of encoded again; the ids are the same.
    """

    def __init__(self, file: str) -> None:
        self.tokenizer = Tokenizer.from_file(file)
        self.known: dict[str, bytes] = {}
        self.remembered = 0
        about = json.loads(self.tokenizer.to_str())
        split = about["pre_tokenizer"] or {}
        self.by_word = (split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
                        and not about["normalizer"]
                        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])
                                    for t in about["added_tokens"]))
        # A byte-level token has one character for each of its bytes.
        self.width = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=ID) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        self.remembered += sum(map(len, words))
        # Words between white space and white space are encoded as one text and told apart by their bytes.
        inner = [word for word in words if word[0] in " \n" and not word[-1].isspace()]
        outer = list(words.difference(inner))
        self.known.update(zip(outer, (ids.tobytes() for ids in self._whole(outer))))
        ids = self._whole(["".join(inner)])[0]
        ends = np.cumsum([len(word.encode()) for word in inner])
        cuts = (np.searchsorted(np.cumsum(self.width[ids]), ends) + 1) * ID.itemsize
        data = ids.tobytes()
        self.known.update(zip(inner, (data[i:j] for i, j in zip([0, *cuts.tolist()], cuts.tolist()))))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return [ids.tobytes() for ids in self._whole(texts)]
        words = [WORD.findall(text) for text in texts]
        if new := set().union(*words).difference(self.known):
            self._learn(new)
        ids = [b"".join(map(self.known.__getitem__, row)) for row in words]
        if self.remembered > REMEMBERED:
            self.known.clear()
            self.remembered = 0
        return ids


@functools.lru_cache(maxsize=1)
def encoder(file: str) -> Encoder:
    """One encoder for each Python process, so that later tasks find its words."""
    return Encoder(file)


def to_planes(ids: np.ndarray, bits: bool) -> np.ndarray:
    """One row for each byte (bit) of an id, from the lowest byte up, with that byte (bit) of all ids."""
    planes = np.ascontiguousarray(ids.astype(ID).view(np.uint8).reshape(-1, ID.itemsize).T)
    if bits:
        planes = np.packbits(np.unpackbits(planes, axis=1).reshape(ID.itemsize, -1, 8).transpose(0, 2, 1), axis=2)
        planes = planes.reshape(ID.itemsize * 8, -1)
    return planes


def from_planes(planes: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids that :func:`to_planes` was given."""
    if len(planes) > ID.itemsize:
        planes = np.unpackbits(planes, axis=1, count=count).reshape(ID.itemsize, 8, count).transpose(0, 2, 1)
        planes = np.packbits(planes, axis=2).reshape(ID.itemsize, count)
    return np.ascontiguousarray(planes.T).view(ID).ravel()


def _arrow(columns: dict[str, pa.Array]) -> bytes:
    table, sink = pa.table(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


class TokenWriter:
    """Writes one file; holds one chunk of ids and the list of documents in memory."""

    def __init__(self, out, chunk: int = CHUNK, bits: bool = False) -> None:
        self.out, self.chunk, self.bits = out, chunk, bits
        self.coder = zstandard.ZstdCompressor()
        self.waiting = bytearray()
        self.position, self.starts, self.sizes = 0, [], []
        self.doc_ids: list[int | None] = []
        self.counts: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.counts.append(len(ids) // ID.itemsize)
        self.waiting += ids
        size = self.chunk * ID.itemsize
        whole = len(self.waiting) // size * size
        for start in range(0, whole, size):
            self._write(self.waiting[start:start + size])
        del self.waiting[:whole]

    def _write(self, ids: bytes) -> None:
        planes = [self.coder.compress(plane.tobytes()) for plane in to_planes(np.frombuffer(ids, dtype=ID), self.bits)]
        self.starts.append(self.position)
        self.sizes.append([len(plane) for plane in planes])
        self.position += self.out.write(b"".join(planes))

    def close(self) -> None:
        if self.waiting:
            self._write(self.waiting)
        chunks = _arrow({"start": pa.array(self.starts, pa.int64()), "sizes": pa.array(self.sizes, pa.list_(pa.int64()))})
        documents = _arrow({"doc_id": pa.array(self.doc_ids, pa.int64()), "count": pa.array(self.counts, pa.int64())})
        planes = ID.itemsize * (8 if self.bits else 1)
        self.out.write(chunks + documents + TRAILER.pack(len(chunks), len(documents), self.chunk, planes, MAGIC))


class TokenFile:
    """Reads ids from any position of a file, and only the chunks that hold them."""

    def __init__(self, file) -> None:
        self.file = file
        end = file.size() - TRAILER.size
        chunks, documents, self.chunk, self.planes, magic = TRAILER.unpack(self._bytes(end, TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.chunks = pa.ipc.open_stream(self._bytes(end - documents - chunks, chunks)).read_all().to_pydict()
        self.documents = pa.ipc.open_stream(self._bytes(end - documents, documents)).read_all()
        self.count = sum(self.documents["count"].to_pylist())
        self.last: tuple[int, np.ndarray] = (-1, np.array([], dtype=ID))

    def _bytes(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def _chunk(self, number: int) -> np.ndarray:
        if self.last[0] != number:
            sizes = self.chunks["sizes"][number]
            data, ends = self._bytes(self.chunks["start"][number], sum(sizes)), np.cumsum(sizes).tolist()
            coder = zstandard.ZstdDecompressor()
            planes = [np.frombuffer(coder.decompress(data[i:j]), dtype=np.uint8) for i, j in zip([0, *ends], ends)]
            count = min(self.chunk, self.count - number * self.chunk)
            self.last = number, from_planes(np.stack(planes), count)
        return self.last[1]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` up to, but not including, ``stop``."""
        stop = min(stop, self.count)
        parts = [self._chunk(number)[max(0, start - number * self.chunk):stop - number * self.chunk]
                 for number in range(start // self.chunk, -(-stop // self.chunk))]
        return np.concatenate(parts) if parts else np.array([], dtype=ID)


def write(docs: DataFrame, tokenizer_file: str, end_id: int, chunk: int = CHUNK, bits: bool = False) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order and return the list of files, ``shard, file, ids``.

    A document's ids are those of its whole text, then ``end_id``; null and
    empty texts have only that one.  Null doc_ids come first; repeated ones
    follow each other in the order of a hash of their texts.  An empty table gives no file.
    ``tokenizer_file`` is read where the tasks run.  A task that runs again
    writes a file of another name, and the list names only files of
    finished tasks, so a lost executor leaves no wrong or double ids.
    """
    folder = workspace(docs.sparkSession, "token-files")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (part for batch in batches for start in range(0, batch.num_rows, DOCUMENTS)
                 if (part := batch.slice(start, DOCUMENTS)).num_rows)
        first = next(texts, None)
        if first is None:
            return
        task, end, words = TaskContext.get(), np.array([end_id], dtype=ID).tobytes(), encoder(tokenizer_file)
        file = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}.ids"
        files, path = FileSystem.from_uri(file)
        with files.open_output_stream(path) as out:
            writer = TokenWriter(out, chunk, bits)
            part = first
            while part is not None:
                found = words.encode([text or "" for text in part.column(1).to_pylist()])
                for doc_id, ids in zip(part.column(0).to_pylist(), found):
                    writer.add(doc_id, ids + end)
                part = next(texts, None)
            writer.close()
        yield pa.RecordBatch.from_pydict({"shard": [task.partitionId()], "file": [file], "ids": [sum(writer.counts)]})

    order = ["doc_id", "mark"]
    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("mark"))
               .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text"))
    return saved(ordered.mapInArrow(run, "shard bigint, file string, ids bigint"), "token-file-list")


def read(written: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files that :func:`write` lists.

    ``start`` counts the ids of all documents before it, and ``ids`` are
    unsigned 32-bit values, lowest byte first.  Each file is read by one task, chunk by chunk.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, before in zip(*(column.to_pylist() for column in batch.columns)):
                files, path = FileSystem.from_uri(file)
                with files.open_input_file(path) as opened:
                    tokens, start = TokenFile(opened), 0
                    for part in tokens.documents.to_batches(max_chunksize=DOCUMENTS):
                        counts = np.array(part.column(1))
                        ends = start + np.cumsum(counts)
                        ids = [tokens.ids(i, j).tobytes() for i, j in zip((ends - counts).tolist(), ends.tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0), pa.array(before + ends - counts), part.column(1), pa.array(ids, pa.binary())],
                            ["doc_id", "start", "n_tokens", "ids"])
                        start = int(ends[-1])

    files = written.selectExpr(
        "file", "coalesce(sum(ids) OVER (ORDER BY shard ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before")
    return (files.repartitionByRange(max(1, written.count()), "file")
            .mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
