"""Token ids in length-delimited binary records.

Layout of a ``part-*.tokens`` file, all numbers little-endian: one record per document, made of
  length of the payload (unsigned 64 bit), masked CRC-32 of those 8 bytes (unsigned 32 bit),
  payload: doc_id (signed 64 bit), then the token ids as unsigned 16- or 32-bit integers,
  masked CRC-32 of the payload (unsigned 32 bit).
The ``part-*.index`` file beside it holds each record's byte offset (unsigned 64 bit), so that a
reader can fetch records in any order.  Masking rotates a checksum and adds a constant, as
checksums of data that itself holds checksums are weak otherwise.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framesight.session import checkpoint_root, ship_package

MANIFEST = "part int, path string, id_bytes int, n_records bigint, n_tokens bigint"

# A space before or after anything but these may belong to a longer run of white space.
_ODD_SPACE = re.compile(r" (?![!-~¡-ᙿ])|(?<![!-~¡-ᙿ]) ")
# Runs that the tokenizer always takes apart: letters, punctuation other than apostrophes, a line break.
_PARTS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[!-&(-/:-@\[-`{-~]+|\n(?!\n)")
_KEPT_WORDS = 1_000_000


def mask_checksum(crc: int) -> int:
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


class WordEncoder(dict):
    """Encodes texts with a byte-level tokenizer and remembers the ids of words that follow a space.

    Byte-level tokens never span a space that follows a visible character, so the ids of the words
    joined are the ids of the text.  Texts with other white space than single spaces and line
    breaks, or with special tokens, go to the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4")
        self.id_bytes = [i.to_bytes(self.dtype.itemsize, "little") for i in range(self.tokenizer.get_vocab_size(with_added_tokens=True))]
        self.parts: dict[str, bytes] = {}  # runs within words
        # The tokenizer's letter for every byte: printable ones stand for themselves, the others follow from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = (b for b in range(256) if b not in printable)
        self.letters = {b: b for b in printable} | {b: 256 + k for k, b in enumerate(others)}
        self.space = chr(self.letters[32])
        assert set(map(chr, self.letters.values())) == set(pre_tokenizers.ByteLevel.alphabet())

    def whole(self, text: str) -> bytes:
        return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _packed(self, ids: list[int]) -> bytes:
        return b"".join([self.id_bytes[i] for i in ids])

    def _merged(self, part: str) -> bytes:
        """Ids of a run that is never split before the tokenizer's merges apply."""
        letters = part.replace(" ", self.space) if part.isascii() and "\n" not in part else part.encode().decode("latin-1").translate(self.letters)
        return self._packed([t.id for t in self.tokenizer.model.tokenize(letters)])

    def _following(self, part: str) -> bytes:
        if (ids := self.parts.get(part)) is None:
            ids = self.parts[part] = self._merged(part)
        return ids

    def __missing__(self, word: str) -> bytes:
        first, *rest = _PARTS.findall(word) or [""]
        if first == word != "":
            ids = self._merged(" " + word)
        elif first and first + "".join(rest) == word:
            ids = self[first] + b"".join(map(self._following, rest))
        else:
            ids = self.whole(" " + word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not single_spaces(text) or any(s in text for s in self.special):
            return self.whole(text)
        if len(self) > _KEPT_WORDS:
            self.clear()
            self.parts.clear()
        first, *rest = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))


def single_spaces(text: str) -> bool:
    """Whether every space stands between two visible characters."""
    if text.replace("\n", "").isprintable():  # then the only white space is spaces and line breaks
        return not (text.startswith(" ") or text.endswith(" ") or "  " in text or " \n" in text or "\n " in text)
    return not _ODD_SPACE.search(text)


@lru_cache(1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def _storage(uri: str):
    """The file system a path or URI names, and the path within it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri if ":" in uri.split("/")[0] else f"file://{uri}")


def write_token_records(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str, seed: int | None = None) -> DataFrame:
    """Encode every text (null: empty), append ``end_id``, and write the records by ascending doc_id.

    With a ``seed`` they are written in a random order instead, so that a model that reads them one after the
    other sees all sources throughout and repeated documents far apart.
    Returns the manifest, one row per file, in which ``part`` follows the order of the records.  A task
    that is run again writes files of new names, and only files named in the manifest count.
    Rows with equal doc_id are all kept, next to one another; a null doc_id is written as -1,
    first of all.  No rows give no files and an empty manifest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches):
        encoder = _encoder(tokenizer.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        batches = (b for b in batches if b.num_rows)
        if (first := next(batches, None)) is None:
            return
        part = TaskContext.get().partitionId()
        files, root = _storage(folder)
        files.create_dir(root, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        offsets, at, tokens = [], 0, 0
        with files.open_output_stream(f"{root}/{name}.tokens") as out:
            for batch in _chain(first, batches):
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = encoder.encode(text.as_py() or "") + end
                    payload = struct.pack("<q", doc_id) + ids
                    size = struct.pack("<Q", len(payload))
                    record = b"".join((size, struct.pack("<I", mask_checksum(zlib.crc32(size))), payload,
                                       struct.pack("<I", mask_checksum(zlib.crc32(payload)))))
                    out.write(record)
                    offsets.append(at)
                    at += len(record)
                    tokens += len(ids) // encoder.dtype.itemsize
        with files.open_output_stream(f"{root}/{name}.index") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        yield pa.RecordBatch.from_pylist([{"part": part, "path": f"{folder}/{name}", "id_bytes": encoder.dtype.itemsize,
                                           "n_records": len(offsets), "n_tokens": tokens}],
                                         pa.schema([("part", pa.int32()), ("path", pa.string()), ("id_bytes", pa.int32()),
                                                    ("n_records", pa.int64()), ("n_tokens", pa.int64())]))

    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("doc_id"), F.col("text").cast("string"))
    order = "doc_id"
    if seed is not None:
        order, rows = "place", rows.withColumn("place", F.rand(seed))
    return (rows.repartitionByRange(order).sortWithinPartitions(order).select("doc_id", "text")
            .mapInArrow(write, MANIFEST).checkpoint())


def _chain(first, rest):
    yield first
    yield from rest


def read_records(path: str, id_bytes: int) -> Iterator[tuple[int, np.ndarray]]:
    """All (doc_id, token ids) of one file in order; a checksum that doesn't match raises ValueError."""
    files, inner = _storage(f"{path}.tokens")
    with files.open_input_stream(inner, buffer_size=1 << 20) as data:
        while head := data.read(12):
            yield _record(head, data.read, id_bytes, path)


def read_record_at(path: str, id_bytes: int, position: int) -> tuple[int, np.ndarray]:
    """The record at ``position`` of a file, found through its offset index."""
    files, inner = _storage(path)
    with files.open_input_file(f"{inner}.index") as index:
        offset = int(np.frombuffer(index.read_at(8, 8 * position), "<u8")[0])
    with files.open_input_file(f"{inner}.tokens") as data:
        data.seek(offset)
        return _record(data.read(12), data.read, id_bytes, path)


def _record(head: bytes, read: Callable[[int], bytes], id_bytes: int, path: str) -> tuple[int, np.ndarray]:
    size, check = struct.unpack("<QI", head)
    if check != mask_checksum(zlib.crc32(head[:8])):
        raise ValueError(f"damaged record length in {path}")
    payload = read(size)
    if struct.unpack("<I", read(4))[0] != mask_checksum(zlib.crc32(payload)):
        raise ValueError(f"damaged record in {path}")
    return struct.unpack_from("<q", payload)[0], np.frombuffer(payload, f"<u{id_bytes}", offset=8)


def describe_token_records(manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest back: doc_id, start, n_tokens and ids_crc32 of every record.

    ``start`` counts the tokens of all records before it, over all files; ``ids_crc32`` is the
    CRC-32 of the ids as unsigned 32-bit integers.
    """
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = manifest.withColumn("start", before)  # one short row per file

    def read(batches):
        for batch in batches:
            for f in batch.to_pylist():
                start, rows = f["start"], []
                for doc_id, ids in read_records(f["path"], f["id_bytes"]):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (files.repartition(max(1, manifest.count()))  # a task for each file
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
