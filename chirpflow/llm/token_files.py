"""Token ids in binary record files, with an offset index for shuffled reads.

A record is the length of its payload (8 bytes), the masked checksum of those
8 bytes, the payload, the payload's masked checksum, and a line feed.  The
payload is the document id (8 bytes) and the token ids (2 or 4 bytes each).
All numbers are little-endian and unsigned but the document id.  The files in
name order hold the documents in ascending order of their ids.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chirpflow.llm.chunks import ChunkIds

INDEX = "doc_id long, file string, offset long, length long, n_tokens long, ids_crc32 long, before long"
_HEAD, _TAIL = struct.Struct("<QI"), struct.Struct("<Ic")
#: How byte-level vocabularies write a space.
_SPACE = "\u0120"


def masked(data: bytes) -> int:
    """A rotated checksum, so that a checksum of data that holds checksums stays useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """A record but for the line feed, which the text writer adds."""
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))])


def payloads(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and payload of every record; a damaged file raises ``ValueError``."""
    at = 0
    while at < len(content):
        size, check = _HEAD.unpack_from(content, at)
        start = at + _HEAD.size
        payload = content[start : start + size]
        if check != masked(content[at : at + 8]) or _TAIL.unpack_from(content, start + size) != (masked(payload), b"\n"):
            raise ValueError(f"damaged record at byte {at}")
        yield at, payload
        at = start + size + _TAIL.size


@cache
def _known_ids(tokenizer_path: str, dtype: str) -> ChunkIds:
    """One cache of the tokenizer's output for each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already use all cores
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True

    spaced = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    spaced[[token_id for token, token_id in tokenizer.get_vocab().items() if token.startswith(_SPACE)]] = True

    def encode(chunks: list[str]) -> list[bytes]:
        # Chunks whose only space comes first are encoded as one text, which takes
        # a third of the time; a token with a space then begins each of them.
        joined = len(chunks) > 1 and all(chunk.rfind(" ") == 0 for chunk in chunks)
        texts = ["".join(chunks)] if joined else chunks
        found = [np.array(e.ids, dtype=dtype) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if not joined:
            return [ids.tobytes() for ids in found]
        data = found[0].tobytes()
        starts = (np.flatnonzero(spaced[found[0]]) * found[0].itemsize).tolist()
        return [data[start:end] for start, end in zip(starts, [*starts[1:], len(data)])]

    return ChunkIds(encode)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write them in ascending order of doc_id.

    ``end_id`` closes every document; a null text counts as empty and a null
    doc_id as -1.  Rows that repeat a doc_id are all written.  The vocabulary file must be on every worker.
    """
    dtype = "<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4"
    end = np.array([end_id], dtype=dtype).tobytes()

    def frames(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        known = _known_ids(tokenizer_path, dtype)
        return pa.array(
            [frame(struct.pack("<q", i) + ids + end) for i, ids in zip(doc_ids.to_pylist(), known.of_texts(texts.to_pylist()))],
            pa.binary(),
        )

    ordered = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    records = ordered.select(F.arrow_udf(frames, "binary")("doc_id", "text").cast("string").alias("record"))
    records.write.option("lineSep", "\n").text(path)


def index_token_files(spark: SparkSession, path: str, id_bytes: int = 2) -> DataFrame:
    """One row per record: its document, place, size and the checksum of its ids.

    ``before`` counts the ids that stand before it in the same file.  Every
    checksum in the files is verified on the way.
    """

    def index(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in files:
            for name, content in zip(batch["path"], batch["content"]):
                rows, before = [], 0
                for at, payload in payloads(content):
                    ids = np.frombuffer(payload, dtype=f"<u{id_bytes}", offset=8)
                    doc_id = struct.unpack_from("<q", payload)[0]
                    rows.append((doc_id, name, at, len(payload), len(ids), zlib.crc32(ids.astype("<u4").tobytes()), before))
                    before += len(ids)
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInPandas(index, INDEX)


def with_start(index: DataFrame) -> DataFrame:
    """Add ``start``: how many ids stand before the record in all files."""
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    # One small row for each file, whatever the files hold.
    earlier = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("file_start"))
    return index.join(starts, "file").withColumn("start", F.col("file_start") + F.col("before")).drop("file_start")
