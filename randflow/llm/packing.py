"""Pack token sequences: concatenate all documents and cut at fixed windows.

The first pass turns texts into token ids and notes, for each document, how
many ids its partition held before it. Prefix sums over the partitions' totals
then give every document its global offset, and each one is cut where windows
end, in parallel. Only pieces of windows that cross documents meet again, and
only when whole sequences are asked for.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from randflow.llm.text_arrays import TextChunk, text_chunks
from randflow.session import shared_dir

PART_CHARS = 1 << 20
CHUNK_BYTES = 1 << 22     # texts encoded together; a longer one is encoded alone, in parts
SINGLE_SPACE = re.compile(r"(?<=\w) (?=\w)")
WINDOW = 1024
# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# A whitespace run from this length on goes to the definition's own library:
# tiktoken steps back through such runs and fails near a million characters.
# The check before the run starts a search only once a run.
LONG_SPACE = re.compile(r"(?<!\s)\s{200000}")


class ByteLevelEncoder:
    """Token ids by the JSON definition of a byte-level tokenizer, as its own library gives them.

    Most texts are encoded by tiktoken, several times as fast. Texts that hold
    a special token's string or a very long run of whitespace are not.
    """

    def __init__(self, definition: str):
        # The definition writes each byte as a printable character: printable
        # bytes as themselves, the others from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        model = json.loads(definition)
        self.special = [t["content"] for t in model["added_tokens"]]
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in model["model"]["vocab"].items()
                 if token not in self.special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = np.zeros(max(ranks.values()) + 1, np.int64)
        self.bytes_of[list(ranks.values())] = [len(token) for token in ranks]
        self.own = Tokenizer.from_str(definition)
        self.highest_id = max([*ranks.values(), *(t["id"] for t in model["added_tokens"])])

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in self.special) or LONG_SPACE.search(text):
            return self.own.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def encode_packed(self, text: str, kind: type) -> bytes:
        """The text's ids as numbers of ``kind``; a long text is encoded in parts, which bounds the memory.

        Parts begin at a single space between other characters, where a token always begins.
        """
        parts, start = [], 0
        while start < len(text):
            cut = SINGLE_SPACE.search(text, start + PART_CHARS)
            end = cut.start() if cut else len(text)
            parts.append(np.array(self.encode(text[start:end]), kind).tobytes())
            start = end
        return b"".join(parts)

    def encode_column(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of consecutive texts in one array, with the number of ids of each; null is empty.

        Texts are cut before spaces, where a token always begins, and each
        different piece is encoded once: most words of a language are repeated.
        """
        alone = pc.greater(pc.binary_length(texts), CHUNK_BYTES)
        for token in self.special:
            alone = pc.or_(alone, pc.match_substring(texts, token))
        first = 0
        for place in [*np.flatnonzero(alone.fill_null(False).to_numpy(zero_copy_only=False)).tolist(), len(texts)]:
            for chunk in text_chunks(texts[first:place], CHUNK_BYTES):
                yield self._encode_chunk(chunk)
            if place < len(texts):
                ids = np.frombuffer(self.encode_packed(texts[place].as_py(), np.uint32), np.uint32)
                yield ids, np.array([len(ids)])
            first = place + 1

    def _encode_pieces(self, pieces: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, where each piece's begin, and how many it has.

        Pieces that begin with a space and end with a visible ASCII character
        are encoded as one text, since tokens begin where each of them does.
        """
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[:len(pieces) + 1]
        data = np.frombuffer(pieces.buffers()[2], np.uint8)
        sizes = np.diff(ends)
        last = data[np.maximum(ends[1:], 1) - 1]
        joint = (sizes > 1) & (data[np.minimum(ends[:-1], len(data) - 1)] == 32) & (last > 32) & (last < 127)
        order = np.argsort(~joint, kind="stable")
        parts = pieces.take(pa.array(order[:joint.sum()]))
        text = parts.buffers()[2].to_pybytes().decode() if len(parts) else ""
        if any(token in text for token in self.special) or sizes.max() > PART_CHARS // 8:
            order, parts, text = np.arange(len(pieces)), parts[:0], ""
        found = np.array(self.fast.encode_ordinary(text), np.uint32)
        places = np.searchsorted(np.cumsum(self.bytes_of[found]), np.cumsum(sizes[order[:len(parts)]]))
        rest = [self.encode(piece) for piece in pieces.take(pa.array(order[len(parts):])).to_pylist()]
        counts = np.concatenate([np.diff(places + 1, prepend=0), np.fromiter(map(len, rest), np.int64, len(rest))])
        found = np.concatenate([found, np.fromiter(chain.from_iterable(rest), np.uint32)])
        starts, back = np.cumsum(counts) - counts, np.argsort(order)
        return found, starts[back], counts[back]

    def _encode_chunk(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        data = chunk.data
        # A space after a visible ASCII character begins a token, whatever follows.
        cuts = np.zeros(len(data) + 1, bool)
        cuts[1:-1] = (data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)
        cuts[chunk.bounds] = True
        edges = np.flatnonzero(cuts)
        if len(edges) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(chunk.bounds) - 1, np.int64)
        pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
        ids, starts, sizes = self._encode_pieces(pieces.dictionary)
        which = pieces.indices.to_numpy()
        counts = sizes[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(ends[-1]) + np.repeat(starts[which] - ends[:-1], counts)
        return ids[at], np.diff(ends[np.searchsorted(edges, chunk.bounds)])


def _encode(batches: Iterator[pa.RecordBatch], definition, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = ByteLevelEncoder(definition.value)
    kind = np.uint16 if max(encoder.highest_id, end_id) < 1 << 16 else np.uint32
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        lengths, ids = [], []
        for found, counts in encoder.encode_column(batch.column("text")):
            ends = np.cumsum(counts)
            packed = found.astype(kind)
            ids += [packed[start:end].tobytes() + kind(end_id).tobytes() for start, end in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
            lengths += (counts + 1).tolist()
        starts = before + np.cumsum([0, *lengths])
        before = int(starts[-1])
        yield pa.record_batch({"row": batch.column("row"), "part": pa.array([part] * len(ids), pa.int32()),
                               "before": pa.array(starts[:-1], pa.int64()), "n": pa.array(lengths, pa.int64()),
                               "ids": pa.array(ids, pa.binary())})


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Cut each document's ids at the multiples of ``window`` of the global offset."""
    for batch in batches:
        rows, starts, lengths, offsets, pieces = [], [], [], [], []
        for i, (offset, n, packed) in enumerate(zip(batch.column("offset").to_pylist(), batch.column("n").to_pylist(),
                                                    batch.column("ids").to_pylist(), strict=True)):
            ids = np.frombuffer(packed, np.uint16 if len(packed) == 2 * n else np.uint32).astype("<u4")
            edges = [0, *range(window - offset % window, n, window), n]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                rows.append(i)
                starts.append(start)
                lengths.append(end - start)
                offsets.append(offset + start)
                pieces.append(ids[start:end].tobytes())
        at = np.array(offsets, np.int64)
        chosen = pa.array(rows, pa.int64())
        yield pa.record_batch({
            "row": batch.column("row").take(chosen), "start": pa.array(starts, pa.int64()),
            "length": pa.array(lengths, pa.int64()), "doc_tokens": batch.column("n").take(chosen),
            "sequence_id": pa.array(at // window, pa.int64()), "offset": pa.array(at % window, pa.int64()),
            "ids": pa.array(pieces, pa.binary())})


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``window`` tokens.

    Each text's ids are followed by ``end_id``; a null or empty text is that id
    alone. A special token's string in a text becomes that token's id. Returns
    one row per piece: the id, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (the piece's place
    there) and ``ids`` (little-endian unsigned 32-bit). Every sequence but the
    last is full. Repeated rows and null ids are packed like any others, and an
    empty table gives no pieces. ``tokenizer_json`` is the content of a
    byte-level tokenizer's definition.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text"))
    kind = texts.schema["row"].dataType.simpleString()
    definition = spark.sparkContext.broadcast(tokenizer_json)
    encoded = texts.mapInArrow(lambda x: _encode(x, definition, end_id),
                               f"row {kind}, part int, before long, n long, ids binary").checkpoint()
    # One row a partition, so one task may sum them.
    totals = encoded.groupBy("part").agg(F.sum("n").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    placed = encoded.join(F.broadcast(firsts), "part").select("row", "n", "ids", (F.col("first") + F.col("before")).alias("offset"))
    pieces = placed.mapInArrow(lambda x: _cut(x, window), f"row {kind}, start long, length long, doc_tokens long, "
                               "sequence_id long, offset long, ids binary")
    return pieces.withColumnRenamed("row", id_col)


def with_token_counts(docs: DataFrame, tokenizer_json: str, text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each text, without an end token; null and empty texts have none."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = ByteLevelEncoder(definition.value)
        for part in texts:
            found = [counts for _, counts in encoder.encode_column(pa.array(part, pa.string()))]
            yield pd.Series(np.concatenate([np.zeros(0, np.int64), *found]))

    return docs.withColumn(name, count(text_col))


def whole_sequences(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Join the pieces of each sequence: ``sequence_id``, ``ids``, zero-padded to ``window``.

    The last sequence is padded unless its length is a power of two. A
    sequence has at most ``window`` pieces.
    """
    joined = pieces.groupBy("sequence_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("offset", "ids"))), lambda p: F.hex(p["ids"])), "")
        .alias("hex"), F.sum("length").alias("length"))
    full = F.when(F.expr("length & (length - 1) = 0"), F.col("length")).otherwise(F.lit(window))
    return joined.select("sequence_id", F.unhex(F.rpad("hex", (full * 8).cast("int"), F.lit("0"))).alias("ids"))
