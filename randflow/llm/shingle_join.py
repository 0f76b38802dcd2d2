"""Similarity join of documents on word shingles: all groups of near copies.

Documents are rows and distinct shingles columns of a sparse incidence matrix
A; the overlap of two documents is their entry in A times its transpose. The
full product is never built. Bounds derived from the two sizes say how much of
it matters:

1. Documents with equal shingle sets form one class, compared once.
2. Two sets with Jaccard similarity t or more share a column among the first
   ``size - ceil(t * size) + 1`` of each, in any order common to all. Columns
   known to be frequent come last, so passages that many documents share
   rarely count.
3. Such an entry links two rows only if their sizes and the columns left after
   it still allow the overlap.
4. First every row of a column meets the column's central row. Where this
   joins rows to one component, they need no more comparisons; only rows of
   different components then meet each other. A group of thousands of near
   copies takes thousands of comparisons, not millions, and no link between
   components is lost.
5. For the pairs left, full rows are multiplied and the exact overlap decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from randflow.llm.components import connected_components
from randflow.llm.text_arrays import mix, shingle_sets
from randflow.session import shared_dir

# Slots of the table of frequent columns and of the filter of compared
# classes. Both are broadcast; neither grows with the documents.
FREQUENCY_SLOTS = 1 << 22
FILTER_BITS = 1 << 23
# A slot counts as frequent from so many repeats on.
LEAST_REPEATS = 8
_SLOT_SHIFT = np.uint64(64 - 22)
PLACES = (1 << 28) - 1    # sizes and positions of a row's columns take 28 bits each


def _class_key(grams: np.ndarray) -> int:
    """A 64-bit key of a whole shingle set."""
    total = mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))
    return int(mix(np.array([total])).view(np.int64)[0])


def _profile(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Per document its set's size and key; per batch the slots of repeated shingles."""
    for batch in batches:
        sizes, keys, seen, sets = [], [], set(), []
        for grams in shingle_sets(batch.column("text"), width):
            key = _class_key(grams) if len(grams) else None
            sizes.append(len(grams))
            keys.append(key)
            if key is not None and key not in seen:
                seen.add(key)
                sets.append(grams)
        values, counts = np.unique(np.concatenate(sets or [np.zeros(0, np.uint64)]), return_counts=True)
        repeated = counts > 1
        slots = (values[repeated] >> _SLOT_SHIFT).astype(np.int32)
        none = len(sizes)
        yield pa.record_batch({
            "row": batch.column("row"), "text_key": batch.column("text_key"), "n_shingles": pa.array(sizes, pa.int64()),
            "class_key": pa.array(keys, pa.int64()),
            "slots": pa.array([slots.tobytes()] + [None] * (none - 1) if none else [], pa.binary()),
            "repeats": pa.array([counts[repeated].astype(np.int32).tobytes()] + [None] * (none - 1) if none else [],
                                pa.binary())})


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = np.frombuffer(b"".join(batch.column("slots").to_pylist()), np.int32)
        repeats = np.frombuffer(b"".join(batch.column("repeats").to_pylist()), np.int32)
        found, place = np.unique(slots, return_inverse=True)
        yield pa.record_batch({"slot": pa.array(found, pa.int32()),
                               "n": pa.array(np.bincount(place, weights=repeats).astype(np.int64), pa.int64())})


def _frequency_table(profile: DataFrame) -> np.ndarray:
    """One byte a slot: eight times log2 of how often its shingles repeat.

    At most FREQUENCY_SLOTS rows reach the driver, whatever the input.
    """
    counts = (profile.where("slots is not null").select("slots", "repeats").mapInArrow(_slot_counts, "slot int, n long")
              .groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_REPEATS).toArrow())
    table = np.zeros(FREQUENCY_SLOTS, np.uint8)
    table[counts.column("slot").to_numpy()] = np.minimum(np.log2(np.maximum(counts.column("n").to_numpy(), 1)) * 8, 255)
    return table


def _postings(batches: Iterator[pa.RecordBatch], width: int, percent: int, table) -> Iterator[pa.RecordBatch]:
    """The first columns of each distinct row of the batch, with size and position."""
    frequency = table.value
    for batch in batches:
        seen: set[int] = set()
        columns: list[np.ndarray] = []
        keys, sizes, lengths, central = [], [], [], []
        for grams in shingle_sets(batch.column("text"), width):
            size = len(grams)
            if not size or (key := _class_key(grams)) in seen:
                continue
            seen.add(key)
            rank = frequency[(grams >> _SLOT_SHIFT).astype(np.int64)]
            length = size - (-(-percent * size // 100)) + 1
            columns.append(grams[np.argsort(rank, kind="stable")[:length]])
            keys.append(key)
            sizes.append(size)
            lengths.append(length)
            central.append(int(rank.mean()) // 2)
        if not keys:
            continue
        repeat = np.array(lengths)
        positions = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
        # One number, in the order in which rows suit as a column's central row.
        whole = {"gram": np.concatenate(columns).view(np.int64), "class_key": np.repeat(np.array(keys, np.int64), repeat),
                 "place": (np.repeat(np.array(central, np.int64) << 56 | np.array(sizes, np.int64), repeat)
                           | (PLACES - positions) << 28)}
        for start in range(0, len(positions), 1 << 17):
            yield pa.record_batch({k: pa.array(v[start:start + (1 << 17)]) for k, v in whole.items()})


def _may_reach(percent: int, size_a: str, at_a: str, size_b: str, at_b: str) -> str:
    """SQL: sizes, and columns from the shared one on, still allow the similarity."""
    return (f"100 * least({size_a}, {size_b}) >= {percent} * greatest({size_a}, {size_b}) and "
            f"{100 + percent} * least({size_a} - {at_a}, {size_b} - {at_b}) >= {percent} * ({size_a} + {size_b})")


def _filter_bits(keys: DataFrame) -> np.ndarray:
    """A fixed-size bitmap of text keys; a false hit only costs an unused row."""
    parts = (keys.selectExpr(f"(text_key & {FILTER_BITS - 1}) + 1 as slot")
             .groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bits = np.zeros(FILTER_BITS, bool)
    for part, packed in parts:  # parts count from 1 and hold 32,768 slots each
        bits[(part - 1) * 32768:part * 32768] = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little").astype(bool)
    return bits


def _packed(grams: np.ndarray) -> bytes:
    """Sorted shingle hashes in 6 bytes each: enough to tell the shingles of two documents apart."""
    return (grams >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(raw: pa.Buffer) -> np.ndarray:
    packed = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    wide = np.zeros((len(packed), 8), np.uint8)
    wide[:, :6] = packed
    return wide.view(np.uint64).ravel()


def _rows_of(batches: Iterator[pa.RecordBatch], width: int, wanted) -> Iterator[pa.RecordBatch]:
    """Whole matrix rows of the wanted texts, each class once a task; other texts are not cut into shingles."""
    seen: set[int] = set()
    bits = wanted.value
    for batch in batches:
        hit = bits[batch.column("text_key").to_numpy() & (FILTER_BITS - 1)]
        for grams in shingle_sets(batch.column("text").filter(pa.array(hit)), width):
            if len(grams) and (key := _class_key(grams)) not in seen:
                seen.add(key)
                yield pa.record_batch({"class_key": pa.array([key], pa.int64()),
                                       "grams": pa.array([_packed(grams)], pa.binary())})


def _overlaps(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Multiply the rows of each pair; keep pairs whose overlap reaches the similarity."""
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("grams_a"), batch.column("grams_b"), strict=True):
            one, two = _unpacked(left.as_buffer()), _unpacked(right.as_buffer())
            place = np.minimum(np.searchsorted(two, one), len(two) - 1)
            shared = int((two[place] == one).sum())
            keep.append(100 * shared >= percent * (len(one) + len(two) - shared))
        yield pa.record_batch({k: batch.column(k) for k in ("a", "b")}).filter(pa.array(keep, pa.bool_()))


def _links(texts: DataFrame, profile: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b: class keys) that are similar enough, by their exact overlap."""
    spark = texts.sparkSession
    keys = pairs.select(F.explode(F.array("a", "b")).alias("class_key")).distinct()
    # One text stands for each class.
    chosen = profile.select("class_key", "text_key").join(keys, "class_key", "left_semi").groupBy("class_key").agg(
        F.min("text_key").alias("text_key"))
    wanted = spark.sparkContext.broadcast(_filter_bits(chosen))
    rows = texts.select("text", "text_key").mapInArrow(lambda x: _rows_of(x, width, wanted), "class_key long, grams binary")
    # Both sides of the join below read this one shuffle, already parted by class.
    rows = rows.join(keys, "class_key", "left_semi").dropDuplicates(["class_key"])
    both = pairs.join(rows.toDF("a", "grams_a"), "a").join(rows.toDF("b", "grams_b"), "b")
    return both.mapInArrow(lambda x: _overlaps(x, percent), "a long, b long").checkpoint()


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                   percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent``/100 or more.

    Returns one row per input row: the id, ``n_shingles`` (distinct shingles of
    ``width`` words, A to Z lower-cased; a shorter text counts as one shingle)
    and ``component_id``, the smallest id reachable by links, its own included.

    A null, empty or blank text has no shingles and no links. Repeated rows and
    rows that share an id each get a row; rows with a null id are kept, with
    their group's smallest id. An empty table gives an empty result. Other
    columns are ignored. Classes are told apart by 64-bit keys.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("text_key"))
    id_type = texts.schema["row"].dataType.simpleString()
    profile = texts.mapInArrow(lambda x: _profile(x, width), f"row {id_type}, text_key long, n_shingles long, class_key long, "
                               "slots binary, repeats binary").checkpoint()
    table = spark.sparkContext.broadcast(_frequency_table(profile))

    column = Window.partitionBy("gram")
    postings = (
        texts.select("text").mapInArrow(lambda x: _postings(x, width, percent, table),
                                        "gram long, class_key long, place long")
        .select("*", F.min("class_key").over(column).alias("low"), F.max("class_key").over(column).alias("high"),
                F.max(F.struct("place", "class_key")).over(column).alias("hub"))
        .where("low < high").selectExpr(
            "gram", "class_key", f"place & {PLACES} as size", f"{PLACES} - (place >> 28 & {PLACES}) as at",
            "hub.class_key as hub", f"hub.place & {PLACES} as hub_size")
        .checkpoint())

    tested = postings.where("class_key <> hub and " + _may_reach(percent, "size", "0", "hub_size", "0")).select(
        F.least("class_key", "hub").alias("a"), F.greatest("class_key", "hub").alias("b")).distinct().checkpoint()
    first = _links(texts, profile, tested, width, percent)
    joined = connected_components(first)

    open_columns = (
        postings.select("gram", "class_key", "size", "at").join(joined.toDF("class_key", "label"), "class_key", "left")
        .withColumn("label", F.coalesce("label", "class_key"))
        .select("*", F.min("label").over(column).alias("low"), F.max("label").over(column).alias("high"))
        .where("low < high").drop("low", "high").dropDuplicates(["gram", "class_key"]).checkpoint())
    others = open_columns.select(
        "gram", *[F.col(c).alias(f"{c}_b") for c in ("class_key", "size", "at", "label")])
    crossing = (open_columns.join(others, "gram").where("class_key < class_key_b and label <> label_b")
                .where(_may_reach(percent, "size", "at", "size_b", "at_b"))
                .select(F.col("class_key").alias("a"), F.col("class_key_b").alias("b")).distinct()
                .join(tested, ["a", "b"], "left_anti").checkpoint())
    links = first.union(_links(texts, profile, crossing, width, percent))
    labels = connected_components(links).toDF("class_key", "label")

    grouped = profile.select("row", "n_shingles", "class_key").join(labels, "class_key", "left").withColumn(
        "label", F.coalesce("label", "class_key"))
    smallest = grouped.where("label is not null").groupBy("label").agg(F.min("row").alias("smallest"))
    return grouped.join(smallest, "label", "left").select(
        F.col("row").alias(id_col), "n_shingles", F.coalesce("smallest", "row").alias("component_id"))
