"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Fingerprints have 64 bits.  A covering family of bit masks gives every pair of
fingerprints within the radius at least one mask that leaves out all of their
differing bits, so both fall into the same bucket of that mask's table and no
pair is missed.  Tables of fingerprints are joined by merging, never broadcast, so
the driver's memory does not depend on their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import stored
from rivulet.llm.components import component_of
from rivulet.sources.tables import read_table

BITS = 64
SEED = 42
#: Buckets with more fingerprints than this are split by a second family of masks.
LARGE_BUCKET = 2048
#: Shingles whose bits are counted at once.
SLICE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()  # of bytes: only A-Z change, and only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    spans = zip(starts[: len(last)].tolist(), last.tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), SLICE):
        part = hashes[at : at + SLICE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) for every document; the fingerprint is a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over the given bit positions, such that any ``radius`` positions are absent from one of them.

    Each position gets a non-zero vector of radius + 1 bits, and each non-zero
    vector v makes a mask of the positions whose vector has odd overlap with v.
    ``radius`` positions give fewer equations than v has bits, so some v avoids all.
    """
    top = 1 << (radius + 1)
    return [sum(1 << b for i, b in enumerate(bits) if ((i % (top - 1) + 1) & v).bit_count() % 2) for v in range(1, top)]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _bucketed(marks: DataFrame, masks: Column) -> DataFrame:
    return marks.withColumn("mask", F.explode(masks)).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))


def spanning_links(marks: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join what is joined by pairs within the radius: fewer than there are fingerprints."""
    links = []
    left = marks
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = np.bitwise_count(left ^ x) <= radius
            hits, left = left[near], left[~near]
            links += [(x, y) for y in hits]
            reached += list(hits)
    return links


def links_within(marks: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join exactly what pairs within the radius join.

    A bucket holds fingerprints that agree on a mask.  Large buckets are divided by
    a second covering family over the bits that the mask leaves out; these hold
    at most 2 to the number of bits left, 32,768 for a radius of 4.
    """
    masks = covering_masks(list(range(BITS)), radius)
    keyed = _bucketed(marks, F.array(*[F.lit(signed(m)) for m in masks]))
    sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("rows")).where("rows > 1")
    shared = stored(keyed.join(sizes.hint("merge"), ["mask", "key"]), "fingerprint-buckets")
    wider = []
    for m in masks:
        free = [b for b in range(BITS) if not m >> b & 1]
        wider.append((signed(m), [signed(m | extra) for extra in covering_masks(free, radius)]))
    wider = marks.sparkSession.createDataFrame(wider, "mask long, wider array<long>")
    large = shared.where(F.col("rows") > LARGE_BUCKET).join(F.broadcast(wider), "mask").select("fingerprint", "wider")
    buckets = shared.where(F.col("rows") <= LARGE_BUCKET).select("fingerprint", "mask", "key")
    buckets = buckets.union(_bucketed(large, F.col("wider")).select("fingerprint", "mask", "key"))
    buckets = buckets.groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("marks")).where(F.size("marks") > 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            flat, ends = lists.flatten().to_numpy().view(np.uint64), np.cumsum(lists.value_lengths().to_numpy())
            links = [x for start, end in zip(np.append(0, ends[:-1]), ends) for x in spanning_links(flat[start:end], radius)]
            a, b = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return buckets.select("marks").mapInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Group documents whose fingerprints are joined by steps of at most ``radius`` differing bits.

    Returns doc_id, fingerprint (signed 64-bit number) and component_id, the
    smallest doc_id of the group.  Null, empty and blank texts have fingerprint
    zero and are grouped like any other.  Texts shorter than a shingle count as
    one.  Other columns are ignored.  Exact copies meet in one fingerprint before
    any search, so their number does not matter.
    """
    marked = stored(with_fingerprint(docs, shingle), "fingerprints")
    marks = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    component = component_of(links_within(marks.select("fingerprint"), radius))
    grouped = marks.join(component.hint("merge"), F.col("fingerprint") == F.col("node"), "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "fingerprint"))
    first = grouped.groupBy(F.bitwise_not("component").alias("other")).agg(F.min("first").alias("component_id"))
    first = first.select(F.bitwise_not("other").alias("of"), "component_id")  # dealt out anew, so that large groups can be split
    grouped = grouped.join(first.hint("merge"), F.col("component") == F.col("of")).select(F.col("fingerprint").alias("mark"), "component_id")
    return marked.join(grouped.hint("merge"), F.col("fingerprint") == F.col("mark")).select("doc_id", "fingerprint", "component_id")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by SimHash over 4-word shingles, linking at 4 or fewer differing bits."""
    groups = near_copies(read_table(spark, folder, "documents"), shingle=4, radius=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
