"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rfmlens.llm.components import connected_components
from rfmlens.llm.storage import written
from rfmlens.llm.textscan import text_blocks

#: A-Z to lower case, on UTF-8 bytes.
LOWER_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEED = 42
CHUNK = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text's word shingles; zero when it has no word."""
    words = text.translate(LOWER_CASE).split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), "<u8", len(words) - k + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        octets = hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Rows (doc_id, fingerprint as a signed 64-bit integer), one for each row of ``docs``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                fingerprint(text, shingle_words)
                for block in text_blocks(batch.column("text"))
                for text in block.texts()
            ]
            signed = np.array(found, np.uint64).view(np.int64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(signed)], ["doc_id", "fingerprint"])

    schema = StructType([docs.schema["doc_id"], StructField("fingerprint", LongType())])
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def near_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Edges (node, near) that connect all distinct ``fingerprint`` values of a few differing bits.

    ``max_distance`` is 1 or 2. Every fingerprint is sent to itself and to its 64 one-bit
    variants; two fingerprints within two bits meet at a variant. A variant keeps one bit mask of
    who arrived, so a meeting is a fixed-size aggregate of at most 65 members, and its members
    are tied to one of them instead of being paired with each other.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    # Each row becomes 65, so even a small table is worth many tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), _bit)
    sent = prints.repartition(tasks, "fingerprint").select(
        "fingerprint", F.explode(F.concat(F.array(F.lit(0).cast("long")), flips)).alias("flip")
    )
    met = (
        sent.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"))
        .agg(F.bit_or("flip").alias("flips"), F.bool_or(F.col("flip") == 0).alias("itself"))
        .filter(F.bit_count("flips") + F.col("itself").cast("int") > 1)
    )
    arrived = F.filter(flips, lambda b: b.bitwiseAND(F.col("flips")) != 0)
    members = met.withColumn("members", F.transform(arrived, lambda b: b.bitwiseXOR(F.col("variant"))))
    hub = F.when(F.col("itself"), F.col("variant")).otherwise(F.element_at("members", 1))
    pairs = members.select(hub.alias("node"), F.explode("members").alias("near")).filter("node != near")
    return pairs.filter(F.bit_count(F.col("node").bitwiseXOR(F.col("near"))) <= max_distance)


def _bit(i: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), i.cast("int"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text, ...).

    component_id is the least doc_id among the documents reachable through fingerprints that
    differ in at most ``max_distance`` bits. Equal fingerprints are merged before anything else,
    so a text copied a million times costs one fingerprint. NULL and empty texts share
    fingerprint zero and are linked like any other; repeated rows give repeated results; rows
    with a NULL doc_id are linked but never name a component.
    """
    prints = written(add_fingerprints(docs, shingle_words), "fingerprints")
    classes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    roots = connected_components(near_fingerprints(classes, max_distance))
    rooted = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = written(rooted.withColumn("root", F.coalesce("root", "fingerprint")), "classes")
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the least doc_id.

    Repeats of that row go too. Rows without a doc_id cannot be told apart and are all kept.
    """
    known = docs.filter("doc_id IS NOT NULL")
    groups = near_duplicate_groups(known, shingle_words, max_distance)
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    one = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    kept = known.join(first, "doc_id", "left_semi").withColumn("_copy", one).filter("_copy = 1")
    return kept.select(docs.columns).unionByName(docs.filter("doc_id IS NULL"))
