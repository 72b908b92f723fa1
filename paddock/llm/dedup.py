"""Groups of exact and near copies among documents, by weighted MinHash of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.minhash import band_keys, signatures
from paddock.llm.shingles import in_groups, similarities, similarity
from paddock.llm.tables import stored


def _numbered(documents: DataFrame) -> DataFrame:
    """``id, doc``: every row as it is, under a number of its own.

    The table is written, because the numbers would change if it were worked out again.
    """
    return stored(documents.select(F.monotonically_increasing_id().alias("id"),
                                   F.struct("*").alias("doc")), "numbered")


def _marked(rows: DataFrame, ids: DataFrame, chunks: int = 1024) -> DataFrame:
    """``rows`` with ``listed``: true for every row whose id is among ``ids``, and for a few others.

    Each id sets one bit in a table of ``chunks`` times 4 KB at most, which goes to every task. So rows
    stay where they are, however many ids there are; only the few wrong marks grow with them.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(chunks * 32768)) + 1
    chunk, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bits = (ids.select(chunk.alias("chunk"), bit.alias("bit")).repartition("chunk")
            .groupBy("chunk").agg(F.bitmap_construct_agg("bit").alias("bits")))
    byte = F.conv(F.hex(F.substr("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    listed = F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1
    return (rows.withColumn("chunk", chunk).join(F.broadcast(bits), "chunk", "left")
            .select(*rows.columns, F.coalesce(listed, F.lit(False)).alias("listed")))


def _keyed(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """``id, copy, size, keys``: each text's digest, bytes and the band keys of its signature."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [band_keys(signatures(group, bands * rows), rows).view(np.int64)
                    for group in in_groups((t.as_py() for t in batch["text"]), 1_000_000)]
            flat = np.concatenate([k.ravel() for k in keys]) if keys else np.empty(0, np.int64)
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * bands
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["copy"], pc.binary_length(batch["text"]).cast(pa.int64()),
                 pa.ListArray.from_arrays(offsets, flat)], names=["id", "copy", "size", "keys"])

    return (texts.withColumn("copy", F.unhex(F.md5(F.col("text").cast("binary"))))
            .mapInArrow(sign, "id long, copy binary, size long, keys array<long>"))


def _buckets(distinct: DataFrame) -> DataFrame:
    """``key, id, size, hub``: the texts of every bucket that holds several, and its hub.

    The hub is the bucket's text with the most company over all of its buckets. In a large group
    of edited copies that is the one with the fewest edits, which the others resemble most.
    """
    entries = distinct.select("id", "size", F.explode("keys").alias("key"))
    sizes = entries.groupBy("key").count().where("count > 1")
    shared = stored(entries.join(sizes, "key"), "buckets")
    company = shared.groupBy("id").agg(F.sum("count").alias("company"))
    hubs = (shared.join(company, "id").groupBy("key")
            .agg(F.max(F.struct("company", "id"))["id"].alias("hub")))
    return stored(shared.join(hubs, "key").select("key", "id", "size", "hub"), "hubs")


def _missed(buckets: DataFrame, roots: DataFrame, texts: DataFrame, least: float,
            block_rows: int = 512, block_bytes: int = 8_000_000) -> DataFrame:
    """Links ``a, b`` between texts of a bucket that comparing with its hub left apart.

    Every text that is not in the component of its bucket's hub is compared with all others of the
    bucket. Both sides are dealt into blocks, and a task compares one block with another, so a
    large bucket spreads over many tasks and only links become rows.
    """
    def compare(rows: pa.Table) -> pa.Table:
        left, right = rows.filter(rows["apart"]), rows.filter(pc.invert(rows["apart"]))
        new = left["root"].to_numpy()[:, None] != right["root"].to_numpy()
        if new.any():
            new &= similarities(left["text"].to_pylist(), right["text"].to_pylist()) >= least
        a, b = np.nonzero(new)
        return pa.table({"a": left["id"].to_numpy()[a], "b": right["id"].to_numpy()[b]})

    placed = stored(buckets.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", "size", (F.col("id") == F.col("hub")).alias("is_hub"),
        F.coalesce("root", "id").alias("root")), "placed")
    others = F.when(~F.col("is_hub"), F.col("size"))
    groups = placed.groupBy("key", "root").agg(
        F.count(others).alias("n"), F.coalesce(F.sum(others), F.lit(0)).alias("size"),
        F.max("is_hub").alias("joined"))
    blocks = lambda n, size: F.ceil(F.greatest(n / block_rows, size / block_bytes, F.lit(1)))
    apart = lambda c: F.sum(F.when(~F.col("joined"), F.col(c)))
    open_buckets = groups.groupBy("key").agg(
        F.count_if(F.col("n") > 0).alias("kinds"),
        F.max(F.when(F.col("joined"), F.col("root"))).alias("hub_root"),
        blocks(apart("n"), apart("size")).alias("lefts"),
        blocks(F.sum("n"), F.sum("size")).alias("rights")).where("kinds > 1")
    members = placed.where("not is_hub").join(open_buckets, "key")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    dealt = members.where("root != hub_root").select(
        "key", own("lefts").alias("i"), every("rights").alias("j"), "id", "root",
        F.lit(True).alias("apart")).union(members.select(
            "key", every("lefts").alias("i"), own("rights").alias("j"), "id", "root", F.lit(False)))
    return (dealt.join(texts, "id").groupBy("key", "i", "j")
            .applyInArrow(compare, "a long, b long"))


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs whose texts are at least ``least`` similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch["text_a"], batch["text_b"], strict=True)
            yield batch.select(["a", "b"]).filter(pa.array(
                [similarity(x.as_py(), y.as_py()) >= least for x, y in both], pa.bool_()))

    side = lambda x: texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(compare, "a long, b long"))


def _classes(numbered: DataFrame, least: float, bands: int, rows: int) -> DataFrame:
    """``id, doc_id, root`` for every numbered row; rows of one class share a ``root``."""
    texts = numbered.select("id", F.coalesce("doc.text", F.lit("")).alias("text"))
    keyed = stored(_keyed(texts, bands, rows), "signatures")
    # One row stands for all that repeat its text, so a common text is fetched and compared once.
    distinct = stored(keyed.dropDuplicates(["copy"]), "distinct")
    buckets = _buckets(distinct)
    # Both comparisons look up texts that share a bucket, so most others are left out before any is moved.
    texts = stored(_marked(texts, buckets.select("id")).where("listed").drop("listed"), "compared")
    # Most links are found with few pairs, everyone with the hubs; the rest is left to compare.
    pairs = stored(buckets.where("id != hub").select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct(), "pairs")
    roots = components(stored(_verified(pairs, texts, least), "links"))
    missed = stored(_missed(buckets, roots, texts, least), "missed-links")
    roots = components(roots.toDF("a", "b").union(missed))
    found = distinct.select("id", "copy").join(roots.withColumnRenamed("node", "id"), "id", "left")
    return (keyed.select("id", "copy")
            .join(found.select("copy", F.coalesce("root", "id").alias("root")), "copy")
            .join(numbered.select("id", "doc.doc_id"), "id").select("id", "doc_id", "root"))


def near_duplicates(documents: DataFrame, least: float = 0.8, bands: int = 26,
                    rows: int = 5) -> DataFrame:
    """``doc_id, class_id`` for every row of ``documents(doc_id, text)``.

    A class joins equal texts and texts whose lower-cased five-word shingles have a weighted
    Jaccard similarity of ``least`` or more, directly or through others; ``class_id`` is its
    smallest doc_id. Null text counts as empty, and empty texts are equal. Rows without a doc_id
    take part, and give a null class only where no row of the class has one. Two texts at 0.8
    share one of the 26 bands of 5 registers with a probability above 0.9999.
    """
    rooted = _classes(_numbered(documents.select("doc_id", "text")), least, bands, rows)
    classes = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rooted.join(classes, "root").select("doc_id", "class_id")


def one_of_each(documents: DataFrame, least: float = 0.8, bands: int = 26,
                rows: int = 5) -> DataFrame:
    """One row of ``documents`` for each class of exact and near copies, columns as they are.

    Classes are those of ``near_duplicates``. The row with the smallest doc_id stays, or any one
    where no row has a doc_id. Repeated rows, rows without a doc_id and different texts under the
    same doc_id are told apart, so every class keeps exactly one row.
    """
    numbered = _numbered(documents)
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "id"))["id"]
    classes = stored(_classes(numbered, least, bands, rows), "classes")
    kept = classes.groupBy("root").agg(first.alias("kept"), F.count("*").alias("n")).where("n > 1")
    copies = stored(classes.join(kept, "root").where("id != kept").select("id"), "copies")
    # Only rows that may be copies are moved to be told apart; the others stay where they are.
    marked = _marked(numbered, copies)
    return (marked.where("not listed").union(marked.where("listed").join(copies, "id", "left_anti"))
            .select("doc.*"))
