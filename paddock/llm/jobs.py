"""Runnable corpus jobs: each takes a session and the folder holding the corpus tables.

Jobs that tokenise read the vocabulary file from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (dedup, importance, leaks, licences, packing, pii, quality, scoring, secrets,
                         sharding, token_files, warc, whitening)
from paddock.llm.tables import read_table


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _digest(spans: Column, kinds: list[str]) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _number(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read every record back and report what each one holds."""
    records = warc.read_records(warc.write_archives(read_table(spark, folder, "pages")))
    payload = F.col("payload")
    return records.select(
        "page_id", F.coalesce(F.octet_length(payload).cast("long"), "payload_bytes")
        .alias("payload_bytes"), F.coalesce(F.sha2(payload, 256), "digest").alias("payload_digest"),
        "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents' tokens into sequences of 2048, with a checksum of each piece's ids."""
    documents = read_table(spark, folder, "documents")
    pieces = packing.token_pieces(documents, vocabulary()).withColumn(
        "ids_crc32", F.crc32("tokens")).drop("tokens")
    return packing.pack(pieces, documents.count())


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 16 shards of near-equal bytes."""
    return sharding.shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = quality.judge(read_table(spark, folder, "documents"), ["doc_id"])
    return judged.select("row.doc_id", "quality.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of exact and near copies that each document belongs to."""
    return dedup.near_duplicates(read_table(spark, folder, "documents"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, counted and listed."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    spans = F.col("spans")
    formal = F.filter(spans, lambda s: s["kind"] < secrets.KINDS.index("entropy"))
    return found.select(
        "doc_id", *[_number(spans, n).alias(f"n_{k}") for n, k in enumerate(secrets.KINDS[:3])],
        F.sha2(_digest(formal, secrets.KINDS).cast("binary"), 256).alias("base_sha256"),
        _digest(spans, secrets.KINDS).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return leaks.find_leaks(read_table(spark, folder, "documents"),
                            read_table(spark, folder, "benchmark"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, a seventh of them held out from learning."""
    key = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return scoring.score_documents(read_table(spark, folder, "documents"), key % 7 == 2,
                                   vocabulary())


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers in every document, counted and listed."""
    found = pii.find_identifiers(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *[_number(F.col("plain"), n).alias(f"n_{k}") for n, k in enumerate(pii.KINDS)],
        F.sha2(_digest(F.col("plain"), pii.KINDS).cast("binary"), 256).alias("base_sha256"),
        _digest(F.col("spans"), pii.KINDS).alias("spans"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licences.find_licences(read_table(spark, folder, "documents"))
    starts = F.transform("phrases", lambda p: p["start"])
    named = F.transform("phrases", lambda p: p["label"])
    listed = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(named).alias("base_labels"), listed(F.concat(named, "notices")).alias("labels"),
        "score")


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the quarter of the documents that looks most like the benchmark texts."""
    return importance.draw_documents(read_table(spark, folder, "documents"),
                                     read_table(spark, folder, "benchmark"))


def token_files_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to token files, read them back and report what each holds."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = token_files.write_token_files(read_table(spark, folder, "documents"), path, end_id=2)
    return token_files.read_token_files(index).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))
