"""Scoring every document with language models learned from the corpus's training documents.

The texts are read once. That pass cuts the corpus into blocks, gives each block a vocabulary of
its own and keeps each document as numbers into it, together with its subword ids. Corpus-wide
counts then travel to the blocks as one row per block and distinct word, so a very common word
costs one row per block and not one per occurrence.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.attention import END, Classes, Scorer, fresh, train
from paddock.llm.tables import stored
from paddock.llm.tokens import WordBpe, numbered, plain

_ENCODED = ("block long, doc_id long, held_out boolean, words binary, ids binary, "
            "vocabulary array<binary>, counts array<long>, turn int")


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, all their first bytes first, then the second ones: small numbers compress well so."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _words(texts: pa.Array) -> pa.Array:
    """Each text's words between ASCII white space, with A-Z lowered; none for null."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def _encoded(documents: DataFrame, subwords: str, rounds: int, block_rows: int = 3000) -> DataFrame:
    """One row per document, and one per block with its vocabulary and training counts.

    ``turn`` is the round of training in which a document is learnt, and has its own folder. Every
    round draws on twelve tasks or more where there are as many, so that as many can learn from its files
    as they are; with many tasks, each writes one file.
    """
    spread = min(rounds, -(-12 * rounds // max(1, documents.rdd.getNumPartitions())))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers outlive their tasks; an encoder of the task's own is freed with it.
        encoder, partition = WordBpe(subwords), TaskContext.get().partitionId()
        task = partition << 32
        blocks = (batch.slice(at, block_rows) for batch in batches
                  for at in range(0, batch.num_rows, block_rows))
        for n, batch in enumerate(blocks):
            words, vocabulary = numbered(_words(batch["text"]))
            held_out = batch["held_out"].to_pylist()
            learnt = [own for own, held in zip(words, held_out, strict=True) if not held]
            counts = np.bincount(np.concatenate([np.empty(0, np.int32), *learnt]),
                                 minlength=len(vocabulary))
            # A plain text's ids are put together from those of the block's words.
            known = encoder.spellings(vocabulary)
            ids = [(known.of(own) if plain(text) else encoder.encode(text)).astype("<u2").tobytes()
                   for own, text in zip(words, (t.as_py() or "" for t in batch["text"]), strict=True)]
            rows, block = batch.num_rows, pa.scalar(task + n, pa.int64())
            schema = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()),
                                ("held_out", pa.bool_()), ("words", pa.binary()),
                                ("ids", pa.binary()), ("vocabulary", pa.list_(pa.binary())),
                                ("counts", pa.list_(pa.int64())), ("turn", pa.int32())])
            turns = (partition * spread + np.arange(rows) % spread) % rounds
            empty = lambda name, n: pa.nulls(n, schema.field(name).type)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(block, rows), batch["doc_id"], batch["held_out"],
                 pa.array([_packed(w) for w in words], pa.binary()), pa.array(ids, pa.binary()),
                 empty("vocabulary", rows), empty("counts", rows), pa.array(turns, pa.int32())],
                schema=schema)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(block, 1), *(empty(c, 1) for c in schema.names[1:5]),
                 pa.ListArray.from_arrays([0, len(vocabulary)], vocabulary.cast(pa.binary())),
                 pa.array([counts], schema.field("counts").type), pa.array(turns[:1], pa.int32())],
                schema=schema)

    return stored(documents.mapInArrow(encode, _ENCODED), "encoded", "turn", compression="zstd")


def _id_counts(training: DataFrame) -> np.ndarray:
    """How often each subword id occurs; as long as the vocabulary, however large the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(END + 1, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                total += np.bincount(np.frombuffer(ids.as_py(), "<u2"), minlength=len(total))
            total[END] += batch.num_rows
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(used, pa.int64()), "n": pa.array(total[used])})

    result = np.zeros(END + 1)
    for row in (training.select("ids").mapInArrow(count, "id long, n long")
                .groupBy("id").agg(F.sum("n").alias("n")).collect()):
        result[row["id"]] = row["n"]
    return result


def _trained(training: DataFrame, classes: Classes, rounds: int,
             replica_rows: int) -> dict[str, np.ndarray]:
    """Weights after learning once from every training document, another part in each round.

    In a round, about every ``replica_rows`` documents start from the same weights, and the results are
    averaged by the number of documents. Tasks read a round's files as they are, so no document moves,
    and average their own results first. The rest happens in two steps, so the driver receives about
    the square root of the number of tasks.
    """
    weights = fresh(classes)
    tasks = max(1, round(training.count() / rounds / replica_rows))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = {}, 0
        for batch in batches:
            replicas = max(1, round(batch.num_rows / replica_rows))
            for part in np.array_split(np.arange(batch.num_rows), replicas):
                own, moments = {n: w.copy() for n, w in weights.items()}, {}
                for start in range(0, len(part), 200):
                    train(own, classes, [np.frombuffer(batch["ids"][n].as_py(), "<u2").astype(np.int32)
                                         for n in part[start:start + 200].tolist()], moments)
                for name, value in own.items():
                    total[name] = total.get(name, 0) + value * np.float32(len(part))
                rows += len(part)
        if rows:
            mean = {name: value / np.float32(rows) for name, value in total.items()}
            yield pa.record_batch({"weights": [pickle.dumps(mean)], "rows": [rows]})

    def mean(found: list[tuple[bytes, int]]) -> dict[str, np.ndarray]:
        rows, total = sum(n for _, n in found), {}
        for packed, n in found:
            for name, value in pickle.loads(packed).items():
                total[name] = total.get(name, 0) + value * np.float32(n / rows)
        return total

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(r["weights"], r["rows"]) for batch in batches for r in batch.to_pylist()]
        if found:
            yield pa.record_batch({"weights": [pickle.dumps(mean(found))],
                                   "rows": [sum(n for _, n in found)]})

    kind = "weights binary, rows long"
    for turn in range(rounds):
        learnt = training.where(F.col("turn") == turn).select("ids").coalesce(tasks).mapInArrow(learn, kind)
        found = learnt.repartition(round(tasks ** 0.5)).mapInArrow(average, kind).collect()
        if found:
            weights = mean([(bytes(row["weights"]), row["rows"]) for row in found])
    return weights


def _word_counts(encoded: DataFrame) -> tuple[DataFrame, int, int]:
    """Corpus counts for each block's words, all training words, and distinct training words."""
    rows = (encoded.where("vocabulary is not null")
            .select("block", F.posexplode(F.arrays_zip("vocabulary", "counts")).alias("at", "w"))
            .select("block", "at", F.col("w.vocabulary").alias("word"), F.col("w.counts").alias("n")))
    word = Window.partitionBy("word")
    counted = stored(rows.select(
        "block", "at", "n", F.sum("n").over(word).alias("count"),
        (F.row_number().over(word.orderBy("block")) == 1).alias("first")), "word-counts")
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)),
                                  F.count_if(F.col("first") & (F.col("count") > 0))).first()
    return counted.select("block", "at", "count"), total, distinct


def score_documents(documents: DataFrame, held_out: Column, subwords: str, rounds: int = 16,
                    replica_rows: int = 500) -> DataFrame:
    """Word and network scores for every row of ``documents(doc_id, text)``.

    Learns from the rows where ``held_out`` is false. Returns ``doc_id, held_out, n_tokens`` (words
    and one end), ``n_known`` (those that training has), ``train_tokens``, ``base_score`` (log10
    probability under add-one word frequencies) and ``score`` (log10 probability of the text's
    subword ids and its end under a causal self-attention model). Null text counts as empty.
    ``subwords`` is the path of a word-level BPE file present on every executor. The network learns
    once from each training document, in ``rounds`` parts.
    """
    encoded = _encoded(documents.select("doc_id", "text", held_out.alias("held_out")), subwords,
                       rounds)
    texts = encoded.where("words is not null")
    training = texts.where("not held_out")
    classes = Classes(_id_counts(training))
    weights = _trained(training, classes, rounds, replica_rows)

    def network(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(weights, classes)
        for batch in batches:
            scores = [scorer([np.frombuffer(ids.as_py(), "<u2").astype(np.int32)
                              for ids in batch["ids"][n:n + 200]])
                      for n in range(0, batch.num_rows, 200)]
            values = np.concatenate(scores) / np.log(10) if scores else np.empty(0)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("block", "doc_id", "held_out", "words")), pa.array(values)],
                names=["block", "doc_id", "held_out", "words", "score"])

    scored = texts.select("block", "doc_id", "held_out", "words", "ids").mapInArrow(
        network, "block long, doc_id long, held_out boolean, words binary, score double")
    counts, words, distinct = _word_counts(encoded)
    ends = training.count()
    total, kinds = words + ends, distinct + (ends > 0)

    def base(texts: pa.Table, counts: pa.Table) -> pa.Table:
        known = np.zeros(counts.num_rows, np.int64)
        known[counts["at"].to_numpy()] = counts["count"].to_numpy()
        logs = np.log10((known + 1) / (total + kinds + 1))
        end = np.log10((ends + 1) / (total + kinds + 1))
        own = [_unpacked(w.as_py()) for w in texts["words"]]
        return texts.select(["doc_id", "held_out"]).append_column(
            "n_tokens", pa.array([len(w) + 1 for w in own], pa.int64())).append_column(
            "n_known", pa.array([int((known[w] > 0).sum()) + (ends > 0) for w in own], pa.int64())
        ).append_column("train_tokens", pa.array([total] * len(own), pa.int64())).append_column(
            "base_score", pa.array([float(logs[w].sum() + end) for w in own], pa.float64())
        ).append_column("score", texts["score"])

    return scored.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        base, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
              "base_score double, score double")
