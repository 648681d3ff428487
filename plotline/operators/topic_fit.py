"""Latent Dirichlet Allocation by expectation-maximization, on blocks of documents.

Each entry of a document (a term it holds) is shared out among the topics, in
proportion to ``(N[w, k] + eta - 1) (N[j, k] + alpha - 1) / (N[k] + V (eta - 1))``, where
``N[w]``, ``N[j]`` and ``N`` are the counts of the term, of the document and of the
topics after the last iteration.  The shares add up to the next counts.

Documents stay where they are, in blocks that NumPy works through as a whole.  Per
iteration only the counts of a block's distinct terms move: they are added up per term
and the sums go back to the blocks that hold the term.
"""

from __future__ import annotations

import gc
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from plotline.session import checkpoint_dir, stage

#: Documents of a partition on average at most, where there are more than the cores need.
PARTITION_DOCUMENTS = 20_000
#: Entries in a block, and entries worked on at once.
BLOCK_ENTRIES = 1_000_000
SLICE_ENTRIES = 50_000
#: Terms of the vocabulary for each partition in which counts are added up.
PARTITION_TERMS = 2_000
CHECKPOINT_INTERVAL = 10


class Block(NamedTuple):
    """Documents with their entries one after another."""

    doc_ids: np.ndarray
    starts: np.ndarray  # of each document's entries, and the end of the last
    terms: np.ndarray  # the distinct term ids, ascending
    term_no: np.ndarray  # of each entry, in ``terms``
    values: np.ndarray


class Counts(NamedTuple):
    """What each document and each distinct term of a block has of every topic."""

    docs: np.ndarray
    terms: np.ndarray


def _block(pieces: list) -> Block:
    ids, lengths, indices, values = (np.concatenate(column) for column in zip(*pieces, strict=True))
    terms, term_no = np.unique(indices, return_inverse=True)
    return Block(ids, np.concatenate([[0], np.cumsum(lengths)]), terms, term_no.astype(np.int32), values.astype(np.float32))


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Document ids, their numbers of entries, and the term and value of each entry; documents without any are left out."""
    vectors = batch.column("features")
    indices, values = vectors.field("indices"), vectors.field("values")
    lengths = indices.value_lengths().to_numpy(zero_copy_only=False)
    terms, weights = indices.flatten().to_numpy(), values.flatten().to_numpy()
    some = weights != 0
    lengths = np.bincount(np.repeat(np.arange(len(lengths)), lengths)[some], minlength=len(lengths))
    return batch.column("lda_id").to_numpy()[lengths > 0], lengths[lengths > 0], terms[some], weights[some]


def _packed_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the rows ``lda_id, features``, one in each row."""
    held, n = [], 0

    def packed():
        return pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(_block(held))], pa.binary())})

    for batch in batches:
        held.append(_entries(batch))
        n += len(held[-1][2])
        if n >= BLOCK_ENTRIES:
            yield packed()
            held, n = [], 0
    if n:
        yield packed()


def document_blocks(train: DataFrame, n_parts: int) -> RDD:
    """The documents of ``train`` (``lda_id, features``) as numbered blocks, spread evenly over ``n_parts`` partitions."""

    def numbered(part, rows):
        # By its number a block stays in its partition, so that all partitions have their share of the work.
        for n, row in enumerate(rows):
            yield part + n * n_parts, pickle.loads(row.block)

    # Sorted, so that a block is the same whenever it is computed.
    rows = train.select("lda_id", "features").repartition(n_parts, "lda_id").sortWithinPartitions("lda_id")
    packed = rows.mapInArrow(_packed_blocks, "block binary").rdd
    return packed.mapPartitionsWithIndex(numbered).partitionBy(n_parts)


def _slices(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of documents with about ``SLICE_ENTRIES`` entries."""
    low = 0
    while low < len(starts) - 1:
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + SLICE_ENTRIES, "right")) - 1)
        yield low, high
        low = high


def _shared_out(block: Block, by_term: np.ndarray | None, by_doc: np.ndarray | None, k: int, seed: list[int]) -> Counts:
    """Counts after sharing out every entry by the factors of its term and document, or at random without any."""
    docs, terms = np.empty((len(block.doc_ids), k)), np.zeros((len(block.terms), k))
    random = np.random.default_rng(seed)
    for low, high in _slices(block.starts):
        first, last = block.starts[low], block.starts[high]
        term_no = block.term_no[first:last].astype(np.intp)
        doc_no = np.repeat(np.arange(high - low), np.diff(block.starts[low : high + 1]))
        if by_term is None:
            shares = random.random((last - first, k))
        else:
            shares = np.take(by_term, term_no, axis=0)
            shares *= np.take(by_doc[low:high], doc_no, axis=0)
        shares *= (block.values[first:last] / (shares @ np.ones(k)))[:, None]
        for topic in range(k):
            share = np.ascontiguousarray(shares[:, topic])
            docs[low:high, topic] = np.bincount(doc_no, share, high - low)
            terms[:, topic] += np.bincount(term_no, share, len(terms))
    return Counts(docs, terms)


def _term_sums(messages: list, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The term ids in the messages of all blocks, and the sums of their counts."""
    terms = np.unique(np.concatenate([held for _, held, _, _ in messages])) if messages else np.zeros(0, np.int32)
    sums = np.zeros((len(terms), k))
    for _, held, counts, _ in messages:
        sums[np.searchsorted(terms, held)] += counts
    return terms, sums


def topic_counts(
    train: DataFrame, k: int, max_iter: int, doc_prior: float, term_prior: float, seed: int
) -> DataFrame:
    """``vertex_id, counts`` after ``max_iter`` iterations over ``train`` (``lda_id, features``).

    Documents have their ``lda_id``, terms have ``-1 - term_id``.
    """
    if doc_prior <= 1 or term_prior <= 1:
        raise ValueError("expectation-maximization needs priors greater than 1")
    spark = train.sparkSession
    context = spark.sparkContext
    checkpoint_dir(spark)
    width = train.select("features").first()[0].size
    n_parts = max(context.defaultParallelism, -(-train.count() // PARTITION_DOCUMENTS))
    n_term_parts = min(n_parts, -(-width // PARTITION_TERMS))
    alpha, eta = doc_prior - 1, term_prior - 1

    blocks = document_blocks(train, n_parts).persist(StorageLevel.MEMORY_AND_DISK)

    def messages(number: int, block: Block, counts: Counts):
        """The counts of a block's terms for each partition of terms; those of its documents only pass through one."""
        for part in range(n_term_parts):
            own = block.terms % n_term_parts == part
            yield part, (number, block.terms[own], counts.terms[own], counts.docs if part == number % n_term_parts else None)

    def first(items):
        for number, block in items:
            yield from messages(number, block, _shared_out(block, None, None, k, [seed, number]))

    def answer(part, items):
        # In the order of the blocks, so that sums are the same whenever they are computed.
        sent = sorted((m for _, m in items), key=lambda m: m[0])
        terms, sums = _term_sums(sent, k)
        total = sums.sum(axis=0)
        for number, held, _, docs in sent:
            yield number, (part, sums[np.searchsorted(terms, held)], total, docs)

    def with_answers(items):
        # The answers to a partition come before its blocks.
        answers = defaultdict(list)
        for number, item in items:
            if isinstance(item, Block):
                yield number, item, sorted(answers.pop(number), key=lambda a: a[0])
            else:
                answers[number].append(item)

    def improve(items):
        for number, block, answers in with_answers(items):
            by_term = np.empty((len(block.terms), k))
            for part, sums, _, _ in answers:
                by_term[block.terms % n_term_parts == part] = sums
            by_term = (by_term + eta) / (sum(total for _, _, total, _ in answers) + width * eta)
            [docs] = [docs for _, _, _, docs in answers if docs is not None]
            yield from messages(number, block, _shared_out(block, by_term, docs + alpha, k, [seed]))

    def answered(sent):
        return sent.partitionBy(n_term_parts).mapPartitionsWithIndex(answer).partitionBy(n_parts)

    answers = answered(blocks.mapPartitions(first))
    for iteration in range(1, max_iter + 1):
        # Both have the same partitions, so blocks are not moved.
        answers = answered(context.union([answers, blocks]).mapPartitions(improve))
        if iteration % CHECKPOINT_INTERVAL == 0:
            answers.checkpoint()
            answers.count()
            # Spark deletes the shuffle files of earlier iterations once their objects are collected.
            gc.collect()
            context._jvm.System.gc()

    def final_counts(items):
        """Documents, and the terms of each block; the sums of a term are the same in all blocks."""
        for _, block, answers in with_answers(items):
            for part, sums, _, docs in answers:
                own = block.terms[block.terms % n_term_parts == part].astype(np.int64)
                yield from zip((-1 - own).tolist(), sums.tolist(), strict=True)
                if docs is not None:
                    yield from zip(block.doc_ids.tolist(), docs.tolist(), strict=True)

    found = context.union([answers, blocks]).mapPartitions(final_counts)
    found = spark.createDataFrame(found, "vertex_id long, counts array<double>").dropDuplicates(["vertex_id"])
    result = stage(found, "topic-counts")
    blocks.unpersist()
    return result
