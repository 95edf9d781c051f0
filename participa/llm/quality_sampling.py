"""Selection of documents by importance resampling.

Two generative models over hashed word n-grams are compared: one of the target (documents
labelled as good) and one of the whole corpus. The log ratio of a document's probabilities is its
importance weight. Adding Gumbel noise to the weights and taking the top k is sampling
without replacement in proportion to them, with one pass and no normalizing sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from participa.llm.corpus import given_id, id_of, row_key, stored, text_of
from participa.llm.words import WordHasher, ngrams, row_blocks, split_words, text_bytes

# N-grams are counted in this many bins, so a model has a fixed size.
BINS = 1 << 14
# Runs of letters and digits are one kind of word, runs of punctuation another.
_KINDS = np.full(256, 2, np.uint8)
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KINDS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0


def sample_by_importance(
    docs: DataFrame, target: DataFrame, retain: float = 0.995, sample_size: int = 20_000, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's log_weight, its sampling key and whether it is kept.

    `target` holds the ids of documents of the wanted kind. A sample of at most `sample_size` of them
    (those with the least hash of the id) fits the target model. All of them set k, so that the
    selection keeps the share `retain` of them. Everything else covers all documents. The noise depends on the id alone, so a rerun keeps the same documents.

    A missing or empty text weighs 0, as both models give it the same chance. A missing id counts
    as the smallest. Without any target text in `docs` to fit the model all are kept.
    """
    decided = _decide(docs, target, retain, sample_size, id_column, text_column)
    return decided.select(given_id("id", id_column), "log_weight", "key", "kept")


def keep_sampled(
    docs: DataFrame, target: DataFrame, retain: float = 0.995, sample_size: int = 20_000, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents that `sample_by_importance` keeps, with all their columns."""
    decided = _decide(docs, target, retain, sample_size, id_column, text_column)
    gone = decided.where("not kept").select(F.col("row").alias("_gone")).distinct()
    return docs.join(gone, row_key(id_column, text_column) == F.col("_gone"), "left_anti")


def _decide(docs: DataFrame, target: DataFrame, retain: float, sample_size: int, id_column: str, text_column: str) -> DataFrame:
    """Each document's id, row key, log_weight, sampling key and whether it is kept."""
    texts = docs.select(id_of(id_column).alias("id"), row_key(id_column, text_column).alias("row"), text_of(text_column).alias("text"))
    wanted = stored(target.select(F.col(id_column).cast("bigint").alias("id")).dropna().distinct(), "target")
    sample = wanted.orderBy(F.xxhash64("id"), "id").limit(sample_size).withColumn("fits", F.lit(True))
    sample = F.broadcast(stored(sample, "target-sample"))
    marked = texts.join(sample, "id", "left").select("id", "row", "text", F.coalesce("fits", F.lit(False)).alias("fits"))
    counts = (
        marked.mapInArrow(_count, "bin int, corpus long, target long")
        .groupBy("bin")
        .agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))
        .toPandas()  # BINS rows at most
    )
    corpus, wanted_counts = np.zeros(BINS, np.int64), np.zeros(BINS, np.int64)
    corpus[counts["bin"]], wanted_counts[counts["bin"]] = counts["corpus"], counts["target"]
    noise = -F.log(-F.log((F.pmod(F.xxhash64(F.lit("gumbel"), "id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)))
    weighed = marked.mapInArrow(lambda it: _weigh(it, corpus, wanted_counts), "id long, row long, log_weight double").withColumn("key", F.col("log_weight") + noise)
    weighed = stored(weighed, "weights")
    tested = weighed.join(wanted, "id")
    least = tested.agg(F.percentile_approx("key", 1 - retain, 100_000)).first()[0] if wanted_counts.any() else None
    # The k documents with the greatest keys are those from this key on.
    kept = F.col("key") >= F.lit(float("-inf") if least is None else float(least))
    return weighed.select("id", "row", "log_weight", "key", kept.alias("kept"))


def _bins(batch: pa.RecordBatch, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Bins of all words and word pairs of a batch's texts, and the text of each."""
    data, offsets = text_bytes(batch.column("text"))
    words = split_words(data, offsets, _KINDS)
    hashes = hasher(data, words)
    pairs = ngrams(hashes, 2)
    pairs[hashes[1:] == hashes[:-1]] = 0  # a word said twice is one event, whatever the word
    inside = words.row[1:] == words.row[:-1] if len(hashes) else np.zeros(0, bool)
    grams = np.concatenate([hashes, pairs[inside]])
    return (grams % np.uint64(BINS)).astype(np.int64), np.concatenate([words.row, words.row[1:][inside]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, corpus, target = WordHasher(fold_case=True), np.zeros(BINS, np.int64), np.zeros(BINS, np.int64)
    for batch in row_blocks(batches, "text"):
        bins, row = _bins(batch, hasher)
        corpus += np.bincount(bins, minlength=BINS)
        fits = batch.column("fits").to_numpy(zero_copy_only=False).astype(bool)
        target += np.bincount(bins[fits[row]], minlength=BINS)
    some = np.flatnonzero(corpus)
    yield pa.record_batch({"bin": some.astype(np.int32), "corpus": corpus[some], "target": target[some]})


def _weigh(batches: Iterator[pa.RecordBatch], corpus: np.ndarray, target: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Log ratio of target to corpus probability, with one count added to each bin.

    A document is no evidence about itself: its own n-grams are taken out of the counts first.
    """
    hasher = WordHasher(fold_case=True)
    scale = np.log((corpus.sum() + BINS) / (target.sum() + BINS)) if target.any() else 0.0
    for batch in row_blocks(batches, "text"):
        bins, row = _bins(batch, hasher)
        places, own = np.unique(row * BINS + bins, return_counts=True)
        row, bins = np.divmod(places, BINS)
        fits = batch.column("fits").to_numpy(zero_copy_only=False).astype(bool)
        wanted = target[bins] - own * fits[row] + 1
        ratio = np.log(wanted / (corpus[bins] - own + 1)) + scale if target.any() else np.zeros(len(own))
        weight = np.bincount(row, weights=own * ratio, minlength=batch.num_rows).astype(np.float64)
        yield pa.record_batch({"id": batch.column("id"), "row": batch.column("row"), "log_weight": weight})
