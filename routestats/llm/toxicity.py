"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams, skip-grams and beginnings of words.

Each weight has its own learning rate, and the L1 term leaves most weights at
exactly zero, so the model sent to the tasks is a short list of features. The
labelled rows are dealt into shards of bounded size, each shard is trained in
one task, and Spark averages the shards' weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from routestats.llm.decontamination import SEPARATORS
from routestats.llm.hashing import FOLDED_BYTE_VALUES, U64, RangeHash, mix, release_memory, separator_table, slabs, text_buffer, word_bounds
from routestats.llm.tables import as_rows

#: At most so many labelled rows are learnt from, the first in the order of a hash of their id.
TRAINING_ROWS = 20_000
SHARD_ROWS = 5_000
FEATURE_BITS = 22
EPOCHS = 4
#: So many first bytes of a longer word are a feature too, which inflected and compound words share.
STEM_BYTES = (4, 6, 8)
#: A feature is learnt if so many documents of a shard have it.
FEATURE_DOCUMENTS = 3
BATCH_ROWS = 250
ALPHA, BETA, L1, L2 = 0.2, 1.0, 8.0, 0.1
THRESHOLD = 0.3
SLAB_BYTES = 1 << 20
_SEPARATORS = separator_table(SEPARATORS)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed single words, their beginnings, pairs of neighbours and pairs around one word: features, and the text of each."""
    data, offsets = text_buffer(texts)
    starts, ends, first = word_bounds(data, offsets, _SEPARATORS)
    hashes = RangeHash(data, FOLDED_BYTE_VALUES)
    words = hashes(starts, ends)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    found, rows = [words], [row]
    for length in STEM_BYTES:
        longer = ends - starts > length
        found.append(hashes(starts[longer], starts[longer] + length))
        rows.append(row[longer])
    for gap in (1, 2):
        same = row[gap:] == row[:-gap]
        found.append(mix(words[:-gap] * U64(3 + 2 * gap) + words[gap:])[same])
        rows.append(row[gap:][same])
    return (np.concatenate(found) >> U64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(rows)


def _by_text(features: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text in order, and the offsets of each text."""
    keys = np.unique(row << FEATURE_BITS | features)
    return keys & ((1 << FEATURE_BITS) - 1), np.searchsorted(keys >> FEATURE_BITS, np.arange(n + 1))


def _train(rows: pd.DataFrame) -> pd.DataFrame:
    """Non-zero weights of one shard; feature -1 is the constant term."""
    rows = rows.sort_values("order", kind="stable")
    texts, parts, lengths = pa.array(rows["text"], pa.string()), [], [0]
    for begin in range(0, len(rows), BATCH_ROWS):
        own = texts.slice(begin, BATCH_ROWS)
        found, bounds = _by_text(*_features(own), len(own))
        parts.append(found.astype(np.int32))
        lengths.extend(np.diff(bounds))
    features, offsets = np.concatenate(parts), np.cumsum(lengths)
    documents = np.bincount(features, minlength=1 << FEATURE_BITS)
    names = np.flatnonzero(documents >= FEATURE_DOCUMENTS)
    known = documents[features] >= FEATURE_DOCUMENTS
    local, offsets = np.searchsorted(names, features[known]), np.concatenate([[0], np.cumsum(known)])[offsets]
    z, n = np.zeros(len(names) + 1), np.zeros(len(names) + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at < len(names), L1, 0), 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for i, label in enumerate(rows["toxic"].to_numpy()):
            at = np.append(local[offsets[i]:offsets[i + 1]], len(names))
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope * slope
    w = weights(np.arange(len(names) + 1))
    del features, known, documents, local, texts, parts, rows
    release_memory()
    return pd.DataFrame({"feature": np.append(names, -1), "weight": w})[w != 0]


@dataclass(frozen=True)
class ToxicityModel:
    """Features in ascending order with their weights, and the constant term."""

    features: np.ndarray
    weights: np.ndarray
    constant: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        features, row = _features(texts)
        if len(self.features):
            known = self.features[np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)] == features
            features, offsets = _by_text(features[known], row[known], len(texts))
            sums = np.concatenate([[0], np.cumsum(self.weights[np.searchsorted(self.features, features)])])
            total = sums[offsets[1:]] - sums[offsets[:-1]] + self.constant
        else:
            total = np.full(len(texts), self.constant)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents. Rows without an id or a label teach nothing; without any row every score is 0.

    At most ``rows`` ids are sent to the tasks, and at most one weight for each of the 2^22 features comes back.
    """
    sample = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("toxic"), F.xxhash64(id_col).alias("order"))
              .orderBy("order", "toxic").limit(rows))
    shards = F.lit(max(1, -(-sample.count() // SHARD_ROWS)))
    examples = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
                .join(F.broadcast(sample), "id").withColumn("shard", F.pmod("order", shards)))
    trained = examples.groupBy("shard").applyInPandas(_train, "feature long, weight double")
    found = trained.groupBy("feature").agg((F.sum("weight") / shards).alias("weight")).toPandas().sort_values("feature")
    constant = found.loc[found["feature"] < 0, "weight"].sum() if len(found) else -30.0
    found = found[found["feature"] >= 0]
    return ToxicityModel(found["feature"].to_numpy(np.int64), found["weight"].to_numpy(float), float(constant))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Per document: ``row`` (its other columns), ``text`` and ``score`` from 0 to 1; a NULL or empty text gets the score of no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches, 1, SLAB_BYTES):
            yield pa.record_batch([slab.column(0), slab.column(1), pa.array(model.scores(slab.column(1)))],
                                  names=["row", "text", "score"])

    rows = as_rows(docs, text_col)
    return rows.mapInArrow(run, StructType([StructField("row", rows.schema["row"].dataType), StructField("text", StringType()),
                                            StructField("score", DoubleType())]))
