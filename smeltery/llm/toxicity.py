"""A toxicity classifier regularised to reduce bias against identity terms.

The model is a sparse logistic regression on words and word stems. Abusive text often names its
target, so a naive fit learns that identity terms are toxic. To counter this, each labelled sentence
with an identity term is paired with counterfactuals that use another identity or a neutral term,
and the difference in their logits is penalised (counterfactual logit pairing; Garg et al., 2019).
"""

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    log,
    median,
    xxhash64,
)
from pyspark.sql.types import StructType

from smeltery.llm.arrays import (
    Batches,
    HashSet,
    RollingHash,
    build_list_array,
    counts_to_offsets,
)
from smeltery.llm.frames import settle, select_texts
from smeltery.llm.texts import Letters, decode_texts, slice_batches

# Groups of interchangeable identity terms. The first term in each group is the neutral one.
IDENTITY_TERMS = (
    "ordinary gay lesbian bisexual queer homosexual heterosexual transgender trans nonbinary",
    "ordinary muslim christian jewish catholic protestant hindu buddhist sikh atheist",
    "ordinary black white asian african european arab latino latina hispanic indigenous",
    "ordinary american mexican canadian indian chinese japanese turkish",
    "ordinary blind deaf disabled autistic elderly female male",
    "person woman man girl boy immigrant refugee foreigner jew",
    "people women men girls boys immigrants refugees foreigners gays lesbians",
    "people muslims christians jews catholics hindus buddhists sikhs atheists",
    "people blacks whites asians africans europeans arabs americans mexicans",
)
# Lengths, in letters, of the word prefixes (stems) used as features alongside the full word.
_STEM_LENGTHS = (4, 5, 6, 7)
# Prior probability that a text is toxic.
_SMOOTHING_PRIOR = 0.1
# Indicator value for counterfactual pairs, large enough that its weight is barely regularised.
_PAIR_INDICATOR_VALUE = 10.0
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_EXAMPLE_SCHEMA = (
    StructType()
    .add("features", VectorUDT())
    .add("label", "double")
    .add("weight", "double")
)


@dataclass(frozen=True, eq=False)
class Features:
    """A vocabulary of hashed words and stems, each scaled by its log-likelihood ratio."""

    known: HashSet
    scales: np.ndarray
    usual_length: float

    def of(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature matrix of `texts` in COO format: rows, columns and values.

        Term frequencies saturate, more slowly in texts longer than `usual_length`, so that neither
        one repeated word nor a few isolated words in a long document dominate the score.
        """
        text_indices, hashes = _hash_terms(texts)
        matches, columns = self.known.find(hashes)
        return self._matrix(text_indices[matches], columns, self._damping(texts))

    def with_passages(self, texts: Sequence[str]) -> tuple[np.ndarray, ...]:
        """Return each text's row offset and a COO matrix like `of`, with extra rows for passages.

        Texts longer than `usual_length` are split into passages of that length with 50% overlap.
        Each text's row is followed by the rows of its passages.
        """
        lengths = np.array([len(text) for text in texts], np.int64)
        stride = math.ceil(self.usual_length / 2)
        num_passages = np.where(lengths > self.usual_length, (lengths - 1) // stride, 0)
        row_offsets = counts_to_offsets(num_passages + 1)
        damping = np.ones(row_offsets[-1])
        damping[row_offsets[:-1]] = self._damping(texts)
        text_indices, hashes, starts = _hash_terms_with_offsets(texts)
        matches, columns = self.known.find(hashes)
        text_indices = text_indices[matches]
        segments = (
            starts[matches] - 1 - counts_to_offsets(lengths + 1)[text_indices]
        ) // stride
        # Segment i is the second half of passage i (1-based) and the first half of passage i + 1.
        in_prev = (segments > 0) & (segments <= num_passages[text_indices])
        in_next = segments < num_passages[text_indices]
        prev_rows = row_offsets[text_indices] + segments
        rows = np.concatenate(
            [row_offsets[text_indices], prev_rows[in_prev], prev_rows[in_next] + 1]
        )
        columns = np.concatenate([columns, columns[in_prev], columns[in_next]])
        return row_offsets, *self._matrix(rows, columns, damping)

    def _damping(self, texts: Sequence[str]) -> np.ndarray:
        return np.maximum([len(text) / self.usual_length for text in texts], 1)

    def _matrix(
        self, rows: np.ndarray, columns: np.ndarray, damping: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cell_keys, counts = np.unique(rows << 32 | columns, return_counts=True)
        rows = cell_keys >> 32
        columns = cell_keys & 0xFFFFFFFF
        return rows, columns, self.scales[columns] * counts / (counts + damping[rows])


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    features: Features
    weights: np.ndarray
    intercept: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the maximum score of each text and its passages, so length cannot dilute abuse."""
        row_offsets, rows, columns, values = self.features.with_passages(texts)
        weighted_sums = np.bincount(
            rows, values * self.weights[columns], row_offsets[-1]
        )
        logits = self.intercept + np.maximum.reduceat(weighted_sums, row_offsets[:-1])
        return (1 + np.tanh(logits / 2)) / 2


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    max_features: int = 2_000,
    penalty: float = 0.3,
    fairness: float = 2.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model on `docs` joined by `doc_id` to `labels`, whose `toxic` column is 1 or 0.

    At most `max_labels` labels are used, sampled by a hash of their id. Null labels and ids are
    ignored, a document is toxic if any of its labels is, and duplicates count once.
    `penalty` is the elastic net strength and `fairness` the weight of a counterfactual pair, both
    relative to one labelled text. If either class is missing, the model returns a constant score.
    """
    sample_df = settle(_sample_labelled_docs(docs, labels, max_labels), "labelled")
    num_texts, num_toxic, median_length = sample_df.agg(
        count("*"), count_if(col("label") == 1), median(F.length("text"))
    ).first()
    features = _select_features(
        sample_df, num_texts, num_toxic, max_features, median_length or 1
    )
    if not 0 < num_toxic < num_texts or not len(features.scales):
        odds = (num_toxic + _SMOOTHING_PRIOR) / (
            num_texts - num_toxic + 1 - _SMOOTHING_PRIOR
        )
        return ToxicityModel(features, np.zeros_like(features.scales), math.log(odds))
    examples_df = sample_df.mapInArrow(
        partial(_build_training_examples, features, identity_terms, fairness),
        _EXAMPLE_SCHEMA,
    )
    # Use few partitions: the vectors are tiny, and each partition adds overhead to every iteration.
    examples_df = settle(examples_df, "examples").coalesce(4)
    total_weight = examples_df.agg(F.sum("weight")).first()[0]
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=penalty / total_weight,
        elasticNetParam=0.8,
        standardization=False,
        maxIter=50,
        tol=1e-5,
    ).fit(examples_df)
    return ToxicityModel(
        features, lr_model.coefficients.toArray()[:-1], lr_model.intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 per row, using only its text and no shuffle.

    Null or empty texts score the same as texts with no known terms. Duplicate rows are preserved.
    """
    return select_texts(docs).mapInArrow(
        partial(_score_batches, model), "doc_id bigint, score double"
    )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Pair each sentence that has an identity term with a swapped and a neutral variant."""
    term_groups = {
        term: terms for terms in map(str.split, identity_terms) for term in terms[1:]
    }
    for sentence in _SENTENCE_PATTERN.findall(text.lower()):
        words = re.findall(r"[^\W\d_]+", sentence)
        if not term_groups.keys().isdisjoint(words):
            sentence_hash = zlib.crc32(sentence.encode())
            swapped, neutral = list(words), list(words)
            for i, word in enumerate(words):
                if terms := term_groups.get(word):
                    alternatives = [
                        term for term in terms[1:] if term != word
                    ] or terms[:1]
                    swapped[i], neutral[i] = (
                        alternatives[sentence_hash % len(alternatives)],
                        terms[0],
                    )
            yield " ".join(words), " ".join(swapped)
            yield " ".join(words), " ".join(neutral)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    sampled_labels_df = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.max(col("toxic").cast("boolean")).cast("double").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
    )
    return (
        select_texts(docs)
        .join(broadcast(sampled_labels_df), "doc_id")
        .select("text", "label")
        .distinct()
    )


def _select_features(
    sample_df: DataFrame,
    num_texts: int,
    num_toxic: int,
    max_features: int,
    median_length: float,
) -> Features:
    """Select the words and stems most associated with toxicity, scaled by log-likelihood ratio."""
    counts_df = sample_df.mapInArrow(
        _count_features, "feature bigint, toxic double, holders bigint"
    )
    counts_df = counts_df.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("holders").alias("holders")
    )
    # Additive smoothing: two pseudo-counts per feature, split in proportion to the class sizes.
    toxic_rate = col("toxic") / max(num_toxic, 1) + 2 / max(num_texts, 1)
    clean_rate = (col("holders") - col("toxic")) / max(
        num_texts - num_toxic, 1
    ) + 2 / max(num_texts, 1)
    ranked_df = (
        counts_df.withColumn("scale", log(toxic_rate / clean_rate))
        .filter("toxic >= 2 AND scale > 0")
        .orderBy(desc(expr("sqrt(toxic) * scale * scale")), "feature")
        .select("feature", "scale")
    )
    top_features = sorted(ranked_df.take(max_features))
    hashes = np.array([feature for feature, _ in top_features], np.int64)
    return Features(
        HashSet(hashes), np.array([scale for _, scale in top_features]), median_length
    )


def _hash_terms(
    texts: Sequence[str], stem_lengths: Sequence[int] = _STEM_LENGTHS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word (with its trailing space) and every stem."""
    return _hash_terms_with_offsets(texts, stem_lengths)[:2]


def _hash_terms_with_offsets(
    texts: Sequence[str], stem_lengths: Sequence[int] = _STEM_LENGTHS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `_hash_terms`, but also return each term's start offset in `Letters(texts)`."""
    letters = Letters(texts)
    starts, ends = letters.words()
    stem_starts = {length: starts[ends - starts >= length] for length in stem_lengths}
    ends = np.concatenate(
        [ends + 1, *[offsets + length for length, offsets in stem_starts.items()]]
    )
    starts = np.concatenate([starts, *stem_starts.values()])
    hashes = RollingHash(letters.codes).of(starts, ends)
    return letters.owners[starts].astype(np.int64), hashes, starts


def _count_features(batches: Batches) -> Batches:
    for batch in slice_batches(batches, 2**21):
        text_indices, hashes = _hash_terms(decode_texts(batch["text"]))
        doc_terms = pa.table({"owner": text_indices, "feature": hashes})
        doc_terms = doc_terms.group_by(
            doc_terms.column_names, use_threads=False
        ).aggregate([])
        doc_terms = doc_terms.append_column(
            "label", batch["label"].take(doc_terms["owner"])
        )
        counts = doc_terms.group_by("feature", use_threads=False).aggregate(
            [("label", "sum"), ("label", "count")]
        )
        yield from counts.rename_columns(["feature", "toxic", "holders"]).to_batches()


def _build_training_examples(
    features: Features, identity_terms: Sequence[str], fairness: float, batches: Batches
) -> Batches:
    """Yield the labelled texts, and each counterfactual pair's difference with both labels.

    For a logit difference d, the two logistic losses sum to 2 log cosh(d / 2) plus a constant, a
    smooth approximation of |d|. The intercept should not apply to differences, so a final indicator
    feature marks the pairs and learns to cancel it. Each pair is emitted in both directions so that
    the indicator cancels only the intercept.
    """
    num_features = len(features.scales) + 1
    non_neutral_terms = [terms.partition(" ")[2] for terms in identity_terms]
    identity_hashes = HashSet(np.unique(_hash_terms(non_neutral_terms, ())[1]))
    for batch in slice_batches(batches):
        texts = decode_texts(batch["text"])
        yield _build_example_batch(
            _to_sparse_vectors(*features.of(texts), num_features, len(texts)),
            batch["label"],
            1.0,
        )
        text_indices, word_hashes = _hash_terms(texts, ())
        matched_indices = (
            np.unique(text_indices[identity_hashes.find(word_hashes)[0]])
            if fairness
            else ()
        )
        pairs = [
            pair
            for i in matched_indices
            for pair in generate_counterfactuals(texts[i], identity_terms)
        ]
        vectors = _to_sparse_vectors(
            *_pair_feature_differences(
                features, pairs + [pair[::-1] for pair in pairs]
            ),
            num_features,
        )
        for label in (0.0, 1.0):
            yield _build_example_batch(
                vectors, np.full(len(vectors), label), fairness / 4
            )


def _pair_feature_differences(
    features: Features, pairs: Sequence[tuple[str, str]]
) -> tuple[np.ndarray, ...]:
    """Return a COO matrix with one row per differing pair: its difference and pair indicator."""
    rows, columns, values = features.of(
        [sentence for pair in pairs for sentence in pair]
    )
    cell_keys, cell_indices = np.unique(rows // 2 << 32 | columns, return_inverse=True)
    diffs = np.bincount(cell_indices, np.where(rows % 2, -values, values)).astype(float)
    cell_keys = cell_keys[diffs != 0]
    diffs = diffs[diffs != 0]
    _, rows, counts = np.unique(
        cell_keys >> 32, return_inverse=True, return_counts=True
    )
    row_ends = np.cumsum(counts)
    return (
        np.insert(rows, row_ends, np.arange(len(row_ends))),
        np.insert(cell_keys & 0xFFFFFFFF, row_ends, len(features.scales)),
        np.insert(diffs, row_ends, _PAIR_INDICATOR_VALUE),
    )


def _to_sparse_vectors(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    num_features: int,
    min_rows: int = 0,
) -> pa.StructArray:
    """Convert a COO matrix to Spark's `VectorUDT` layout, where type 0 means sparse."""
    counts = np.bincount(rows, minlength=min_rows)
    return pa.StructArray.from_arrays(
        [
            pa.array(np.zeros(len(counts), np.int8)),
            pa.array(np.full(len(counts), num_features, np.int32)),
            build_list_array(counts, columns.astype(np.int32)),
            build_list_array(counts, values),
        ],
        ["type", "size", "indices", "values"],
    )


def _build_example_batch(
    vectors: pa.Array, labels: pa.Array | np.ndarray, weight: float
) -> pa.RecordBatch:
    return pa.record_batch(
        [vectors, labels, np.full(len(vectors), weight)], _EXAMPLE_SCHEMA.names
    )


def _score_batches(model: ToxicityModel, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        scores = model.scores(decode_texts(batch["text"]))
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})
