"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its distinctive n-grams. The filters use the same hash functions
and are stored as bit slices, one bit per language in every slot, so the AND of an n-gram's slots is
a bitmask of all languages that contain it. A text is assigned the language with the highest hit
rate, after correcting for each filter's false positive rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    shiftright,
)

from smeltery.errors import ModelError
from smeltery.llm.arrays import Batches
from smeltery.llm.frames import settle, text_key, select_texts, text_or_empty
from smeltery.llm.texts import Letters, decode_texts, slice_batches

UNDETERMINED = "und"
# Together these cap the size of the filters, and therefore the broadcast, at 64 MB.
MAX_LANGUAGES = 512
_SLOT_BITS = 20

_SLOTS = 2**_SLOT_BITS
_NUM_HASHES = 2
# Lookup table from each byte value to its eight bits, least significant first.
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, ordered by descending training row count.

    Bit `i % 8` of `masks[i // 8, slot]` corresponds to `languages[i]`.
    """

    languages: Sequence[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    orders: Sequence[int]

    def coverage(self, texts: Sequence[str]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams present in each language's filter."""
        histograms = np.zeros((len(self.masks), len(texts) * 256), np.int64)
        for text_indices, ngrams in Letters(texts).ngrams(self.orders):
            slots = [
                (ngrams >> probe * _SLOT_BITS) & (_SLOTS - 1)
                for probe in range(_NUM_HASHES)
            ]
            for histogram, masks in zip(histograms, self.masks, strict=True):
                hit_masks = np.bitwise_and.reduce([masks[slot] for slot in slots])
                histogram += np.bincount(
                    text_indices * 256 + hit_masks, minlength=len(histogram)
                )
        histograms = histograms.reshape(len(self.masks), len(texts), 256)
        popcounts = np.hstack(histograms @ _BITS.astype(float))[
            :, : len(self.languages)
        ]
        hit_rates = popcounts / np.maximum(histograms[0].sum(axis=1, keepdims=True), 1)
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )


def fit_language_filters(
    labelled_df: DataFrame,
    texts_per_language: int = 2_000,
    orders: Sequence[int] = (1, 3, 4, 5),
    min_share: float = 2**-17,
    min_ratio: float = 0.2,
) -> LanguageFilters:
    """Fit one Bloom filter per language from the `text` and `lang` columns.

    Rows with a null `lang` are ignored. A language with more than `texts_per_language` rows is
    downsampled by text hash to about that many, and the sample is deduplicated.

    An n-gram is added to a language's filter if its relative frequency is at least `min_share`,
    which caps the filter at `1 / min_share` entries, and at least `min_ratio` times its highest
    relative frequency in any language, which filters out quotations and mislabelled rows. Empty
    input learns no languages.
    """
    lang = col("lang").cast("string")
    train_df = labelled_df.filter(lang.isNotNull()).select(
        lang, text_or_empty().alias("text")
    )
    row_counts_df = train_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    row_counts = dict(row_counts_df.take(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise ModelError(f"cannot tell more than {MAX_LANGUAGES} languages apart")
    languages = list(row_counts) or [UNDETERMINED]
    lang_id = array_position(lit(languages), col("lang")).cast("int") - 1
    bucket = pmod(text_key(), get(lit(list(row_counts.values()) or [1]), lang_id))
    sample_df = train_df.filter(bucket < texts_per_language).select(
        lang_id.alias("language"), "text"
    )
    ngrams_df = _select_distinctive_ngrams(
        sample_df.distinct(), orders, min_share, min_ratio
    )
    return LanguageFilters(
        languages, *_build_bit_slices(ngrams_df, len(languages)), orders
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each row's language independently from its full text, without a shuffle.

    Returns `doc_id`, `lang_pred` and `score`, the fraction of the text's n-grams that the language
    contains. Null texts and texts without letters get `und` with score 0, as does every text if no
    language was learned. Ties are broken by most training rows, then by language name. Duplicate
    rows are preserved.
    """
    identify = partial(
        _identify_batches, docs.sparkSession.sparkContext.broadcast(filters)
    )
    return select_texts(docs).mapInArrow(
        identify, "doc_id bigint, lang_pred string, score double"
    )


def _select_distinctive_ngrams(
    sample_df: DataFrame, orders: Sequence[int], min_share: float, min_ratio: float
) -> DataFrame:
    counts = sample_df.mapInArrow(
        partial(_count_ngrams, orders), "language int, gram bigint, n bigint"
    )
    counts = settle(
        counts.groupBy("language", "gram").agg(F.sum("n").alias("n")), "ngrams"
    )
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    # Safe to broadcast: one row per language, so at most MAX_LANGUAGES rows.
    shares = counts.join(broadcast(totals), "language").withColumn(
        "share", expr("n / total")
    )
    return (
        shares.filter(col("share") >= min_share)
        .withColumn("greatest", F.max("share").over(Window.partitionBy("gram")))
        .filter(col("share") >= min_ratio * col("greatest"))
    )


def _build_bit_slices(
    ngrams_df: DataFrame, num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the language bitmasks for all slots and each language's false positive rate."""
    probes = [
        pmod(shiftright("gram", probe * _SLOT_BITS), _SLOTS)
        for probe in range(_NUM_HASHES)
    ]
    words = (
        ngrams_df.select("language", explode(array(*probes)).alias("slot"))
        .groupBy("language", shiftright("slot", 6).cast("int").alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(slot % 64))")).alias("bits"))
        .toArrow()
    )
    filters = np.zeros((num_languages, _SLOTS // 64), "<i8")
    filters[words["language"].to_numpy(), words["word"].to_numpy()] = words[
        "bits"
    ].to_numpy()
    masks = np.zeros(((num_languages + 7) // 8, _SLOTS), np.uint8)
    fill_ratios = np.zeros(num_languages)
    for lang_id, bloom_filter in enumerate(filters):
        bits = np.unpackbits(bloom_filter.view(np.uint8), bitorder="little")
        masks[lang_id // 8] |= bits << lang_id % 8
        fill_ratios[lang_id] = bits.mean()
    return masks, fill_ratios**_NUM_HASHES


def _count_ngrams(orders: Sequence[int], batches: Batches) -> Batches:
    for batch in slice_batches(batches, 2**21):
        lang_ids = batch["language"].to_numpy()
        for lang_id in np.unique(lang_ids):
            letters = Letters(decode_texts(batch["text"].filter(lang_ids == lang_id)))
            all_ngrams = np.concatenate(
                [ngrams for _, ngrams in letters.ngrams(orders)]
            )
            ngrams, counts = np.unique(all_ngrams, return_counts=True)
            yield pa.record_batch(
                {"language": np.full(len(ngrams), lang_id), "gram": ngrams, "n": counts}
            )


def _identify_batches(shared: Broadcast, batches: Batches) -> Batches:
    filters = shared.value
    for batch in slice_batches(batches):
        texts = decode_texts(batch["text"])
        coverage = filters.coverage(texts)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        predictions = np.array(filters.languages, object)[coverage.argmax(axis=1)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
                "score": np.where(has_letter, coverage.max(axis=1), 0.0),
            }
        )
