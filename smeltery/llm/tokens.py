"""Tokenize batches of texts using a `tokenizers` file, encoding each distinct word only once."""

from functools import lru_cache
from itertools import batched, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from smeltery.llm.arrays import build_list_array, counts_to_offsets
from smeltery.llm.texts import to_utf8_bytes

ID_TYPE = np.dtype("<u4")
# About 100 MB in each Python worker.
_WORD_CACHE_SIZE = 600_000
# The tokenizer allocates over 1 KB per word in a call, and the process never releases that memory.
_WORDS_PER_CALL = 1_000


class Encoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` several times faster."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._can_cut = _encodes_words_independently(self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [token.content.encode() for token in added_tokens]
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each valid UTF-8 text as token ids packed as little-endian uint32 values."""
        utf8_texts = to_utf8_bytes(texts)
        data = b"".join(utf8_texts)
        text_offsets = counts_to_offsets([len(text) for text in utf8_texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut and data:
            is_boundary[1:-1] = _word_boundaries(data)
            # Clear the boundary before each text's last byte: its lookahead read into the next text.
            is_boundary[text_offsets - 1] = False
        # Added tokens are matched before pre-tokenization, so texts containing one are not split.
        for token in filter(data.__contains__, self._added_tokens):
            for i in np.flatnonzero([token in text for text in utf8_texts]):
                is_boundary[text_offsets[i] : text_offsets[i + 1]] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        token_ids = self._ids_of(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids_by_text = build_list_array(
            np.diff(np.searchsorted(word_offsets, text_offsets)),
            token_ids.take(words.indices),
        )
        return pc.binary_join(ids_by_text, b"")

    def _ids_of(self, words: list[str]) -> pa.BinaryArray:
        token_ids = list(map(self._known.get, words))
        cache_misses = [
            i for i, cached_ids in enumerate(token_ids) if cached_ids is None
        ]
        for batch_indices in batched(cache_misses, _WORDS_PER_CALL):
            batch_words = [words[i] for i in batch_indices]
            encoding = self._tokenizer.encode(
                batch_words, is_pretokenized=True, add_special_tokens=False
            )
            packed_ids = np.array(encoding.ids, ID_TYPE).tobytes()
            offsets = (
                counts_to_offsets(
                    np.bincount(encoding.word_ids, minlength=len(batch_words))
                )
                * ID_TYPE.itemsize
            )
            for i, (start, end) in zip(
                batch_indices, pairwise(offsets.tolist()), strict=True
            ):
                token_ids[i] = packed_ids[start:end]
            remaining_capacity = _WORD_CACHE_SIZE - len(self._known)
            self._known.update(
                (words[i], token_ids[i])
                for i in islice(batch_indices, remaining_capacity)
            )
        return pa.array(token_ids, pa.binary())


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return a cached encoder so that all tasks in a Python worker share its word cache."""
    return Encoder(definition)


def _word_boundaries(data: bytes) -> np.ndarray:
    """Flag the adjacent byte pairs that the byte-level pre-tokenizer is guaranteed to split.

    Only ASCII is considered. Splits occur between a visible character and a space or newline, and
    between a letter and a visible non-letter. When a visible character follows, they also occur on
    both sides of a newline and before a space.
    """
    codes = np.frombuffer(data + b" ", np.uint8)
    is_visible = (codes > ord(" ")) & (codes <= ord("~"))
    is_letter = ((codes | 32) >= ord("a")) & ((codes | 32) <= ord("z"))
    is_newline = codes == ord("\n")
    is_whitespace = is_newline | (codes == ord(" "))
    left = slice(None, -2)
    right = slice(1, -1)
    lookahead = slice(2, None)
    return (is_whitespace[right] & (is_visible[left] | is_visible[lookahead])) | (
        is_visible[right] & (is_newline[left] | (is_letter[left] & ~is_letter[right]))
    )


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
