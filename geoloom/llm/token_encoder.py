"""Text encoding with the ``tokenizers`` library, cached so each distinct word is encoded once."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from geoloom.llm.arrays import sizes_to_offsets
from geoloom.llm.text import from_bytes, to_bytes
from geoloom.llm.word_memo import WordCache

_IDS_TYPE = pa.large_list(pa.uint32())
_WORDS_PER_CALL = 2_000


def _make_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_SPACE = _make_byte_mask(b" \n")
_IS_PUNCTUATION = _make_byte_mask(b"!#$%&*,.:;?")
_IS_LETTER = _make_byte_mask(bytes(byte for byte in range(128) if chr(byte).isalpha()))


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words and
    each distinct word is encoded once. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = _splits_at_word_ends(self._tokenizer)
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts are treated as empty."""
        if not self.by_word:
            text_list = texts.fill_null("").to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                text_list, add_special_tokens=False
            )
            ids = pa.array([encoding.ids for encoding in encodings], _IDS_TYPE)
            return ids.values.to_numpy(), ids.offsets.to_numpy()

        data, text_offsets = to_bytes(texts)
        is_boundary = find_word_ends(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries).dictionary_encode()
        ids = self._memo.look_up(words.dictionary.cast(pa.large_string())).take(
            words.indices
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        return pa.concat_arrays(
            [pa.array([], _IDS_TYPE), *map(self._encode_together, batches)]
        )

    def _encode_together(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(encoding.word_ids, minlength=len(words))
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(counts), pa.array(encoding.ids, pa.uint32())
        )


def find_word_ends(data: np.ndarray) -> np.ndarray:
    """Flag offsets where whitespace follows a visible character or punctuation follows a letter."""
    is_end = np.zeros(len(data) + 3, bool)
    before, after = data[:-1], data[1:]
    is_end[1 : len(data)] = (
        _IS_SPACE[after] & (before > 0x20) | _IS_PUNCTUATION[after] & _IS_LETTER[before]
    )
    # In UTF-8, all non-ASCII whitespace has the lead byte C2 (two bytes) or E1 to E3 (three bytes).
    is_end[np.flatnonzero(data == 0xC2) + 2] = False
    is_end[np.flatnonzero((data >= 0xE1) & (data <= 0xE3)) + 3] = False
    return is_end[: len(data) + 1]


def _splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    spans_words = (
        token.rstrip
        or token.single_word
        or token.content[0].isspace()
        or find_word_ends(np.frombuffer(token.content.encode(), np.uint8)).any()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(spans_words)
    )
