"""Encode a batch of texts, tokenizing each distinct word only once.

A byte-level tokenizer never merges a word with the following space or punctuation. Texts can be
split there without changing any token ids, and most words in a large batch are duplicates.
"""

import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

_TEXT_BATCH_SIZE = 256
_WORDS_PER_CALL = 64
_PUNCTUATION = ".,;:!?\n"
_MAX_WHITESPACE_CODE_POINT = 0x3000


def is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check that tokens preserve the text's bytes and never span a word and the following space."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class WordEncoder:
    """Batch encoder that deduplicates words and yields the same ids as encoding each full text.

    The tokenizer must satisfy :func:`is_plain_byte_level`.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int32)
        self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())

        self._may_end_white_space = np.zeros((256, 256), bool)
        for char in filter(
            str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))
        ):
            *leading_bytes, last_byte = char.encode()
            self._may_end_white_space[
                leading_bytes[-1] if leading_bytes else slice(None), last_byte
            ] = True

        # Splitting inside an added token would prevent the tokenizer from matching it.
        added_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._is_mark = bytes(
            chr(c) in _PUNCTUATION and chr(c) not in added_chars for c in range(256)
        )
        self._is_letter = np.array([chr(c) in string.ascii_letters for c in range(256)])

    def __call__(self, texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield each text's token ids, treating null as empty. All batches share one dictionary."""
        if not len(texts):
            return
        batches = (
            chunk.slice(start, _TEXT_BATCH_SIZE)
            for chunk in texts.chunks
            for start in range(0, len(chunk), _TEXT_BATCH_SIZE)
        )
        words, boundaries_by_batch = zip(*map(self._words, batches))
        dict_encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        del words
        ids_by_word = self._ids_of_words(dict_encoded.dictionary)
        word_offset = 0
        for text_boundaries in boundaries_by_batch:
            ids = ids_by_word.take(
                dict_encoded.indices.slice(word_offset, text_boundaries[-1])
            )
            yield from np.split(
                ids.values.to_numpy(), ids.offsets.to_numpy()[text_boundaries[1:-1]]
            )
            word_offset += text_boundaries[-1]

    def _words(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """Split ``texts`` and return all words along with the word indices of text boundaries."""
        data, text_offsets = _get_bytes_and_offsets(
            texts.fill_null("").cast(pa.string())
        )
        is_boundary = self._word_ends(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return _build_string_array(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def _ids_of_words(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each word.

        Words are concatenated into chunks only where the tokenizer would split them again, and
        the resulting tokens are mapped back to words by byte length.
        """
        data, offsets = _get_bytes_and_offsets(words)
        is_chunk_boundary = ~self._word_ends(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        encodings = (
            self._tokenizer.encode_batch_fast(
                [chunk.as_py()], add_special_tokens=False
            )[0]
            for chunk in _build_string_array(data, offsets[is_chunk_boundary])
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        token_ends = np.cumsum(self._token_bytes[ids], dtype=np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, offsets, side="right"), ids
        )

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Return a word boundary mask over all byte offsets, including the end offset.

        A boundary is a space following non-whitespace, or punctuation following a letter.
        """
        space_offsets = np.flatnonzero(data[2:] == ord(" ")) + 2
        is_word_end = np.zeros(len(data) + 1, bool)
        is_word_end[space_offsets] = ~self._may_end_white_space[
            data[space_offsets - 2], data[space_offsets - 1]
        ]
        punct_offsets = (
            np.flatnonzero(
                np.frombuffer(data[1:].tobytes().translate(self._is_mark), bool)
            )
            + 1
        )
        is_word_end[punct_offsets] = self._is_letter[data[punct_offsets - 1]]
        return is_word_end


def _get_bytes_and_offsets(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the zero-based offsets of their boundaries."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )
