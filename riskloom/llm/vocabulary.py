"""Tokenizer files, and the encoders that tasks build from them."""

import hashlib
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers

from riskloom.llm.batches import iter_texts
from riskloom.llm.word_encoding import WordEncoder, is_plain_byte_level

MAX_FILE_BYTES = 64 << 20

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}

Encoder = Callable[[str], list[int]]
BatchEncoder = Callable[[pa.ChunkedArray], Iterator[Sequence[int]]]


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file. It travels with the tasks, so executors need no copy."""

    library: str
    content: bytes

    @classmethod
    def load(cls, file: str, folder: str | None = None) -> "Vocabulary":
        """Read a ``.json`` file of tokenizers or a ``.model`` file of sentencepiece.

        A relative ``file`` lies in ``folder``, by default the one that ``TOKENIZER_DIR`` names.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "")) / file
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer file")
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is over {MAX_FILE_BYTES} bytes, too large to send to tasks"
            )
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of all that decides the ids: the file, the library and its release."""
        release = (
            tokenizers if self.library == "tokenizers" else sentencepiece
        ).__version__
        return hashlib.sha256(
            f"{self.library} {release}\n".encode() + self.content
        ).hexdigest()

    def encoder(self, *, specials_as_text: bool = False) -> Encoder:
        """A function from a whole text to its ids, with nothing added, cut off or padded.

        With ``specials_as_text``, a special token's string inside a text is ordinary text.
        """
        if self.library == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(model_proto=self.content).encode
        tokenizer = self._tokenizer()
        tokenizer.encode_special_tokens = specials_as_text
        return lambda text: tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )[0].ids

    def batch_encoder(self, *, specials_as_text: bool = False) -> BatchEncoder:
        """:meth:`encoder` for a column of texts, null as empty; often several times faster."""
        tokenizer = self._tokenizer() if self.library == "tokenizers" else None
        if tokenizer is None or not is_plain_byte_level(tokenizer):
            encode = self.encoder(specials_as_text=specials_as_text)
            return lambda texts: map(encode, iter_texts(texts))
        tokenizer.encode_special_tokens = specials_as_text
        return WordEncoder(tokenizer)

    @property
    def is_lossless(self) -> bool:
        """Whether decoding ids always gives back the very text that they came from."""
        return self.library == "tokenizers" and is_plain_byte_level(self._tokenizer())

    def decoder(self) -> Callable[[Sequence[int]], str]:
        """A function from ids to their text, for a vocabulary that :attr:`is_lossless`."""
        tokenizer = self._tokenizer()
        return lambda ids: tokenizer.decode(ids, skip_special_tokens=False)

    def _tokenizer(self) -> tokenizers.Tokenizer:
        # A task has one core, so a thread pool would only take turns with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
