"""Token ids of whole documents, with a memory for the words that keep coming back."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

# Python splits at these, the tokenizers do not.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
# Latin text without combining marks, where lower case is Latin too and does not depend on the context.
_NOT_LATIN = re.compile("[^\x00-įı-ȹȻ-Ƚȿ-ɏ]")
# The tokenizer's own pieces of such text in lower case, none of which shares a token with another.
_PIECE = re.compile("'(?:s|t|re|ve|m|ll|d)|[a-zªµºß-öø-ʯ]+|[0-9²³¹¼-¾]|[^\\sa-zªµºß-öø-ʯ0-9²³¹¼-¾]+")
_REMEMBERED = 400_000
_JOINED = 10_000
_GROUP_CHARS = 1 << 20


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space and lower-cases, word by word.

    As no token of such a tokenizer spans white space, the ids of a text are those of its
    words in a row.  ``definition`` is the tokenizer's JSON.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.known = Tokenizer.from_str(definition), {}
        self.is_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.is_end[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        # Taken out of a text before it is split or, if so defined, after it is in lower case.
        self.added = [(token.content, token.normalized) for token in self.tokenizer.get_added_tokens_decoder().values()]

    def _has_added(self, text: str) -> bool:
        return any(token in text or normalized and token.lower() in text.lower() for token, normalized in self.added)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_pieces(self, pieces: list[str]) -> None:
        """Each piece has one word end, so many are encoded as one text."""
        for start in range(0, len(pieces), _JOINED):
            part = pieces[start : start + _JOINED]
            ids = self._encode([" ".join(part)])[0]
            ends = (4 * np.flatnonzero(self.is_end[ids]) + 4).tolist()
            data = ids.tobytes()
            self.known.update(zip(part, map(data.__getitem__, map(slice, [0, *ends], ends)), strict=True))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers; null counts as empty."""
        group, size = [], 0
        for text in texts:
            text = text or ""
            group.append(text)
            size += len(text)
            if size >= _GROUP_CHARS:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, texts: list[str]) -> Iterator[bytes]:
        parts, pieces, words = [], set(), set()
        for text in texts:
            if _NOT_SPACE.search(text) or self._has_added(text):
                parts.append(None)
            elif _NOT_LATIN.search(text):
                parts.append(text.split())
                words.update(parts[-1])
            else:
                parts.append(_PIECE.findall(text.lower()))
                pieces.update(parts[-1])
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        self._learn_pieces(list(pieces - self.known.keys()))
        new = list(words - self.known.keys())
        self.known.update(zip(new, (ids.tobytes() for ids in self._encode(new))))
        for text, part in zip(texts, parts):
            yield self._encode([text])[0].tobytes() if part is None else b"".join(map(self.known.__getitem__, part))


def tokenizer_definition(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON of a tokenizer file; ``path`` defaults to ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
