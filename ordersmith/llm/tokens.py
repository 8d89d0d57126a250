"""Token ids of whole texts with a byte-level BPE tokenizer file.

A byte-level BPE with this split pattern never joins characters across a
single space or line break between two words.  A text's ids are therefore the
ids of its words, one after the other, and most words have been seen before.
``WordEncoder`` keeps the ids of known words and asks the tokenizer for the
new ones only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from threading import Timer

import numpy as np
from tokenizers import Tokenizer


#: New words that the tokenizer is asked for in one call.
WORDS_AT_ONCE = 10_000


class Numbered(dict):
    """Numbers texts in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _edged(word: str) -> bool:
    """Whether white space begins or ends the word, other than a first line break."""
    body = word[1:] if word[:1] == "\n" else word
    return not body or body[0].isspace() or body[-1].isspace()


class WordEncoder:
    """Encodes texts to ``uint32`` ids, the same as the tokenizer gives for the whole text.

    ``most_words`` bounds the memory for known words; beyond it the encoder forgets
    those it has met only once, which costs time but changes no result.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 300_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.id_bytes[number] = len(token)  # a byte-level token has one character per byte
        self.most_words = most_words
        self.words = Numbered()
        self.ids = np.empty(0, np.uint32)
        self.start = np.empty(0, np.int64)
        self.length = np.empty(0, np.int64)
        self.uses = np.empty(0, np.int64)

    def _forget_rare(self) -> None:
        """Keep words met more than once, at most half of ``most_words``, the most used first."""
        kept = np.flatnonzero((self.uses > 1) & (self.length > 0))
        kept = np.sort(kept[np.argsort(-self.uses[kept], kind="stable")[:self.most_words // 2]])
        known = list(self.words)
        self.words = Numbered((known[k], number) for number, k in enumerate(kept.tolist()))
        self.ids = self._joined(kept)
        self.length = self.length[kept]
        self.start = np.cumsum(self.length) - self.length
        self.uses = self.uses[kept]

    def _joined(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of the numbered words, one after the other."""
        length = self.length[numbers]
        ends = np.cumsum(length)
        shift = np.repeat(self.start[numbers] - ends + length, length)
        return self.ids[shift + np.arange(len(shift))]

    def _encode_whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self) -> None:
        """Fetch the ids of the words numbered since the last call.

        New words are encoded together, some ten thousand at a time, as the tokenizer takes several hundred
        bytes for each character it is given.  Each id stands for a known number of bytes, which
        shows where the words begin.  White space at a word's edge belongs to a longer run of white
        space, which the tokenizer splits by other rules.  Such words get
        length -1, and their texts are encoded whole.
        """
        new = list(islice(self.words, len(self.start), None))
        if not new:
            return
        edged = np.array([_edged(word) for word in new])
        plain = ["" if odd else word if word[0] == "\n" else f" {word}" for odd, word in zip(edged, new, strict=True)]
        ids = np.concatenate([
            self._encode_whole("".join(plain[k:k + WORDS_AT_ONCE])) for k in range(0, len(plain), WORDS_AT_ONCE)
        ])
        after = np.cumsum(np.fromiter((len(word.encode()) for word in plain), np.int64, len(plain)))
        ends = np.searchsorted(np.cumsum(self.id_bytes[ids]), after, side="right")
        starts = np.concatenate([[0], ends[:-1]])
        self.start = np.concatenate([self.start, len(self.ids) + starts])
        self.length = np.concatenate([self.length, np.where(edged, -1, ends - starts)])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        if len(self.words) > self.most_words:
            self._forget_rare()
        # Every text is encoded as if after a line break, whose own single id is cut off again.
        split = [f"\n{text}".replace("\n", " \n").split(" ") for text in texts]
        numbers = [np.fromiter(map(self.words.__getitem__, words[1:]), np.int64, len(words) - 1) for words in split]
        self._learn()
        if numbers:
            uses = np.bincount(np.concatenate(numbers), minlength=len(self.words))
            uses[:len(self.uses)] += self.uses
            self.uses = uses
        for text, number in zip(texts, numbers, strict=True):
            yield self._encode_whole(text) if self.length[number].min() < 0 else self._joined(number)[1:]


_ENCODERS: dict[int, WordEncoder] = {}
_TIMERS: list[Timer] = []
#: Seconds without use after which a worker gives its encoder's memory back.
IDLE_SECONDS = 10.0


def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, so that its known words serve all tasks that follow each other.

    Workers outlive the stage that needs the encoder, so it is freed once nobody has asked for it for a while.
    """
    while _TIMERS:
        _TIMERS.pop().cancel()
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(tokenizer_json)
    encoder = _ENCODERS[key]
    timer = Timer(IDLE_SECONDS, _ENCODERS.clear)
    timer.daemon = True
    timer.start()
    _TIMERS.append(timer)
    return encoder


def encode_rows(
    tokenizer_json: str, ids: list, texts: list[str | None], end_id: int, most_chars: int = 1_000_000
) -> Iterator[tuple[object, np.ndarray]]:
    """(id, token ids with ``end_id`` appended) per row; null text counts as empty.

    Texts are encoded in groups of about ``most_chars`` characters to bound memory.
    """
    end = np.array([end_id], np.uint32)
    first, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= most_chars or k == len(texts) - 1:
            group = [text or "" for text in texts[first:k + 1]]
            for key, found in zip(ids[first:k + 1], shared_encoder(tokenizer_json).encode(group), strict=True):
                yield key, np.concatenate([found, end])
            first, size = k + 1, 0
