"""Token ids of whole texts, as the tokenizers library gives them."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from talentgrid.llm.words import groups, numbered_words

#: Words whose ids a worker remembers; when it would know more, it forgets those that came up only once.
REMEMBERED_WORDS = 1_000_000
#: The library returns far more than the ids of a text, so it gets only about so many words or bytes at a time.
WORDS_AT_ONCE, TEXT_BYTES = 2_000, 1_000_000


class WordEncoder:
    """Encodes each different word once.

    For tokenizers that drop white space and never join characters across it, so
    that a text's ids are those of its words in order.  Words of ASCII letters need no
    normalising or splitting once they are in lower case and go straight to the
    library's model if that gives the same ids for a few trial words.

    Words and their ids (32-bit numbers, as bytes) are kept in Arrow arrays, so only
    new words become Python objects.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.vocabulary = max(self.tokenizer.get_vocab().values()) + 1
        self.direct = all(self._model_ids(w.lower()) == self._ids([w])[0].tolist() for w in ("a", "the", "The", "zqxjkv", "INTERNATIONALIZATION"))
        self.slots, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())
        self.again = np.zeros(0, bool)  # whether a word came up in a later group of texts, too

    def _model_ids(self, word: str) -> list[int]:
        return [t.id for t in self.model.tokenize(word)]

    def _ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and how many each has, from encoding them as one text."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        begins = np.cumsum([0, *(len(w) + 1 for w in words)])
        at = np.fromiter((begin for begin, _ in found.offsets), np.int64, len(found))
        return np.array(found.ids, np.uint32), np.bincount(np.searchsorted(begins, at, side="right") - 1, minlength=len(words))

    def _learn(self, plain: pa.Array, others: pa.Array) -> None:
        """Remember new words: those of ASCII letters, then the others."""
        found = [self._model_ids(w) for w in pc.ascii_lower(plain).to_pylist()]
        parts = [(np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found)))]
        parts += [self._ids(others[i : i + WORDS_AT_ONCE].to_pylist()) for i in range(0, len(others), WORDS_AT_ONCE)]
        ids, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
        offsets = np.r_[0, np.cumsum(counts)] * ids.itemsize
        self.ids = pa.concat_arrays([self.ids, pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])])
        self.slots = pa.concat_arrays([self.slots, plain, others])
        self.again = np.concatenate([self.again, np.zeros(len(counts), bool)])

    def _forget(self) -> None:
        """Keep only words that came up again, or none if these alone fill half of the room."""
        keep = self.again if 2 * self.again.sum() <= REMEMBERED_WORDS else np.zeros(len(self.again), bool)
        self.slots, self.ids = self.slots.filter(pa.array(keep)), self.ids.filter(pa.array(keep))
        self.again = np.zeros(len(self.slots), bool)

    def _known(self, words: pa.Array) -> np.ndarray:
        """Where the ids of these different words stand, -1 for new ones."""
        place = pc.index_in(self.slots, value_set=words)
        slot = np.full(len(words), -1)
        slot[place.drop_null().to_numpy()] = np.flatnonzero(place.is_valid())
        return slot

    def _slots(self, words: pa.Array) -> np.ndarray:
        """Where the ids of these different words stand; new words are learned."""
        slot = self._known(words)
        if len(self.slots) + np.count_nonzero(slot < 0) > REMEMBERED_WORDS and len(self.slots):
            self._forget()
            slot = self._known(words)
        self.again[slot[slot >= 0]] = True
        plain = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False) & self.direct
        new = [np.flatnonzero((slot < 0) & kind) for kind in (plain, ~plain)]
        slot[np.concatenate(new)] = len(self.slots) + np.arange(sum(map(len, new)))
        self._learn(*(words.take(pa.array(n)) for n in new))
        return slot

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and how many each has.  A group of texts should be small."""
        # A mark after a letter or digit is a token of its own; apart from the word, it makes fewer words differ.
        apart = pc.replace_substring_regex(texts, r"([\p{L}\p{N}])([.,!?;:]+[\t-\r ])", r"\1 \2")
        codes, counts, words = numbered_words(apart)
        slots = self._slots(words.cast(pa.string()))
        found = self.ids.take(pa.array(slots[codes]))
        ends = np.r_[0, np.cumsum(pc.binary_length(found).to_numpy())] // 4
        ids = np.frombuffer(found.buffers()[2], np.uint32, ends[-1]) if ends[-1] else np.zeros(0, np.uint32)
        return ids, np.diff(ends[np.r_[0, np.cumsum(counts)]])


class TextEncoder:
    """Encodes whole texts; right for every tokenizer of the tokenizers or sentencepiece library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.vocabulary = model.get_piece_size()
            self._ids = lambda texts: model.encode(texts, num_threads=1)
        else:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            self.vocabulary = max(tokenizer.get_vocab().values()) + 1
            self._ids = lambda texts: [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [ids for part in groups(texts, TEXT_BYTES) for ids in self._ids(part.to_pylist())]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, counts.sum()), counts


@lru_cache(maxsize=2)
def encoder(path: str, by_word: bool):
    """The worker's encoder for a tokenizer file, kept between batches and tasks."""
    return WordEncoder(path) if by_word else TextEncoder(path)


def encoded_groups(texts: pa.Array, path: str, by_word: bool, end_id: int | None = None):
    """For consecutive groups of ``texts`` (null: empty): their ids in a row and each text's number of ids.

    With ``end_id``, every text ends with that id.
    """
    for group in groups(texts):
        ids, counts = encoder(path, by_word).encode(group)
        if end_id is not None:
            ids = np.insert(ids, np.cumsum(counts), end_id)
            counts = counts + 1
        yield ids, counts

