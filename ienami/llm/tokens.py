"""Tokenising many texts inside a task, with a `tokenizers` definition."""

import os
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ienami.llm.ragged import (
    lengths_to_offsets,
    from_binary,
    from_list_array,
    to_binary,
)
from ienami.llm.words import iter_chunks, split_words

# A task remembers the ids of so many words. Others are tokenised again in each portion that has them.
REMEMBERED_WORDS = 1_000_000
# Signs that start a new piece when they follow a letter.
PUNCTUATION = b"!#$%&*,.:;?"

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


class TextEncoder:
    """Tokenises each text as a whole, on the task's one core."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        lists = []
        for part in iter_chunks([pa.record_batch({"text": texts})], 1 << 16):
            encodings = self.tokenizer.encode_batch_fast(
                part["text"].to_pylist(), add_special_tokens=False
            )
            lists.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return from_list_array(pa.chunked_array(lists, _TOKEN_IDS_TYPE))


class WordEncoder(TextEncoder):
    """Tokenises each distinct word once.

    The ids are those of the whole text if the tokenizer splits at white space and drops it, and keeps a run of
    letters together and apart from the punctuation after it.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], _TOKEN_IDS_TYPE)
        self.merge = self.tokenizer.model.tokenize
        # Latin letters are normalised one by one, so a word of those alone can go straight to the merges.
        self.spelling = {
            code: self._prepared(chr(code))
            for code in range(0x100)
            if chr(code).isalpha()
        }
        self.letters = frozenset(map(chr, self.spelling))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        words = split_words(_detach_punctuation(texts))
        entries = np.array(pc.index_in(words.vocabulary, self.words).fill_null(-1))
        new = np.flatnonzero(entries < 0)
        entries[new] = len(self.words) + np.arange(len(new))
        new_words = words.vocabulary.take(new)
        new_ids = (
            pa.array(part, _TOKEN_IDS_TYPE)
            for part in batched(map(self._of_word, new_words.to_pylist()), 500)
        )
        known = pa.concat_arrays([self.ids, *new_ids])
        if len(known) <= REMEMBERED_WORDS:
            self.words, self.ids = pa.concat_arrays([self.words, new_words]), known
        ids, per_word = from_list_array(known.take(entries[words.numbers]))
        return ids, np.diff(
            lengths_to_offsets(per_word)[lengths_to_offsets(words.lengths)]
        )

    def _of_word(self, word: str) -> list[int]:
        if self.letters.issuperset(word):
            return [token.id for token in self.merge(word.translate(self.spelling))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _prepared(self, letter: str) -> str:
        normalised = (
            self.tokenizer.normalizer.normalize_str(letter)
            if self.tokenizer.normalizer
            else letter
        )
        return "".join(
            piece
            for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        )


def _detach_punctuation(texts: pa.Array) -> pa.Array:
    """Put a space between an ASCII letter and punctuation, so that "end" and "end." need not both be tokenised."""
    data, edges = from_binary(texts)
    signs = np.flatnonzero(np.isin(np.arange(256), list(PUNCTUATION))[data[1:]]) + 1
    before = data[signs - 1] | 32
    cuts = signs[(before >= ord("a")) & (before <= ord("z"))]
    return to_binary(
        np.insert(data, cuts, 32), edges + np.searchsorted(cuts, edges)
    ).view(pa.string())
