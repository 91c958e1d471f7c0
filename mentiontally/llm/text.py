"""Words and token ids of whole Arrow columns of text."""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a tokenizer keeps; past this it starts anew, so that a worker's memory is bounded.
CACHED_WORDS = 600_000


def white_space_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, and where each text's words start.

    The second result has one entry more than there are texts. A null text
    has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    words = lists.flatten()
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), out=starts[1:])
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    if not full.all():
        before = np.concatenate([[0], np.cumsum(full)])
        words, starts = words.filter(pa.array(full)), before[starts]
    return words, starts


def gathered(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[start : start + length]`` one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


#: Stands for the end of a word in the vocabulary of ``_latin_words``.
_END = "\x01"
_SUFFIX = "</w>"
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"


def _latin_words(tokenizer):
    """A faster encoder of the same vocabulary for lower-case words of letters, or None.

    It fits byte-pair files that lower the case, mark word ends and number
    their tokens in the order of the merges.
    """
    import tiktoken

    model = json.loads(tokenizer.to_str())["model"]
    merges = model.get("merges") or []
    vocabulary = model.get("vocab", {})
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    order = [vocabulary["".join(m)] for m in merges]
    if model.get("end_of_word_suffix") != _SUFFIX or order != sorted(order) or tokenizer.encode("Ab").ids != tokenizer.encode("ab").ids:
        return None
    # Byte-level vocabularies write printable bytes as themselves, the others as characters from 256 on.
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (32, 160, 173)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    ranks = {}
    for token, rank in vocabulary.items():
        if token not in special:
            word = token.removesuffix(_SUFFIX)
            ranks[bytes(byte[c] for c in word) + _END.encode() * (word != token)] = rank
    return tiktoken.Encoding("words", pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={})


def looked_up(words: pa.Array, known, learn) -> np.ndarray:
    """Places of distinct words in the array ``known()``, after ``learn`` has appended those it lacks."""
    before = known()
    at = pc.index_in(words, before)
    lacks = at.is_null()
    new = words.filter(lacks)
    at = at.fill_null(0).to_numpy().copy()
    if len(new):
        learn(new)
        at[lacks.to_numpy(zero_copy_only=False)] = len(before) + pc.index_in(new, known().slice(len(before))).to_numpy()
    return at


class WordTokenizer:
    """Token ids of whole texts by a tokenizer file, encoding each distinct word once.

    The ids equal those of encoding each text as a whole for tokenizers that
    drop white space before they split words, so that no token depends on
    what stands across it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self.plain = _latin_words(self.tokenizer)
        if self.plain:
            self.ends_word = np.zeros(self.vocabulary_size, bool)
            self.ends_word[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(_SUFFIX)]] = True
        self._clear()

    def _clear(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.flat = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _learn(self, words: pa.Array) -> None:
        if self.plain:
            latin = pc.match_substring_regex(words, _LATIN_WORD)
            plain, words = words.filter(latin), words.filter(pc.invert(latin))
            marked = pc.match_substring_regex(plain, "[.,]$").to_numpy(zero_copy_only=False)
            pieces = pc.replace_substring_regex(pc.utf8_lower(plain), "([.,])$", f"{_END}\\1")
            coded = np.array(self.plain.encode_ordinary(_END.join([*pieces.to_pylist(), ""])), np.int32)
            ends = np.flatnonzero(self.ends_word[coded])[np.cumsum(1 + marked) - 1] + 1
            self._keep(plain, coded, np.diff(ends, prepend=0))
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        self._keep(words, np.fromiter((i for x in ids for i in x), np.int32), np.fromiter(map(len, ids), np.int64))

    def _keep(self, words: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known = pa.concat_arrays([self.known, words])
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.flat = np.concatenate([self.flat, ids])

    def _placed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, starts = white_space_words(texts)
        coded = words.dictionary_encode()
        if len(self.known) > CACHED_WORDS:
            self._clear()
        return looked_up(coded.dictionary, lambda: self.known, self._learn)[coded.indices.to_numpy()], starts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's ids start (one entry more than texts)."""
        at, starts = self._placed(texts)
        lengths = self.lengths[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return gathered(self.flat, self.starts[at], lengths), ends[starts]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        at, starts = self._placed(texts)
        ends = np.concatenate([[0], np.cumsum(self.lengths[at])])
        return np.diff(ends[starts])


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and Python worker."""
    return WordTokenizer(path)


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
