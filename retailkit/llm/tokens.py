"""Token ids of whole texts by a given public tokenizer.

Invented and rare words make byte-pair encoding slow, and most words repeat.
Where a tokenizer drops white space, every stretch between white space can be
encoded by itself; then a batch's distinct stretches are encoded once, and the
ids of the texts are put together from them.  Other tokenizers get whole texts.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

ID = np.dtype("<u4")  # how ids are stored: little-endian unsigned 32-bit numbers
CACHED = 600_000  # encoded stretches that a Python process keeps, unless told otherwise
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ž"
_LATIN = re.compile(f"[{LATIN}]+")


class TextEncoder:
    """Encodes batches of texts; ``definition`` is the content of a tokenizer's JSON file.

    Up to ``cached`` encoded stretches are kept, at about 160 bytes each.
    """

    def __init__(self, definition: str, cached: int = CACHED):
        self.cached = cached
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache: dict[str, bytes] = {}
        probes = ["Words", "one, two", "a \n b", "Été x."]
        self.by_word = all(self._whole(p) == b"".join(map(self._whole, p.split())) for p in probes) and self._whole(" ") == b""
        self.signs = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.plain = self.by_word and all(self._letters(p.lower()) == self._whole(p) for p in ("Probe", "Été", "straße", "incomprehensible"))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()

    def _letters(self, word: str) -> bytes:
        """A lower-case word of Latin letters, without the normalising and splitting that it does not need."""
        signs = word if word.isascii() else self.signs.pre_tokenize_str(word)[0][0]
        return array("I", [t.id for t in self.tokenizer.model.tokenize(signs)]).tobytes()

    def _stretch(self, word: str) -> bytes:
        """Ids of a stretch between white space; each is encoded once while the cache has room."""
        if self.plain and _LATIN.fullmatch(word):
            lower = word.lower()
            ids = self._letters(word) if lower == word else self.cache.get(lower) or self._stretch(lower)
        else:
            ids = self._whole(word)
        if len(self.cache) >= self.cached:
            self.cache.clear()
        self.cache[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each text has."""
        if not len(texts):
            return np.zeros(0, ID), np.zeros(0, np.int64)
        if not self.by_word:
            parts = [self._whole(t) for t in texts.to_pylist()]
            return np.frombuffer(b"".join(parts), ID), np.array([len(p) // ID.itemsize for p in parts])
        if self.plain:  # fewer distinct stretches: A-Z in lower case, and a sign at the end of such a word by itself
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), f"([{LATIN}])([.,])([\\t-\\r ]|$)", r"\1 \2\3")
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        known = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        parts = [self._stretch(w) if ids is None else ids for w, ids in zip(known, map(self.cache.get, known))]
        parts = pa.array(parts, pa.binary())
        placed = parts.take(words.indices)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(placed).to_numpy() // ID.itemsize, dtype=np.int64)])
        ids = np.frombuffer(placed.buffers()[2] or b"", ID, ends[-1])
        until = ends[np.cumsum(pc.list_value_length(split).to_numpy())]
        return ids, np.diff(until, prepend=0)


@lru_cache(maxsize=2)
def encoder(definition: str, cached: int = CACHED) -> TextEncoder:
    """One encoder, with its cache, for all tasks that a Python process runs."""
    return TextEncoder(definition, cached)


def slices(texts: pa.Array, most_bytes: int = 8 << 20):
    """Bounds of runs of texts of about ``most_bytes`` together; a longer text is a run of its own."""
    run = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // most_bytes
    cuts = np.flatnonzero(np.diff(run)) + 1
    return zip([0, *cuts], [*cuts, len(texts)]) if len(texts) else ()
