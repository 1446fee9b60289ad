"""Token counts of byte-pair encodings by rank-synchronous merging of arrays.

The distinct words of some rows are held as ragged arrays of symbols. In every
round each word's pair of lowest rank is merged, in all words at once; words
without a pair that can be merged leave the arrays. What is left of a word is
its tokens, the same that merging one pair after the other gives. Texts are taken
in small slices, and the tokens of a word are kept for the slices after it.

Works for tokenizer files (JSON) with a vocabulary of at most 65,536 entries
and a split pattern that drops white space. Splitting and normalising is left
to the tokenizers library, on distinct words. Special strings in a text become
their special token, which is that library's default. Null and empty texts have
no tokens.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.lookup import GramIndex
from ledgerflow.llm.words import Texts, find_runs, hash_spans, map_texts
from ledgerflow.sources.tables import read_table

LIMIT = 2048
TOKENIZER = "word_bpe_49k.json"
#: Words are forgotten once there are more of them and their tokens than this, so memory stays bounded.
KEPT_TOKENS = 1_000_000
_NO_RANK = np.int32(2**31 - 1)
_INK = np.ones(256, dtype=bool)
_INK[[10, 32]] = False
_STOPS = np.isin(np.arange(256), list(b",.;:!?"))
_ALNUM = np.array([chr(k).isascii() and chr(k).isalnum() for k in range(256)])
#: Words that are in composed form and whose letters have one lower-case letter each.
_LATIN = re.compile("[!-~\u00a1-\u012f\u0131-\u024f]*")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass
class KnownWords:
    """Tokens of distinct words: word k, the one with the k-th smallest hash, has sizes[k] tokens from starts[k] on."""

    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray

    @classmethod
    def none(cls) -> KnownWords:
        return cls(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32))

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """The indices of the hashes, all different, that no word here has."""
        return np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))

    def add(self, hashes: np.ndarray, sizes: np.ndarray, tokens: np.ndarray) -> None:
        """Add words by ascending hash, with their tokens one after the other."""
        places = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, places, len(self.tokens) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, places, sizes)
        self.hashes = np.insert(self.hashes, places, hashes)
        self.tokens = np.concatenate([self.tokens, tokens])


class PairMerger:
    """Merges symbols of many words at once; built from the text of a tokenizer file."""

    def __init__(self, definition: str):
        self.definition = definition
        model = json.loads(definition)["model"]
        vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        if len(vocabulary) > 1 << 16:
            raise ValueError("vocabularies above 65,536 entries are not supported")
        self.inner, self.final = np.full(1024, -1, np.int32), np.full(1024, -1, np.int32)
        for symbol, number in vocabulary.items():
            if len(symbol) == 1 and ord(symbol) < 1024:
                self.inner[ord(symbol)] = number
            if symbol.endswith(suffix) and len(symbol) == len(suffix) + 1 and ord(symbol[0]) < 1024:
                self.final[ord(symbol[0])] = number
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        left, right = (np.array([vocabulary[pair[k]] for pair in pairs], np.uint32) for k in (0, 1))
        self.results = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        self.pairs = GramIndex(left << np.uint32(16) | right)
        first_use = np.full(1 << 16, len(pairs))
        for part in (left, right):
            np.minimum.at(first_use, part, np.arange(len(pairs)))
        #: Pairs whose result is in no pair of lower rank: all their places can be merged at once.
        self.at_once = first_use[self.results] > np.arange(len(pairs))

    @cached_property
    def library(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition)

    @cached_property
    def known(self) -> KnownWords:
        return KnownWords.none()

    @cached_property
    def specials(self) -> dict[str, int]:
        return {token["content"]: token["id"] for token in json.loads(self.definition)["added_tokens"]}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("library", "known", "specials")}

    def split(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of all words in order, the start of each symbol sequence, and the sequence's word.

        Words of ASCII letters alone are never split, so the library only sees the others.
        """
        plain = [k for k, word in enumerate(words) if word.isascii() and word.isalpha()]
        others = np.delete(np.arange(len(words)), plain).tolist()
        special = re.compile("|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) or "(?!)")
        parts, owners, fixed = [words[k] for k in others], others, {}
        if special.search(" ".join(parts)):
            parts, owners = [], []
        for k in others if not parts else ():
            word, at = words[k], 0
            for match in special.finditer(word):
                parts += [word[at:match.start()], ""]
                fixed[len(parts) - 1] = self.specials[match[0]]
                owners += [k, k]
                at = match.end()
            parts.append(word[at:] if at else word)
            owners.append(k)
        normal = self.library.normalizer.normalize_str
        parts = [part.lower() if part.isascii() or _LATIN.fullmatch(part) else normal(part) for part in parts]
        ends = np.cumsum([len(part) + 1 for part in parts])
        pieces = self.library.pre_tokenizer.pre_tokenize_str(" ".join(parts))
        texts = [text for text, _ in pieces] + [words[k].lower() for k in plain]
        part = np.searchsorted(ends, np.array([span[0] for _, span in pieces], np.int64), side="right")
        part = np.concatenate([part, len(parts) + np.arange(len(plain))])
        owners = np.array([*owners, *plain], np.int64)
        marks = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        sizes = np.array([len(text) for text in texts], np.int64)
        symbols = self.inner[marks]
        last = np.cumsum(sizes) - 1
        symbols[last] = self.final[marks[last]]
        starts = np.concatenate([last - sizes + 1, len(symbols) + np.arange(len(fixed))])
        sizes = np.concatenate([sizes, np.ones(len(fixed), np.int64)])
        symbols = np.concatenate([symbols, np.array(list(fixed.values()), np.int32)])
        part = np.concatenate([part, np.array(list(fixed), np.int64)])
        order = np.lexsort([part, owners[part]])
        symbols, sizes = symbols[ragged(starts[order], sizes[order])], sizes[order]
        return symbols, np.cumsum(sizes) - sizes, owners[part][order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        found = self.pairs.find(left.astype(np.uint32) << np.uint32(16) | right.astype(np.uint32))
        return np.where(found < 0, _NO_RANK, found)

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all sequences in order, and how many each sequence has."""
        counts = np.zeros(len(starts), np.int64)
        done, done_owner = [], []
        if not len(starts):
            return symbols, counts
        sequence = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(symbols))))
        ranks = np.full(len(symbols), _NO_RANK)
        ranks[:-1] = np.where(sequence[1:] == sequence[:-1], self.ranks(symbols[:-1], symbols[1:]), _NO_RANK)
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], sequence[1:] != sequence[:-1]]))
            lowest = np.minimum.reduceat(ranks, first)
            size = np.diff(np.append(first, len(symbols)))
            live = np.repeat(lowest < _NO_RANK, size)
            done.append(symbols[~live])
            done_owner.append(sequence[~live])
            symbols, sequence, ranks, lowest = symbols[live], sequence[live], ranks[live], np.repeat(lowest, size)[live]
            places = np.flatnonzero(ranks == lowest)
            if not len(places):
                break
            symbols, sequence, ranks = self._merge_at(self._apart(places, ranks, sequence), symbols, sequence, ranks)
        owner = np.concatenate(done_owner)
        np.add.at(counts, owner, 1)
        return np.concatenate(done)[np.argsort(owner, kind="stable")], counts

    def _apart(self, places: np.ndarray, ranks: np.ndarray, sequence: np.ndarray) -> np.ndarray:
        """Of the places, those that don't overlap, from the left; only the first where order matters."""
        new_run = np.concatenate([[True], np.diff(places) != 1])
        run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(places)), 0))
        first = np.concatenate([[True], np.diff(sequence[places]) != 0])
        return places[(((np.arange(len(places)) - run_start) & 1) == 0) & (self.at_once[ranks[places]] | first)]

    def _merge_at(self, places: np.ndarray, symbols: np.ndarray, sequence: np.ndarray,
                  ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        symbols[places] = self.results[ranks[places]]
        keep = np.ones(len(symbols), bool)
        keep[places + 1] = False
        places = places - np.searchsorted(places, places)
        symbols, sequence, ranks = symbols[keep], sequence[keep], ranks[keep]
        changed = np.concatenate([places, places[places > 0] - 1])
        ranks[changed] = _NO_RANK
        inside = changed[changed < len(symbols) - 1]
        inside = inside[sequence[inside] == sequence[inside + 1]]
        ranks[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        return symbols, sequence, ranks


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices starts[k], starts[k] + 1, ... (sizes[k] of them) for all k, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _word_marks(data: np.ndarray) -> np.ndarray:
    """0 for white space, else 1 or 2 in turn for each word.

    A stop after an ASCII letter or digit starts a word of its own, as no token
    spans both. That leaves far fewer distinct words.
    """
    stops = _STOPS[data]
    stops[1:] &= _ALNUM[data[:-1]]
    stops[:1] = False
    return _INK[data] * ((np.cumsum(stops, dtype=np.uint8) & np.uint8(1)) + np.uint8(1))


def word_tokens(texts: Texts, merger: PairMerger) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows and kinds of all words in order, and the tokens of each kind: all tokens, their starts and counts."""
    starts, ends = find_runs(_word_marks(texts.data), texts.offsets)
    rows = np.searchsorted(texts.offsets, starts, side="right") - 1
    hashes, first, kinds = np.unique(hash_spans(texts.data, starts, ends), return_index=True, return_inverse=True)
    if len(merger.known.hashes) + len(merger.known.tokens) > KEPT_TOKENS:
        merger.known = KnownWords.none()
    known = merger.known
    new = known.missing(hashes)
    if len(new):
        words = [texts.data[a:b].tobytes().decode() for a, b in zip(starts[first[new]], ends[first[new]], strict=True)]
        symbols, begins, owners = merger.split(words)
        tokens, counts = merger.merge(symbols, begins)
        known.add(hashes[new], np.bincount(owners, counts, len(words)).astype(np.int64), tokens)
    return rows, np.searchsorted(known.hashes, hashes)[kinds], known.tokens, known.starts, known.sizes


def token_counts(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """Per document: `n_bytes`, `n_tokens` and whether it has more than `limit` tokens."""
    with open(tokenizer, encoding="utf-8") as file:
        merger = PairMerger(file.read())

    def count(texts: Texts) -> list[np.ndarray]:
        rows, kinds, _, _, sizes = word_tokens(texts, merger)
        return [np.diff(texts.offsets), np.bincount(rows, sizes[kinds], len(texts)).astype(np.int64)]

    return (map_texts(docs, "n_bytes long, n_tokens long", count)
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all `documents`."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer_path())
