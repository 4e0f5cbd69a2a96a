"""Vectorized byte-level BPE encoding and decoding.

Each task splits a batch of texts into words, deduplicates them and stores their symbols in one flat array.
In every merge round, each word merges all occurrences of its lowest-ranked pair. Pair ranks are looked up
by binary search over the sorted merge keys. No shuffle is needed.

A merge can only be pre-empted by a lower-ranked pair within one maximum token length. Segments of a very
long word can therefore be merged in parallel, so the number of rounds barely grows with word length.
"""

import json
import os
import sys
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from celscope.errors import InputError
from celscope.llm.text import Ragged, text_as_string, with_computed_columns
from celscope.llm.word_split import split_words

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_NO_MERGE = np.iinfo(np.int32).max
_TOKEN_ID_DTYPE = "<u4"
_NUM_COMMON_PAIRS = 1 << 14


@dataclass(frozen=True)
class ByteBpe:
    """Array-backed BPE tokenizer.

    ``pair_keys`` is sorted, ``pair_ranks`` is aligned with it, and ``merged`` is indexed by rank.
    A merge is never affected by a lower-ranked pair more than ``reach`` symbols away.
    """

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    spellings: Ragged
    special_ids: dict[str, int]
    reach: int

    @classmethod
    def from_file(cls, path: str | None = None) -> "ByteBpe":
        """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
            ).read_text("utf-8")
        )
        _validate_byte_level_bpe(spec)
        vocab = spec["model"]["vocab"]
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(non_printable)
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token not in special_ids
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        return cls(
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            pair_keys=np.append(np.sort(keys), np.iinfo(np.int64).max),
            pair_ranks=np.append(np.argsort(keys), _NO_MERGE).astype(np.int32),
            merged=np.array([vocab[left + right] for left, right in pairs], np.int32),
            spellings=Ragged.unpack(
                pa.array(
                    map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
                ),
                np.uint8,
            ),
            special_ids=special_ids,
            reach=_max_token_length(pairs),
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids."""
        all_words, offsets = split_words(texts, self.special_ids)
        words = all_words.dictionary_encode()
        tokens = self._merge(self._symbols(words.dictionary)).take(
            words.indices.to_numpy()
        )
        return Ragged(tokens.values.astype(_TOKEN_ID_DTYPE), tokens.offsets[offsets])

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        token_bytes = self.spellings.take(
            np.minimum(ids.values, len(self.spellings) - 1).astype(np.int64)
        )
        texts = Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )

    def _symbols(self, words: pa.Array) -> Ragged:
        """Return each word's initial symbols: one per byte, or a single symbol for a special token."""
        word_bytes = Ragged.unpack(words, np.uint8)
        special_idx = (
            pc.index_in(words, pa.array(self.special_ids, pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        symbol_table = Ragged.of_sizes(
            np.append(
                self.byte_ids[word_bytes.values],
                np.array(list(self.special_ids.values()), np.int32),
            ),
            np.append(word_bytes.sizes, np.ones(len(self.special_ids), int)),
        )
        return symbol_table.take(
            np.where(special_idx < 0, np.arange(len(words)), len(words) + special_idx)
        )

    def _merge(self, words: Ragged) -> Ragged:
        """Run merge rounds until no mergeable pairs remain, removing finished words from the working array."""
        symbols = words.values.copy()
        word_ids = words.rows.astype(np.int32)
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            merge_idx = self._due(ranks, word_ids)
            is_merging = np.zeros(len(words), bool)
            is_merging[word_ids[merge_idx]] = True
            is_active = is_merging[word_ids]
            finished_idx = np.flatnonzero(~is_active)
            finished.append((symbols[finished_idx], word_ids[finished_idx]))
            symbols[merge_idx] = self.merged[ranks[merge_idx]]
            is_active[merge_idx + 1] = False
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            word_ids = word_ids[active_idx]
            ranks = ranks[active_idx]
            stale_idx = np.flatnonzero(ranks < 0)
            ranks[stale_idx] = self._ranks(symbols, word_ids, stale_idx)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        return Ragged.of_sizes(
            symbols[np.argsort(word_ids, kind="stable")],
            np.bincount(word_ids, minlength=len(words)),
        )

    def _due(self, ranks: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the positions to merge this round: those of the lowest-ranked pair in each word.

        Long words are split into segments, each using the minimum rank over itself and its two neighbours.
        """
        is_word_start = np.append(True, word_ids[1:] != word_ids[:-1])
        is_segment_start = is_word_start.copy()
        is_segment_start[:: self.reach] = True
        starts = np.flatnonzero(is_segment_start)
        min_ranks = np.minimum.reduceat(ranks, starts)
        continuation_idx = np.flatnonzero(~is_word_start[starts])
        adjacent_min = np.minimum(
            min_ranks[continuation_idx - 1], min_ranks[continuation_idx]
        )
        min_ranks[continuation_idx] = adjacent_min
        min_ranks[continuation_idx - 1] = np.minimum(
            min_ranks[continuation_idx - 1], adjacent_min
        )
        is_min_rank = ranks == np.repeat(min_ranks, np.diff(starts, append=len(ranks)))
        return _drop_overlapping_merges(
            np.flatnonzero(is_min_rank & (ranks != _NO_MERGE)), ranks
        )

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position, looking up each distinct pair once."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        pair_codes, keys = pd.factorize(
            symbols[positions].astype(np.int64) << 32 | symbols[next_positions],
            size_hint=_NUM_COMMON_PAIRS,
        )
        key_idx = np.searchsorted(self.pair_keys, keys)
        ranks = np.where(
            self.pair_keys[key_idx] == keys, self.pair_ranks[key_idx], _NO_MERGE
        )
        return np.where(
            (word_ids[positions] == word_ids[next_positions])
            & (next_positions > positions),
            ranks[pair_codes],
            _NO_MERGE,
        )


def encode_texts(
    docs: DataFrame, tokenizer: ByteBpe, packed: bool = False, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``token_ids`` and ``n_tokens`` columns.

    The ids are an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    ``round_trip`` also adds a ``decoded`` column. Null text has no tokens. Special token strings in the
    text are encoded as those tokens, but none are inserted. Each row is encoded independently.
    """

    def encode(texts):
        ids = tokenizer.encode(texts)
        return [
            ids.pack() if packed else ids.lists(),
            ids.sizes,
            *([tokenizer.decode(ids)] if round_trip else []),
        ]

    schema = (
        f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
        + ", decoded string" * round_trip
    )
    return with_computed_columns(docs, text_as_string(docs), encode, schema)


def decode_tokens(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add a ``decoded`` column from array or packed ``token_ids``. Null values and null ids decode to empty text."""
    packed = isinstance(df.schema["token_ids"].dataType, BinaryType)

    def decode(token_ids):
        if packed:
            return [tokenizer.decode(Ragged.unpack(token_ids, _TOKEN_ID_DTYPE))]
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy().astype(np.uint64)
        return [
            tokenizer.decode(
                Ragged.of_sizes(
                    flat_ids, token_ids.value_lengths().fill_null(0).to_numpy()
                )
            )
        ]

    return with_computed_columns(df, df["token_ids"], decode, "decoded string")


def _drop_overlapping_merges(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other position, from the left, in each run of overlapping pairs such as ``aaaa``.

    If the run of equal pairs starts before its first candidate position, defer it until that prefix is merged.
    """
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) == 1, 0, positions)
    )
    return positions[
        ((positions - run_starts) % 2 == 0)
        & (ranks[run_starts - 1] != ranks[run_starts])
    ]


def _max_token_length(pairs: list[list[str]]) -> int:
    """Return the longest token's length, or ``sys.maxsize`` if a merge ranks before one that produces its input."""
    token_ranks = {left + right: rank for rank, (left, right) in enumerate(pairs)}
    is_ordered = all(
        token_ranks.get(part, -1) < rank
        for rank, pair in enumerate(pairs)
        for part in pair
    )
    return max(map(len, token_ranks), default=1) if is_ordered else sys.maxsize


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise InputError(
            "only byte-level BPE without normalisation, affixes or dropout is supported"
        )
