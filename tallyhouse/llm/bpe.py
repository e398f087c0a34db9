"""Byte-level BPE encoding and decoding using vectorized NumPy merge passes.

Text is processed in batches of a few megabytes, with each batch's distinct words stored in one flat
symbol array. Each pass finds every word's lowest-ranked pair by binary search over the sorted pair
keys and merges all its occurrences in that word. In very long words, pairs too far apart to affect
each other are merged in the same pass. No shuffle is required.
"""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    expand_ranges,
    find_runs,
)
from tallyhouse.llm.columns import (
    clean_text,
    to_struct_array,
    batched_udf,
    with_struct_fields,
)
from tallyhouse.llm.texts import Texts, to_list_array

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Contraction suffixes that byte-level tokenizers split off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_NO_MERGE = np.iinfo(np.int32).max


def encode(
    docs: DataFrame, tokenizer: "BytePairTokenizer", verify: bool = False
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding or replacing ``token_ids`` and ``n_tokens``.

    Special tokens are not added, but are recognized when they appear in the text. Null and empty
    texts produce no tokens. Rows are encoded independently, regardless of their other columns, so
    duplicates are preserved and empty input gives empty output. Each task holds a few megabytes of
    text in memory at a time, or a single larger document.

    With ``verify``, the same task also decodes the ids and adds a ``round_trips`` column indicating
    whether the result matches the text.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        verify_fields = (
            {"round_trips": pc.equal(tokenizer.decode(ids), texts)} if verify else {}
        )
        return to_struct_array(
            token_ids=ids,
            n_tokens=ids.value_lengths().cast(pa.int64()),
            **verify_fields,
        )

    schema = "token_ids array<int>, n_tokens long" + ", round_trips boolean" * verify
    return with_struct_fields(
        docs, batched_udf(encode_batch, schema, portion=2 << 20)(clean_text())
    )


def decode(token_ids: Column, tokenizer: "BytePairTokenizer") -> Column:
    """Decode token ids to text. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
    return batched_udf(tokenizer.decode, "string")(token_ids)


@dataclass(frozen=True)
class BytePairTokenizer:
    """A byte-level BPE tokenizer with its vocabulary and merges stored as flat arrays."""

    spellings: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    special_ids: dict[bytes, int]
    kinds: np.ndarray
    # Maximum distance, in symbols, at which one merge can affect another.
    reach: int

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Read a file of the tokenizers library; by default byte_bpe_50k.json in TOKENIZER_DIR."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
        config = json.loads(file.read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        byte_decoder = _unicode_to_bytes()
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(byte_decoder.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in special_ids.items()}
        vocab_size = max(id_to_bytes) + 1
        merges = config["model"]["merges"]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        keys = np.array(
            [vocab[left] * vocab_size + vocab[right] for left, right in merges]
            + [vocab_size**2]
        )
        order = np.argsort(keys)
        return cls(
            spellings=pa.array(
                [id_to_bytes.get(token_id, b"") for token_id in range(vocab_size)]
            ),
            byte_ids=np.array(
                [vocab[char] for char in sorted(byte_decoder, key=byte_decoder.get)],
                np.int32,
            ),
            pair_keys=keys[order],
            pair_ranks=order.astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            special_ids=special_ids,
            kinds=_build_char_class_table(),
            reach=_max_token_length(merges),
        )

    def encode(self, column: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        texts = Texts.of(column)
        boundaries = self._word_borders(texts)
        words = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        tokens = self._merge(words.dictionary).take(words.indices)
        offsets = tokens.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)]
        return to_list_array(tokens.values, offsets)

    def decode(self, column: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = column.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        token_bytes = Texts.of(self.spellings.take(valid_ids))
        row_offsets = sizes_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        row_bytes = (
            Texts(token_bytes.data, token_bytes.offsets[row_offsets])
            .to_arrow()
            .to_pylist()
        )
        return pa.array(
            [text.decode(errors="replace") for text in row_bytes], pa.string()
        )

    def _word_borders(self, texts: Texts) -> np.ndarray:
        """Pre-tokenize the texts and return the byte offsets of the word boundaries.

        Tokens never cross these boundaries. A word is a run of letters, of digits or of other
        symbols, with an optional leading space; a run of whitespace, excluding its last character
        if a word follows; a contraction; or a special token.
        """
        data = texts.data
        char_classes = self._kinds_of_bytes(texts)
        special_starts, special_ends = self._find_special_tokens(texts)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[
            np.concatenate([texts.offsets, special_starts, special_ends])
        ] = True

        is_boundary = is_hard_boundary.copy()
        is_boundary[:-1] |= run_start_mask(char_classes)
        before_word = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_hard_boundary[1:-1]
        )
        is_boundary[1:-1] &= ~(before_word & (data[:-1] == ord(" ")))
        is_char_start = texts.opens_character()[:-1]
        while before_word.any():
            is_boundary[:-2] |= before_word & is_char_start
            before_word = np.roll(before_word & ~is_char_start, -1)
        apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[data[matches + offset] == ord(letter)]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        is_boundary[
            expand_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        return np.flatnonzero(is_boundary)

    def _kinds_of_bytes(self, texts: Texts) -> np.ndarray:
        char_classes = self.kinds[texts.data]
        non_ascii = np.flatnonzero(texts.data >= 0x80)
        code_points = np.frombuffer(
            texts.data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = np.repeat(
            self.kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes

    def _find_special_tokens(self, texts: Texts) -> np.ndarray:
        content, spans = texts.data.tobytes(), []
        found_tokens = sorted(
            (token for token in self.special_ids if token in content), key=len
        )
        if found_tokens:
            pattern = re.compile(b"|".join(map(re.escape, reversed(found_tokens))))
            for start, end in zip(
                texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()
            ):
                spans += [
                    match.span() for match in pattern.finditer(content, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _merge(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges and return the token ids of each word.

        A word is removed from the working array once it has no mergeable pairs.
        """
        word_bytes = Texts.of(words)
        symbols = self.byte_ids[word_bytes.data]
        sizes = np.diff(word_bytes.offsets)
        for token, token_id in self.special_ids.items():
            if (word_id := words.index(token).as_py()) >= 0:
                start = sizes[:word_id].sum()
                symbols = np.delete(symbols, slice(start + 1, start + len(token)))
                symbols[start], sizes[word_id] = token_id, 1
        offsets = sizes_to_offsets(sizes)
        word_ids = np.arange(len(words))
        is_word_end = np.zeros(len(symbols), bool)
        is_word_end[offsets[1:] - 1] = True
        ranks = self._ranks(symbols, is_word_end, np.arange(len(symbols)))

        finished = [(word_ids[:0], sizes[:0], symbols[:0])]
        while len(word_ids):
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            done = min_ranks == _NO_MERGE
            keep_mask = np.repeat(~done, sizes)
            finished.append((word_ids[done], sizes[done], symbols[~keep_mask]))
            pairs = np.flatnonzero(
                keep_mask & (ranks == self._lowest_near(ranks, sizes, min_ranks))
            )
            # Pairs overlap in a run of identical symbols, so merge every other pair from its start.
            run_starts, run_lengths = find_runs(
                run_start_mask(pairs - np.arange(len(pairs)))
            )
            at_run_start = ranks[pairs[run_starts] - 1] != ranks[pairs[run_starts]]
            pairs = pairs[
                np.repeat(at_run_start, run_lengths)
                & (expand_ranges(0, run_lengths) & 1 == 0)
            ]
            symbols[pairs], is_word_end[pairs] = (
                self.merged_ids[ranks[pairs]],
                is_word_end[pairs + 1],
            )
            ranks[pairs], keep_mask[pairs + 1] = -1, False

            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            is_word_end = is_word_end[keep_indices]
            ranks = ranks[keep_indices]
            word_ids = word_ids[~done]
            offsets = np.concatenate([[0], np.flatnonzero(is_word_end) + 1])
            sizes, merged = np.diff(offsets), ranks < 0
            stale = np.flatnonzero(merged | np.roll(merged, -1))
            ranks[stale] = self._ranks(symbols, is_word_end, stale)
        word_ids, sizes, symbols = map(np.concatenate, zip(*finished))
        return to_list_array(symbols, sizes_to_offsets(sizes)).take(
            np.argsort(word_ids, kind="stable")
        )

    def _lowest_near(
        self, ranks: np.ndarray, sizes: np.ndarray, min_ranks: np.ndarray
    ) -> np.ndarray:
        """Return the minimum merge rank in each symbol's neighborhood.

        This is the whole word, or for long words the symbol's block and the adjacent blocks.
        """
        if sizes.max() <= self.reach:
            return np.repeat(min_ranks, sizes)
        block_counts = -(-sizes // self.reach)
        block_indices = expand_ranges(0, block_counts)
        starts = (
            np.repeat(sizes_to_offsets(sizes)[:-1], block_counts)
            + self.reach * block_indices
        )
        block_min = np.minimum.reduceat(ranks, starts)
        non_first = np.flatnonzero(block_indices)
        local_min = block_min.copy()
        local_min[non_first] = np.minimum(
            local_min[non_first], block_min[non_first - 1]
        )
        local_min[non_first - 1] = np.minimum(
            local_min[non_first - 1], block_min[non_first]
        )
        return np.repeat(local_min, np.diff(starts, append=len(ranks)))

    def _ranks(
        self, symbols: np.ndarray, is_word_end: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position."""
        keys = symbols[positions].astype(np.int64) * len(self.spellings)
        keys += symbols.take(positions + 1, mode="clip")
        pairs = pa.array(keys).dictionary_encode()
        unique_keys = pairs.dictionary.to_numpy()
        indices = np.searchsorted(self.pair_keys, unique_keys)
        ranks = np.where(
            self.pair_keys[indices] == unique_keys, self.pair_ranks[indices], _NO_MERGE
        )
        return np.where(
            is_word_end[positions], _NO_MERGE, ranks.take(pairs.indices.to_numpy())
        )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _max_token_length(merges: list[list[str]]) -> int:
    """Return the length of the longest merged token.

    Returns ``_NO_MERGE`` (unbounded) if a merge ranks before one that produces either of its inputs.
    """
    token_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if any(
        token_ranks.get(part, -1) >= rank
        for rank, pair in enumerate(merges)
        for part in pair
    ):
        return _NO_MERGE
    return max(map(len, token_ranks), default=1)


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary characters to bytes. Non-printable bytes use code points above U+00FF."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    remapped = {chr(256 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, based on Unicode category."""
    text = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "replace")
    encoded = Texts.of(pa.array([text]))
    boundaries = np.append(np.flatnonzero(encoded.opens_character()), len(encoded.data))
    characters = Texts(encoded.data, boundaries).to_arrow().cast(pa.string())
    char_classes = np.full(len(characters), _OTHER, np.uint8)
    char_classes[np.asarray(pc.utf8_is_alpha(characters))] = _LETTER
    char_classes[np.asarray(pc.utf8_is_numeric(characters))] = _NUMBER
    char_classes[np.asarray(pc.utf8_is_space(characters))] = _SPACE
    # Arrow treats the four ASCII separators as whitespace, but Unicode does not.
    char_classes[0x1C:0x20] = _OTHER
    return char_classes
