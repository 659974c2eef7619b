"""Byte-level byte-pair encoding and decoding.

Each task pre-tokenizes a block of texts and stores the symbols of all distinct words in one flat array. Each pass
merges the lowest-ranked pair of every word at once, looking up ranks by binary search over sorted pair keys.
"""

from __future__ import annotations

import json
import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from strainloom.llm.arrays import (
    decode_code_points,
    flatten_bytes,
    segment_ids,
    pack_sequences,
    pick,
    run_offsets,
    run_starts,
    unpack_sequences,
)
from strainloom.llm.corpus import map_blocks, select_texts

ID_TYPE = "<u4"
NO_MERGE = np.iinfo(np.int32).max
OTHER, LETTER, NUMBER, SPACE = range(4)
# English contraction suffixes, which are split off as separate words after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class ByteBpe:
    """A byte-level BPE tokenizer, built from each token's bytes, the merges in rank order, and the special tokens."""

    def __init__(
        self,
        tokens: list[bytes],
        merges: np.ndarray,
        special_tokens: dict[str, int],
        char_classes: np.ndarray,
    ):
        self.size = len(tokens)
        self.specials = special_tokens
        self.kinds = char_classes
        self.spellings = pa.array([*tokens, b""], pa.binary())
        self.byte_ids = np.array(
            [tokens.index(bytes([byte])) for byte in range(256)], np.int32
        )
        keys = merges[:, 0] * self.size + merges[:, 1]
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], self.size**2)
        self.pair_ranks = np.append(order, NO_MERGE).astype(np.int32)
        self.merged = merges[:, 2].astype(np.int32)
        # A merge can only be preempted by a lower-ranked pair within this many bytes.
        self.reach = 2 * max(map(len, tokens))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(left.astype(np.int64) * self.size + right).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        idx = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[idx] == keys, self.pair_ranks[idx], NO_MERGE
        ).take(pairs.indices.to_numpy())

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words and return their token ids and offsets.

        Long words are split into chunks of `reach` bytes. Each chunk merges its lowest-ranked pair unless an adjacent
        chunk has a lower-ranked one, so the number of passes does not grow with word length.
        """
        data, offsets = flatten_bytes(words)
        symbols, pos, word_ids = (
            self.byte_ids.take(data),
            np.arange(len(data), dtype=np.int32),
            segment_ids(offsets),
        )
        chunk_ids = np.cumsum(
            (pos - offsets.take(word_ids)) % self.reach == 0, dtype=np.int32
        )
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[offsets[1:] - 1] = NO_MERGE
        result = symbols.copy()
        while len(symbols):
            bounds = run_offsets(run_starts(chunk_ids))
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            sizes = np.diff(bounds)
            is_word_start = run_starts(word_ids[pos[bounds[:-1]]])
            skip = min_ranks == NO_MERGE
            finished = skip & is_word_start & np.roll(is_word_start, -1)
            skip[1:] |= ~is_word_start[1:] & (min_ranks[:-1] < min_ranks[1:])
            skip[:-1] |= ~is_word_start[1:] & (min_ranks[1:] < min_ranks[:-1])
            if skip.all():
                break
            merge_idx = _drop_overlapping_merges(
                np.flatnonzero(
                    ranks == np.repeat(np.where(skip, -1, min_ranks), sizes)
                ),
                ranks,
            )
            symbols[merge_idx] = result[pos[merge_idx]] = self.merged[ranks[merge_idx]]
            result[pos[merge_idx + 1]] = -1

            is_active = np.repeat(~finished, sizes)
            is_active[merge_idx + 1] = False
            ranks[merge_idx] = -1
            active_idx = np.flatnonzero(is_active)
            symbols, pos, chunk_ids, ranks = (
                column.take(active_idx) for column in (symbols, pos, chunk_ids, ranks)
            )
            changed = ranks < 0
            left = np.flatnonzero(changed[:-1] | changed[1:])
            same_word = word_ids[pos[left]] == word_ids[pos[left + 1]]
            ranks[left] = np.where(
                same_word, self._ranks(symbols[left], symbols[left + 1]), NO_MERGE
            )
            ranks[-1] = NO_MERGE
        starts = np.flatnonzero(result >= 0)
        return result[starts], np.searchsorted(starts, offsets)

    def _special_spans(self, texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return a (start, end, id) row for each occurrence of a special token in the texts."""
        spans = []
        if self.specials:
            pattern = "|".join(
                map(re.escape, sorted(self.specials, key=len, reverse=True))
            )
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                for match in re.finditer(pattern, texts[row].as_py()):
                    spans.append(
                        (
                            offsets[row] + match.start(),
                            offsets[row] + match.end(),
                            self.specials[match[0]],
                        )
                    )
        return np.array(spans, np.int64).reshape(-1, 3)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return their token ids and offsets."""
        data, byte_offsets = flatten_bytes(texts)
        code_points, offsets = decode_code_points(data, byte_offsets)
        special_spans = self._special_spans(texts, offsets)
        starts = _find_word_starts(
            code_points,
            self.kinds.take(code_points),
            np.append(offsets, special_spans[:, :2]),
        )
        for start, end, _ in special_spans:
            starts[start + 1 : end] = False
        bounds = run_offsets(starts)
        words = pack_sequences(
            data, run_offsets(data & 0xC0 != 0x80)[bounds]
        ).dictionary_encode()
        ids, id_offsets = self.encode_words(words.dictionary)

        codes = words.indices.to_numpy().copy()
        codes[np.searchsorted(bounds, special_spans[:, 0])] = len(
            words.dictionary
        ) + np.arange(len(special_spans))
        id_offsets = np.append(id_offsets, len(ids) + 1 + np.arange(len(special_spans)))
        ids, word_offsets = pick(
            np.append(ids, special_spans[:, 2]).astype(ID_TYPE), id_offsets, codes
        )
        return ids, word_offsets[np.searchsorted(bounds, offsets)].astype(np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        data, token_offsets = flatten_bytes(
            self.spellings.take(np.minimum(ids, self.size))
        )
        joined = pack_sequences(data, token_offsets[offsets])
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [value.decode(errors="replace") for value in joined.to_pylist()],
                pa.string(),
            )


def _drop_overlapping_merges(idx: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other merge from the start of a run of equal pairs ("aaaa"), or none if its first is deferred."""
    run_start = np.maximum.accumulate(
        np.where(run_starts(idx - np.arange(len(idx))), idx, 0)
    )
    return idx[
        ((idx - run_start) & 1 == 0) & (ranks[run_start - 1] != ranks[run_start])
    ]


def _find_word_starts(
    code_points: np.ndarray, char_classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts in concatenated texts delimited by `boundaries`.

    A word is a contraction, a run of letters, of numbers or of other symbols with an optional leading space, or a run
    of whitespace. A whitespace run followed by non-whitespace excludes its last character.
    """
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[boundaries] = True
    starts = is_boundary | np.append(run_starts(char_classes), True)
    is_last_space = (
        (char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE) & ~is_boundary[1:-1]
    )
    starts[:-2] |= is_last_space
    starts[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(starts[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
    return starts[:-1]


def _character_class_table() -> np.ndarray:
    """Return the character class of every code point, using the same Unicode version as the `tokenizers` library."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    all_chars = str(code_points, "utf-32-le")
    char_classes = np.full(len(code_points), OTHER, np.uint8)
    runs = pre_tokenizers.Split(
        Regex(r"\p{L}+|\p{N}+|\s+"), "removed", invert=True
    ).pre_tokenize_str(all_chars)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        splitter = pre_tokenizers.Split(Regex(pattern), "removed")
        for run, (start, end) in runs:
            if not splitter.pre_tokenize_str(run[0]):
                char_classes[start:end] = char_class
    return char_classes


def load_byte_bpe(path: str) -> ByteBpe:
    """Load a byte-level BPE tokenizer from JSON. Raise `ValueError` for unsupported settings that affect token ids."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores visible Latin-1 bytes as themselves and remaps the rest to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    to_latin = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    vocab = model["vocab"]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    tokens = {token_id: token.encode() for token, token_id in special_tokens.items()}
    tokens |= {
        vocab[token]: token.translate(to_latin).encode("latin-1")
        for token in vocab.keys() - special_tokens.keys()
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = np.array(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        np.int64,
    ).reshape(-1, 3)

    rank_by_id = np.full(max(tokens) + 1, -1)
    rank_by_id[merges[:, 2]] = np.arange(len(merges))
    if (rank_by_id[merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
        raise ValueError(
            f"{path} ranks a merge before the merge that makes one of its parts"
        )
    return ByteBpe(
        [tokens.get(i, b"") for i in range(len(rank_by_id))],
        merges,
        special_tokens,
        _character_class_table(),
    )


def encode_texts(
    docs: DataFrame, tokenizer: ByteBpe, decode: bool = False
) -> DataFrame:
    """Tokenize each row and return `doc_id`, `n_tokens` and `ids` (packed as little-endian uint32).

    If `decode` is set, a `decoded` column holds the round-tripped text. No special tokens are added, but any that
    appear literally in a text are encoded as their ids. Null text is treated as empty and produces no ids, texts are
    never truncated, and rows with a null or duplicate `doc_id` are encoded normally. Other columns are ignored, and
    empty input produces empty output.
    """

    def encode_block(bpe: ByteBpe, block: pa.RecordBatch) -> dict:
        ids, offsets = bpe.encode(block["text"])
        columns = {
            "doc_id": block["doc_id"],
            "n_tokens": np.diff(offsets),
            "ids": pack_sequences(ids, offsets),
        }
        return columns | ({"decoded": bpe.decode(ids, offsets)} if decode else {})

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if decode else ""
    )
    return map_blocks(select_texts(docs), tokenizer, encode_block, schema)


def decode_ids(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode packed `ids`, returning `doc_id` and `text`. Null gives empty text; see `ByteBpe.decode` for invalid ids."""

    def decode_block(bpe: ByteBpe, block: pa.RecordBatch) -> dict:
        return {
            "doc_id": block["doc_id"],
            "text": bpe.decode(*unpack_sequences(block["ids"], ID_TYPE)),
        }

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return map_blocks(
        ids_df, tokenizer, decode_block, "doc_id long, text string", column="ids"
    )
