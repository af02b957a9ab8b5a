"""Byte-pair encoding (BPE) and decoding of documents, encoding each shared prefix only once.

The encoding of a word's prefix is the encoding of a shorter prefix plus one *last token*: the only
token that ends at that position and that BPE would not have merged with the preceding token. Each task
inserts its distinct uncached words into a trie and traverses it depth first, deriving each node's last
token from those of its ancestors. No text is shuffled, and the ``tokenizers`` BPE model is never called.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Collection, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, rtrim
from tokenizers import Tokenizer

from shelfwise.llm.batches import (
    to_list_array,
    counts_to_offsets,
    segment_sums,
    split_words,
    expand_ranges,
    slice_text_batches,
)

DEFAULT_FILE = "word_bpe_49k.json"

SLICE_BYTES = 4 << 20
WORDS_PER_TRIE = 20_000

# Size limits for the per-task word and token-pair caches. A cache is cleared when it exceeds its limit.
REMEMBERED_WORDS = 500_000
REMEMBERED_PAIRS = 500_000

# Code point offset that distinguishes a word-final symbol from the same symbol inside a word.
FINAL = 0x1000
START = -1

# Up to this code point, text is already in NFC and all Unicode versions agree on letters and their case.
LAST_LATIN = "\u024f"


def default_tokenizer_path() -> str:
    """Return the path of the word-level vocabulary file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class BytePairCodec:
    """Codec for a byte-level BPE ``tokenizer.json`` that uses an end-of-word suffix and drops whitespace.

    The file is read on the driver and broadcast; its size does not depend on the corpus.
    Results match the ``tokenizers`` library without added special tokens, truncation or padding.
    Both methods process whole texts row by row, so null and duplicate ids, duplicate rows and empty
    DataFrames are preserved. Extra input columns are ignored.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or default_tokenizer_path(), encoding="utf-8") as file:
            self._tables = spark.sparkContext.broadcast(
                _build_bpe_tables(json.load(file))
            )

    def encode(self, docs: DataFrame, with_decoded: bool = False) -> DataFrame:
        """Encode ``doc_id, text`` rows as ``doc_id, ids``. Null and empty texts produce no token ids.

        ``with_decoded`` adds a ``decoded`` column with the output of ``decode``, computed in the same pass.
        """
        tables = self._tables

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = _Encoder(tables.value)
            spellings = pa.array(tables.value["spellings"], pa.string())
            for batch in slice_text_batches(batches, SLICE_BYTES, n_rows=10_000):
                ids = encoder.encode(batch["text"])
                decoded = (
                    {"decoded": _join_tokens(ids, spellings, " ")}
                    if with_decoded
                    else {}
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": ids, **decoded}
                )

        schema = (
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>"
        )
        return docs.select("doc_id", "text").mapInArrow(
            encode_batches, schema + ", decoded string" * with_decoded
        )

    def decode(self, encoded: DataFrame, readable: bool = False) -> DataFrame:
        """Decode ``doc_id, ids`` rows to ``doc_id, text`` by joining the raw vocabulary tokens with spaces.

        With ``readable``, the tokens are instead concatenated into words and their bytes decoded as UTF-8.
        Null or empty lists produce an empty string, and null or unknown token ids are skipped.
        """
        tables = self._tables

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            spellings = pa.array(
                tables.value["bytes" if readable else "spellings"], pa.binary()
            )
            for batch in batches:
                text = _join_tokens(batch["ids"], spellings, b"" if readable else b" ")
                yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})

        schema = (
            f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text binary"
        )
        text = rtrim(make_valid_utf8(col("text").cast("string")))
        return (
            encoded.select("doc_id", "ids")
            .mapInArrow(decode_batches, schema)
            .withColumn("text", text)
        )


def _join_tokens(
    ids: pa.Array, spellings: pa.Array, separator: str | bytes
) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    is_known = (flat_ids >= 0) & (flat_ids < len(spellings))
    counts = segment_sums(
        is_known, pc.list_value_length(ids).fill_null(0).to_numpy(), np.int64
    )
    return pc.binary_join(
        to_list_array(spellings.take(flat_ids[is_known]), counts), separator
    )


def _build_bpe_tables(config: dict) -> dict:
    """Build a model's lookup tables. Tokens are ranked with single symbols first, then in merge order."""
    model = config["model"]
    suffix = model.get("end_of_word_suffix")
    vocabulary = model["vocab"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
        "byte_fallback",
        "unk_token",
    )
    unsupported_flags = ("single_word", "normalized")
    if model["type"] != "BPE" or not suffix or any(map(model.get, unsupported_options)):
        raise ValueError(
            "only plain BPE models that mark the ends of words are supported"
        )
    if any(
        token[flag] for token in config["added_tokens"] for flag in unsupported_flags
    ):
        raise ValueError("added tokens must match the text as it stands")

    def to_symbols(token: str) -> str:
        stem = token.removesuffix(suffix)
        return (
            token
            if stem == token or not stem
            else stem[:-1] + chr(ord(stem[-1]) + FINAL)
        )

    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    base_tokens = [token for token in vocabulary if len(to_symbols(token)) == 1]
    tokens = [*base_tokens, *(left + right for left, right in merges)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    parts = [None] * len(base_tokens) + [
        (ranks[left], ranks[right]) for left, right in merges
    ]
    if len(ranks) < len(tokens) or any(
        pair and max(pair) >= rank for rank, pair in enumerate(parts)
    ):
        raise ValueError(
            "each token must come from one merge, after those of its parts"
        )

    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_token = {id_: token for token, id_ in (vocabulary | special_tokens).items()}
    spellings = [id_to_token[id_] for id_ in range(len(id_to_token))]
    # Byte-level models map printable bytes to themselves and all other bytes to code points starting at 256.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in printable), 256)
    )
    preprocessor_config = {
        **config,
        "model": {**model, "vocab": {}, "merges": []},
        "added_tokens": [],
        "post_processor": None,
    }

    def to_bytes(token: str) -> bytes:
        return token.replace(suffix, " ").translate(byte_decoder).encode("latin-1")

    return {
        "symbols": [to_symbols(token) for token in tokens],
        "parts": parts,
        "ids": [vocabulary[token] for token in tokens],
        "specials": special_tokens,
        "spellings": spellings,
        "bytes": [
            f"{token} ".encode() if token in special_tokens else to_bytes(token)
            for token in spellings
        ],
        "front": json.dumps(preprocessor_config),
        "pattern": _lowercase_pattern(config),
        "from_byte": {byte: code for code, byte in byte_decoder.items()},
    }


def _lowercase_pattern(config: dict) -> str | None:
    """Return the word regex if preprocessing Latin text reduces to lowercasing and matching it, else None."""
    match config["normalizer"], config["pre_tokenizer"]:
        case (
            {
                "normalizers": [
                    {"type": "NFC"},
                    {"pattern": {"Regex": r"\s+"}, "content": " "},
                    {"type": "Lowercase"},
                ]
            },
            {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
        ):
            return pattern
    return None


def _iter_trie_branches(words: Collection[str]) -> Iterator[tuple[int, str, str]]:
    """Yield the branches of the trie of ``words`` in depth-first order.

    Words are inserted in sorted order. Each adds one branch: the length of its common prefix with the
    previous word, the symbols of its new nodes, and the word itself.
    """
    prev_symbols = ""
    for symbols, word in sorted(
        (word[:-1] + chr(ord(word[-1]) + FINAL), word) for word in words
    ):
        depth = 0
        for prev_symbol, symbol in zip(prev_symbols, symbols):
            if prev_symbol != symbol:
                break
            depth += 1
        yield depth, symbols[depth:], word
        prev_symbols = symbols


class _Encoder:
    """Per-task BPE encoder. Each word's token ids are packed as little-endian 32-bit integers."""

    def __init__(self, tables: dict):
        # The tokenizers library is only used to normalize and pre-tokenize, so it is given an empty model.
        preprocessor = Tokenizer.from_str(tables["front"])
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._find_words = (
            tables["pattern"] and regex.compile(tables["pattern"]).findall
        )
        self._from_byte = tables["from_byte"]
        self._specials = {
            text: id_.to_bytes(4, "little") for text, id_ in tables["specials"].items()
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._cut_at_specials = re.compile(
            "({})".format("|".join(map(re.escape, longest_first)) or "(?!)")
        ).split
        self._packed = [id_.to_bytes(4, "little") for id_ in tables["ids"]]
        self._lengths = [len(symbols) for symbols in tables["symbols"]]
        self._parts = tables["parts"]
        self._merges = {pair: rank for rank, pair in enumerate(self._parts) if pair}
        self._known: dict[str, bytes] = {}
        self._n_pairs = 0
        self._may_follow: list[dict[int, bool]] = [{START: True} for _ in self._parts]

        # A token that BPE merging can never output cannot be a last token.
        reachable: dict[str, int] = {}
        is_reachable = [True] * len(self._parts)
        for rank, (symbols, pair) in enumerate(zip(tables["symbols"], self._parts)):
            if pair:
                is_reachable[rank] = (
                    is_reachable[pair[0]]
                    and is_reachable[pair[1]]
                    and self._stay_apart(*pair, rank)
                )
            if is_reachable[rank]:
                reachable[symbols] = rank
        self._usable = reachable
        self._prefixes = {
            symbols[:end] for symbols in reachable for end in range(len(symbols) + 1)
        }
        self._states: dict[str, tuple[str, dict, list]] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as token ids. No token spans whitespace, so each distinct chunk between it is encoded once."""
        chunks = split_words(texts)
        distinct = chunks.distinct.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        packed = list(map(self._known.get, distinct))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        cache_misses.sort(key=lambda index: distinct[index].lower())
        for indices in batched(cache_misses, WORDS_PER_TRIE):
            pretokenized = [self._pieces(distinct[index]) for index in indices]
            words = dict.fromkeys(
                piece
                for pieces in pretokenized
                for piece in pieces
                if isinstance(piece, str)
            )
            encoded = self._encode_words(words)
            for index, pieces in zip(indices, pretokenized):
                packed[index] = self._known[distinct[index]] = b"".join(
                    map(encoded.get, pieces, pieces)
                )
        token_counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        indices = expand_ranges(
            counts_to_offsets(token_counts)[chunks.codes], token_counts[chunks.codes]
        )
        ids = np.frombuffer(b"".join(packed), "<i4")[indices]
        return to_list_array(
            ids, segment_sums(token_counts[chunks.codes], chunks.counts, np.int64)
        )

    def _pieces(self, chunk: str) -> list[str | bytes]:
        """Pre-tokenize a chunk into words in the model's alphabet, interleaved with packed special token ids."""
        pieces = []
        for part in self._cut_at_specials(chunk):
            if part in self._specials:
                pieces.append(self._specials[part])
            elif (
                not self._find_words
                or not part.isprintable()
                or not (part.isascii() or max(part) <= LAST_LATIN)
            ):
                pieces += [word for word, _ in self._split(self._normalize(part))]
            elif part.isascii():
                pieces += self._find_words(part.lower())
            else:
                byte_words = (
                    word.encode().decode("latin-1")
                    for word in self._find_words(part.lower())
                )
                pieces += [word.translate(self._from_byte) for word in byte_words]
        return pieces

    def _encode_words(self, words: Collection[str]) -> dict[str, bytes]:
        """Encode words by traversing their trie depth first, tracking each prefix's state and last token."""
        if self._n_pairs > REMEMBERED_PAIRS:
            self._n_pairs = 0
            for pair_cache in self._may_follow:
                pair_cache.clear()
                pair_cache[START] = True
        encoded = {}
        lengths = self._lengths
        packed = self._packed
        states, last_tokens = [self._state("")], [START]
        for depth, branch, word in _iter_trie_branches(words):
            del states[depth + 1 :], last_tokens[depth + 1 :]
            state = states[depth]
            for symbol in branch:
                state = state[1].get(symbol) or self._follow(state, symbol)
                for token, length, may_follow in state[2]:
                    is_valid = may_follow.get(last_tokens[-length])
                    if is_valid is None:
                        is_valid = may_follow[last_tokens[-length]] = self._stay_apart(
                            last_tokens[-length], token, len(lengths)
                        )
                        self._n_pairs += 1
                    if is_valid:
                        break
                else:
                    raise ValueError(
                        f"the vocabulary lacks the symbol {chr(ord(symbol) % FINAL)!r}"
                    )
                states.append(state)
                last_tokens.append(token)
            ids, end = [], len(word)
            while end:
                ids.append(packed[last_tokens[end]])
                end -= lengths[last_tokens[end]]
            encoded[word] = b"".join(ids[::-1])
        return encoded

    def _state(self, suffix: str) -> tuple[str, dict, list]:
        """Return a prefix's automaton state: its longest ``suffix`` that can start a token, transitions and matches."""
        if suffix not in self._states:
            tokens = [
                self._usable[suffix[start:]]
                for start in range(len(suffix))
                if suffix[start:] in self._usable
            ]
            matches = [
                (token, self._lengths[token], self._may_follow[token])
                for token in tokens
            ]
            self._states[suffix] = (suffix, {}, matches)
        return self._states[suffix]

    def _follow(
        self, state: tuple[str, dict, list], symbol: str
    ) -> tuple[str, dict, list]:
        suffix = state[0] + symbol
        while suffix not in self._prefixes:
            suffix = suffix[1:]
        state[1][symbol] = self._state(suffix)
        return state[1][symbol]

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Undoes the merges that produced the tokens in reverse order, checking at each step that the two parts
        at the boundary have no merge that would have been applied earlier. Ties go to the leftmost merge.
        """
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            if self._parts[max(left, right)] is None:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False
