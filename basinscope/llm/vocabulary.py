"""Load byte-level BPE vocabularies from public tokenizer files."""

import base64
import json
import os
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Each pair table entry packs two token ids and a rank into 64 bits.
ID_BITS = 21
NO_MERGE = (1 << ID_BITS) - 1
FREE_SLOT = -1


class PairTable(NamedTuple):
    """A linear-probing hash table that maps a pair of adjacent token ids to its merge rank."""

    entries: np.ndarray

    @classmethod
    def of(cls, merges: Sequence[tuple[int, int, int]]) -> "PairTable":
        """Build a table from (left id, right id, rank) tuples, with a load factor of at most 0.25."""
        left, right, ranks = np.array(merges, np.int64).reshape(-1, 3).T
        table = cls(np.full(4 << len(ranks).bit_length(), FREE_SLOT, np.int64))
        keys = left << ID_BITS | right
        pending = keys << ID_BITS | ranks
        slots = table._first_slots(keys)
        while len(pending):
            is_free = table.entries[slots] == FREE_SLOT
            table.entries[slots[is_free]] = pending[is_free]
            has_collision = table.entries[slots] != pending
            pending = pending[has_collision]
            slots = (slots[has_collision] + 1) % len(table.entries)
        return table

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * 0x2545F4914F6CDD1D >> 40) & (len(self.entries) - 1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `NO_MERGE` if the pair is not in the table."""
        keys = left.astype(np.int64) << ID_BITS | right
        slots = self._first_slots(keys)
        found = self.entries[slots]
        probing = np.flatnonzero((found >> ID_BITS != keys) & (found != FREE_SLOT))
        step = 0
        while len(probing):
            step += 1
            found[probing] = entries = self.entries.take(
                slots[probing] + step, mode="wrap"
            )
            probing = probing[
                (entries >> ID_BITS != keys[probing]) & (entries != FREE_SLOT)
            ]
        # The low bits of FREE_SLOT equal NO_MERGE, so missing pairs need no special handling.
        return (found & NO_MERGE).astype(np.int32)


class Vocabulary(NamedTuple):
    """Lookup tables for encoding and decoding. Size depends only on the tokenizer: a few megabytes for 50,000 ids."""

    tokens: pa.Array  # token id -> token bytes
    byte_ids: np.ndarray  # byte value -> token id
    pairs: PairTable
    merged_ids: np.ndarray  # merge rank -> merged token id
    whole_ids: np.ndarray  # tokens matched against a whole piece before any merges
    specials: tuple[bytes, ...]  # special tokens, each treated as a single piece


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def read_rank_file(path: Path | str) -> Vocabulary:
    """Load a tiktoken file of base64-encoded tokens and their ranks.

    Any two adjacent tokens whose concatenation is also a token merge at that token's rank.
    """
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    token_to_id = {
        base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
    }
    merges = [
        (token_to_id[token[:split]], token_to_id[token[split:]], rank)
        for token, rank in token_to_id.items()
        for split in range(1, len(token))
        if token[:split] in token_to_id and token[split:] in token_to_id
    ]
    return _build_vocabulary(
        token_to_id,
        merges,
        range(max(token_to_id.values()) + 1),
        whole=list(token_to_id),
        specials=[],
    )


def read_tokenizer_json(path: Path | str) -> Vocabulary:
    """Load a Hugging Face `tokenizers` byte-level BPE file. As in that library, added tokens are matched verbatim."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    uses_standard_split = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    unsupported_options = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += [
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if not uses_standard_split or any(unsupported_options):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores printable bytes as their own characters and maps the rest, in order, to code points from U+0100.
    printable_bytes = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable_bytes)), 256)
    )
    vocab = model["vocab"]
    specials = {token["content"].encode(): token["id"] for token in added_tokens}
    token_to_id = {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    } | specials
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    merges = [
        (vocab[left], vocab[right], rank) for rank, (left, right) in enumerate(pairs)
    ]
    return _build_vocabulary(
        token_to_id,
        merges,
        [vocab[left + right] for left, right in pairs],
        list(specials),
        list(specials),
    )


def _build_vocabulary(
    token_to_id: Mapping[bytes, int],
    merges: Sequence[tuple[int, int, int]],
    merged_ids: Sequence[int],
    whole: Sequence[bytes],
    specials: Sequence[bytes],
) -> Vocabulary:
    id_to_token = {token_id: token for token, token_id in token_to_id.items()}
    if max(max(id_to_token), len(merged_ids)) >= NO_MERGE:
        raise ValueError(f"Ids and ranks must stay below {NO_MERGE}")
    return Vocabulary(
        tokens=pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        ),
        byte_ids=np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        ),
        pairs=PairTable.of(merges),
        merged_ids=np.array(merged_ids, np.int32),
        whole_ids=np.array([token_to_id[token] for token in whole], np.int32),
        specials=tuple(specials),
    )
