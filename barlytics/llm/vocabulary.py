"""Byte-level BPE vocabularies, loaded from public tokenizer files."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

# Pre-tokenization regex: splits text into words before BPE merges are applied within each word.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

NO_MERGE = -1


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory`` (default: the TOKENIZER_DIR env variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by id, where a lower id means an earlier merge.

    ``pairs`` holds the sorted keys ``left * len(tokens) + right`` of all mergeable token pairs, and
    ``merged`` the resulting token ids. ``specials`` are strings that always encode to one token.
    The vocabulary is shipped to every task. Its size depends only on the tokenizer file: a few
    megabytes for 50,000 tokens.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    specials: tuple[str, ...]

    @classmethod
    def from_ranks(
        cls, ranks: Mapping[bytes, int], special_tokens: Mapping[str, int] | None = None
    ) -> Vocabulary:
        """Build a vocabulary from token ranks, which must include all 256 single bytes."""
        special_tokens = special_tokens or {}
        id_to_token = {rank: token for token, rank in ranks.items()}
        id_to_token.update(
            {rank: text.encode() for text, rank in special_tokens.items()}
        )
        vocab_size = max(id_to_token) + 1
        merges = sorted(
            (ranks[token[:split]] * vocab_size + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged = zip(*merges, (vocab_size * vocab_size, NO_MERGE))
        return cls(
            tokens=pa.array(map(id_to_token.get, range(vocab_size)), pa.large_binary()),
            byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pairs=np.array(pairs, np.int64),
            merged=np.array(merged, np.int32),
            specials=tuple(special_tokens),
        )

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file: one base64 token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_tokenizer_file(
        cls, path: str | Path, match_special_tokens: bool = True
    ) -> Vocabulary:
        """Load a plain byte-level BPE tokenizer from JSON. Other kinds raise ``ValueError``.

        With ``match_special_tokens``, a special token's string is encoded as that token, which is
        the default in the ``tokenizers`` library. Otherwise it is treated as ordinary text.
        """
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_byte_level
            or pre_tokenizer.get("add_prefix_space")
            or spec.get("normalizer")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merged_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        if merged_ids != sorted(merged_ids):
            raise ValueError(f"the ids in {path} do not follow the order of its merges")

        special_tokens = {
            token["content"]: token["id"] for token in spec.get("added_tokens", ())
        }
        byte_decoder = _unicode_to_byte_map()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in model["vocab"].items()
            if token not in special_tokens
        }
        return cls.from_ranks(ranks, special_tokens if match_special_tokens else None)

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or ``NO_MERGE``. Negative ids never merge."""
        keys = left.astype(np.int64) * len(self.tokens) + right
        indices = self.pairs.searchsorted(keys)
        return np.where(
            (self.pairs[indices] == keys) & (right >= 0), self.merged[indices], NO_MERGE
        )


def _unicode_to_byte_map() -> dict[int, int]:
    """Map code points from U+0100 up to the unprintable bytes they encode in tokenizer files."""
    unprintable = (
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    )
    return dict(enumerate(unprintable, start=256))
