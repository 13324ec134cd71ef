"""Token ids of texts with a byte-level vocabulary file."""

from __future__ import annotations

import json

import numpy as np
import tiktoken

from gridtally.llm.bpe import byte_letters

#: How byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Encodes texts with a byte-level vocabulary of the tokenizers library.

    Takes the file's content; ids equal those of that library.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        byte = {c: b for b, c in enumerate(byte_letters())}
        vocab = {bytes(map(byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.coder = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks={t: i for t, i in vocab.items() if i not in special.values()}, special_tokens=special)
        self.dtype = np.uint16 if self.coder.max_token_value < 1 << 16 else np.uint32

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; special tokens spelled out in it get their own ids."""
        return self.coder.encode_to_numpy(text, allowed_special="all").astype(self.dtype)
