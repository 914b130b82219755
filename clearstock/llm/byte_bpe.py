"""Byte-level BPE files as ranked merges, which give the same ids several times faster."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE files cut texts before they merge.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The printable letters by which byte-level vocabularies write the 256 bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def ranked(tokenizer_file: str) -> tiktoken.Encoding | None:
    """The tokenizer of a file with its ids as merge ranks.

    None if the file asks for anything else than byte-level BPE whose ids follow the
    order of its merges; such a file needs its own library.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    model, cut, added = spec["model"], spec.get("pre_tokenizer") or {}, spec.get("added_tokens", [])
    flags = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
    plain = (
        model.get("type") == "BPE"
        and not any(model.get(flag) for flag in flags)
        and spec.get("normalizer") is None
        and cut.get("type") == "ByteLevel"
        and cut.get("use_regex", True)
        and not cut.get("add_prefix_space")
        and not any(token.get(flag) for token in added for flag in ("single_word", "lstrip", "rstrip", "normalized"))
    )
    if not plain:
        return None
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    if any(model["vocab"].get(token) != 256 + i for i, token in enumerate(merged)):
        return None
    special = {token["content"]: token["id"] for token in added}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("ranked", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


class TokenIds:
    """Token ids of whole texts by a tokenizer file, without special tokens around them.

    ``special_names`` says whether the name of a special token in a text becomes that
    token or is plain text.
    """

    def __init__(self, tokenizer_file: str, special_names: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = not special_names
        self.ranked = ranked(tokenizer_file)
        self.allowed = self.ranked.special_tokens_set if self.ranked and special_names else set()

    def __call__(self, text: str) -> np.ndarray:
        if self.ranked:
            try:
                return self.ranked.encode_to_numpy(text, allowed_special=self.allowed, disallowed_special=())
            except ValueError:  # a run of white space too long for its pattern search
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
