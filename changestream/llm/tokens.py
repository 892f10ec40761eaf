"""Public tokeniser vocabularies, read from a folder given by the caller."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import cache

from tokenizers import Tokenizer

#: Pre-tokeniser pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}


def tokenizer_dir(folder: str | None = None) -> str:
    """The folder of vocabulary files, by default the one that TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


def byte_tokens(folder: str) -> dict[bytes, int]:
    """The bytes of every ordinary token of the byte-level vocabulary, with its id."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_encoder(folder: str, special: bool = True) -> Callable[[str], list[int]]:
    """Encodes a text to the ids of the byte-level vocabulary ``byte_bpe_50k``.

    As in that tokeniser's own defaults, the name of the end-of-text token
    becomes its id, unless ``special`` is off.
    """
    import tiktoken

    encoding = tiktoken.Encoding(
        "byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=byte_tokens(folder), special_tokens=END_OF_TEXT
    )

    @cache
    def patient() -> Tokenizer:
        tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        tokenizer.encode_special_tokens = not special
        return tokenizer

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all") if special else encoding.encode_ordinary(text)
        except ValueError:
            # The pattern gives up on about a million spaces in a row; the slower library does not.
            return patient().encode(text, add_special_tokens=False).ids

    return encode


def known_characters(folder: str) -> frozenset[str]:
    """The characters that the vocabulary ``piece_bpe_32k`` has; it spells others byte by byte."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    pieces = map(model.id_to_piece, range(model.vocab_size()))
    return frozenset(piece for piece in pieces if len(piece) == 1) | frozenset(" \t\n\v\f\r")
