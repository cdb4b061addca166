"""Token vocabularies, sent from Spark's driver to the executors."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from dataclasses import dataclass, field
from functools import cache

import sentencepiece
import tiktoken

# How texts are cut before byte pairs are merged; belongs to the published rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space as the pattern knows it.
WHITE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# The pattern's engine gives up on about a million characters of white space in a row, so
# long runs are cut out beforehand.
_LONG_SPACE = re.compile(f"[{WHITE}]{{10000,}}")

# Bytes that byte-level vocabularies write as the character of the same number. The others
# follow from character 256 on.
_PRINTED = (*range(33, 127), *range(161, 173), *range(174, 256))


@dataclass(frozen=True)
class Vocabulary:
    """The content of a rank file, with a name that changes whenever the ranks do.

    The name alone tells vocabularies apart, so that looking one up takes no time.
    """

    name: str
    ranks: bytes = field(compare=False, repr=False)


@dataclass(frozen=True)
class Pieces:
    """The content of a model file of word pieces, with a name that changes with it."""

    name: str
    model: bytes = field(compare=False, repr=False)


def _name(path: str, content: bytes) -> str:
    stem = os.path.splitext(os.path.basename(path))[0]
    return f"{stem}-{hashlib.sha256(content).hexdigest()[:8]}"


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file (one base64 token and its rank per line) on Spark's driver.

    The content travels with the tasks, so executors need no copy of the file.
    """
    with open(path, "rb") as file:
        ranks = file.read()
    return Vocabulary(_name(path, ranks), ranks)


def read_byte_level_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level vocabulary in JSON, without its special tokens, on Spark's driver.

    Its ids must be the order in which pairs were merged, as published files have them.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    hidden = (byte for byte in range(256) if byte not in _PRINTED)
    byte_of = {chr(b): b for b in _PRINTED} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokens = sorted((i, token) for token, i in content["model"]["vocab"].items() if token not in special)
    lines = (
        base64.b64encode(bytes(byte_of[c] for c in token)) + b" %d" % number for number, token in tokens
    )
    ranks = b"\n".join(lines)
    return Vocabulary(_name(path, ranks), ranks)


def read_pieces(path: str) -> Pieces:
    """Read a model of word pieces on Spark's driver."""
    with open(path, "rb") as file:
        model = file.read()
    return Pieces(_name(path, model), model)


def default_vocabulary() -> Vocabulary:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def default_byte_level_vocabulary() -> Vocabulary:
    """The same vocabulary, from its JSON file in the folder that ``TOKENIZER_DIR`` names."""
    return read_byte_level_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def default_pieces() -> Pieces:
    """The 32k word pieces in the folder that ``TOKENIZER_DIR`` names."""
    return read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@cache
def _ranks(vocabulary: Vocabulary) -> dict[bytes, int]:
    lines = (line.split() for line in vocabulary.ranks.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def encoder(vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tokenizer, built once per Python process. It knows no special tokens."""
    return tiktoken.Encoding(
        vocabulary.name, pat_str=pattern, mergeable_ranks=_ranks(vocabulary), special_tokens={}
    )


def encode(vocabulary: Vocabulary, text: str) -> list[int]:
    """The ids of a whole text, however long its runs of white space are."""
    tokenizer = encoder(vocabulary)
    ids: list[int] = []
    start = 0
    for run in _LONG_SPACE.finditer(text):
        # The last character of a run belongs to the word that follows.
        end = run.end() - (run.end() < len(text))
        ids += tokenizer.encode_ordinary(text[start : run.start()])
        ids += encoder(vocabulary, "(?s).+").encode_ordinary(text[run.start() : end])
        start = end
    return ids + tokenizer.encode_ordinary(text[start:])


@cache
def token_bytes(vocabulary: Vocabulary) -> list[bytes]:
    """The bytes of each id; unused ids have none."""
    ranks = _ranks(vocabulary)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


@cache
def processor(pieces: Pieces) -> sentencepiece.SentencePieceProcessor:
    """The tokenizer, built once per Python process."""
    return sentencepiece.SentencePieceProcessor(model_proto=pieces.model)


@cache
def piece_bytes(pieces: Pieces) -> list[bytes]:
    """The bytes of each id: byte pieces as their byte, others in UTF-8 with their word
    mark as a blank."""
    model = processor(pieces)

    def content(i: int) -> bytes:
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("\u2581", " ").encode()

    return [content(i) for i in range(model.vocab_size())]
