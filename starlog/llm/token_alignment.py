"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

A text's bytes are cut where tokens of both vocabularies end. Within such a group every
token of one side is linked with every token of the other. Neither vocabulary has tokens
that reach from a word over the blank behind it, so words with the blank before them are
cut alone, and each different one only once per block of documents. For each pair of token ids an
inverted index holds the documents that link it, as compressed bitmaps: documents are
numbered in blocks, and a pair has one container per block, as in Roaring bitmaps. How
often a document links the pair is kept in binary: plane k holds the documents whose
number of links has bit k set. The planes joined by OR are the documents that hold the
pair, and their bits count them.

Counts are added up over blocks. On the way back every pair carries its count to its
containers, which return it to the documents. A pair has at most one row per block, so
frequent tokens spread like rare ones, and no text is moved.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlog.llm.vocabulary import (
    WHITE,
    Pieces,
    Vocabulary,
    encode,
    piece_bytes,
    processor,
    token_bytes,
)
from starlog.session import run_folder

# A block ends when it holds so many characters or documents. Numbers within a block have
# 16 bits.
BLOCK_CHARACTERS = 4_000_000
BLOCK_DOCUMENTS = 1 << 16

_MEASURES = ("n_a", "n_b", "n_groups", "n_links")


@dataclass(frozen=True)
class Cut:
    """The tokens of one vocabulary over the joined bytes of several texts."""

    ids: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, tokens: list[list[int]], sizes: np.ndarray) -> Cut:
        per_text = np.fromiter(map(len, tokens), np.int64, len(tokens))
        ids = np.fromiter(chain.from_iterable(tokens), np.int64, per_text.sum())
        return cls(ids, np.cumsum(sizes[ids]), per_text)


@dataclass(frozen=True)
class Aligned:
    """Texts cut by both vocabularies; ``group`` numbers say where tokens belong."""

    a: Cut
    b: Cut
    a_group: np.ndarray
    b_group: np.ndarray
    group_text: np.ndarray


def align(a: Cut, b: Cut) -> Aligned:
    """Groups of the tokens of both cuts, which must cover the same bytes."""
    shared = a.ends[np.isin(a.ends, b.ends, assume_unique=True)]
    text_ends = a.ends[np.cumsum(a.per_text) - 1] if len(a.ids) else a.ends
    return Aligned(
        a,
        b,
        np.searchsorted(shared, a.ends),
        np.searchsorted(shared, b.ends),
        np.searchsorted(text_ends, shared),
    )


def spread(group: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For members of groups, the member's number beside every item of its group.

    ``count`` holds the items of each group, which are numbered group by group.
    """
    own = count[group]
    member = np.repeat(np.arange(len(group)), own)
    first = (np.cumsum(count) - count)[group]
    return member, np.arange(len(member)) - np.repeat(np.cumsum(own) - own - first, own)


def add_equal(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in ascending order, and the sum of ``times`` for each."""
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(times, starts) if len(starts) else times


def links(aligned: Aligned, b_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair (a * ``b_size`` + b) and number of links, by text and then pair.

    Ids repeated within a group are counted before they are combined, so that a long run
    of one character costs no more than a word.
    """

    def distinct(ids: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, times = np.unique((group << 32) + ids, return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, times

    a_group, a_ids, a_times = distinct(aligned.a.ids, aligned.a_group)
    b_group, b_ids, b_times = distinct(aligned.b.ids, aligned.b_group)
    left, right = spread(a_group, np.bincount(b_group, minlength=len(aligned.group_text)))
    pair = a_ids[left] * b_size + b_ids[right]
    keys, times = add_equal((aligned.group_text[a_group[left]] << 32) + pair, a_times[left] * b_times[right])
    return keys >> 32, keys & 0xFFFFFFFF, times


def _written(aligned: Aligned) -> Iterator[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3;`` with decimal ids."""

    def written(ids: np.ndarray, group: np.ndarray, last: str) -> np.ndarray:
        most = int(ids.max(initial=0)) + 1
        inner = np.array([f"{i}," for i in range(most)], object)
        final = np.array([f"{i}{last}" for i in range(most)], object)
        return np.where(np.diff(group, append=-1) == 0, inner[ids], final[ids])

    a_group, b_group, groups = aligned.a_group, aligned.b_group, len(aligned.group_text)
    a_until = np.cumsum(np.bincount(a_group, minlength=groups))
    b_counts = np.bincount(b_group, minlength=groups)
    b_before = np.cumsum(b_counts) - b_counts
    ordered = np.empty(len(a_group) + len(b_group), object)
    ordered[np.arange(len(a_group)) + b_before[a_group]] = written(aligned.a.ids, a_group, "|")
    ordered[np.arange(len(b_group)) + a_until[b_group]] = written(aligned.b.ids, b_group, ";")
    start = 0
    for size in aligned.a.per_text + aligned.b.per_text:
        yield "".join(ordered[start : start + size].tolist())
        start += size


def pack(members: np.ndarray, counts: np.ndarray, width: int) -> list[bytes]:
    """A container for each run of ``counts`` document numbers under ``width``.

    Few numbers are written as 2 bytes each, many as one bit per document of the block. A
    list has an even length; bits are padded to an odd one, which tells them apart.
    """
    size = width // 16 * 2 + 3
    raw = members.astype("<u2").tobytes()
    ends = np.cumsum(counts)
    packed = [raw[s:e] for s, e in zip((2 * (ends - counts)).tolist(), (2 * ends).tolist(), strict=True)]
    for i in np.flatnonzero(2 * counts > size).tolist():
        bits = np.zeros(8 * size, np.uint8)
        bits[members[ends[i] - counts[i] : ends[i]]] = 1
        packed[i] = np.packbits(bits).tobytes()
    return packed


def unpack(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The document numbers in all containers, and the container each comes from."""
    size = np.fromiter(map(len, packed), np.int64, len(packed))
    lists = np.flatnonzero(size % 2 == 0)
    members = [np.frombuffer(b"".join([packed[i] for i in lists.tolist()]), "<u2")]
    owners = [np.repeat(lists, size[lists] // 2)]
    for i in np.flatnonzero(size % 2).tolist():
        members.append(np.flatnonzero(np.unpackbits(np.frombuffer(packed[i], np.uint8))))
        owners.append(np.full(len(members[-1]), i))
    return np.concatenate(members).astype(np.int64), np.concatenate(owners)


def _postings(text: np.ndarray, pair: np.ndarray, times: np.ndarray, width: int) -> pd.DataFrame:
    """One row per pair: its document count, link count and planes."""
    starts = np.flatnonzero(np.diff(pair, prepend=-1))
    owner = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(pair)))
    planes: list[list[bytes]] = [[] for _ in starts]
    most = np.maximum.reduceat(times, starts) if len(starts) else times
    for k in range(int(most.max(initial=0)).bit_length()):
        chosen = (times >> k) & 1 == 1
        counts = np.bincount(owner[chosen], minlength=len(starts))
        reached = np.flatnonzero(most >> k)
        for i, container in zip(reached.tolist(), pack(text[chosen], counts[reached], width), strict=True):
            planes[i].append(container)
    return pd.DataFrame(
        {
            "pair": pair[starts],
            "documents": np.bincount(owner, minlength=len(starts)),
            "links": np.add.reduceat(times, starts) if len(starts) else times,
            "planes": planes,
        }
    )


@cache
def _word_pattern(b: Pieces) -> re.Pattern:
    """Finds words with the white space before them, in a text that starts with a blank.

    A new word starts at blanks behind other characters; white space at the end belongs to
    the last word. Should a piece reach over such a place, the text stays whole.
    """
    beyond = re.compile(f"[^{WHITE}]\\x20")
    if any(beyond.search(piece.decode(errors="replace")) for piece in piece_bytes(b)):
        return re.compile("(?s).+")
    white, solid, breaks = f"[{WHITE}]", f"[^{WHITE}]", WHITE.replace(r"\x20", "")
    return re.compile(rf"{white}*+{solid}++(?:[{breaks}]{white}*+{solid}++)*+(?:{white}++\Z)?|{white}++\Z")


def _cut_words(words: list[str], a: Vocabulary, b: Pieces) -> tuple[np.ndarray, Aligned]:
    """Both cuts of different words, and which words both vocabularies give back in full.
    The others have no tokens."""
    a_bytes, b_bytes = token_bytes(a), piece_bytes(b)
    # The pieces' tokenizer puts the first blank back.
    b_tokens = processor(b).encode([word[1:] for word in words], num_threads=1)
    a_tokens = [encode(a, word) for word in words]
    whole = np.ones(len(words), bool)
    for i, word in enumerate(words):
        if not b"".join([b_bytes[t] for t in b_tokens[i]]) == word.encode() == b"".join([a_bytes[t] for t in a_tokens[i]]):
            whole[i], a_tokens[i], b_tokens[i] = False, [], []
    sizes = (np.fromiter(map(len, t), np.int64, len(t)) for t in (a_bytes, b_bytes))
    return whole, align(*(Cut.of(t, s) for t, s in zip((a_tokens, b_tokens), sizes, strict=True)))


def _index_block(keys: list, texts: list[str | None], a: Vocabulary, b: Pieces) -> Iterator[pd.DataFrame]:
    """The documents of a block with their measures, then its postings."""
    find, numbers = _word_pattern(b).findall, {}
    own_words = [
        np.array([numbers.setdefault(w, len(numbers)) for w in find(" " + text)] if text else [], np.int32)
        for text in texts
    ]
    whole, aligned = _cut_words(list(numbers), a, b)
    word, pair, times = links(aligned, len(piece_bytes(b)))
    n_links = np.zeros(len(whole), np.int64)
    np.add.at(n_links, word, times)
    groups = np.bincount(aligned.group_text, minlength=len(whole))
    of_word = np.stack([aligned.a.per_text, aligned.b.per_text, groups, n_links], axis=1)
    written = np.array([*_written(aligned), ""], object)[:-1]

    measures, digests = np.zeros((len(texts), len(_MEASURES)), np.int64), [""] * len(texts)
    for i, own in enumerate(own_words):
        if not len(own) or not whole[own].all():
            own_words[i] = own[:0]
            continue
        measures[i] = of_word[own].sum(axis=0)
        digests[i] = hashlib.sha256("".join(written[own].tolist())[:-1].encode()).hexdigest()
    documents = pd.DataFrame(measures, columns=list(_MEASURES))
    yield documents.assign(
        key=pd.Series(keys, dtype=object), slot=np.arange(len(texts)), groups_sha256=digests, planes=None
    )

    slot = np.repeat(np.arange(len(texts)), [len(own) for own in own_words])
    held, repeats = np.unique((slot << 32) + np.concatenate(own_words), return_counts=True)
    member, link = spread(held & 0xFFFFFFFF, np.bincount(word, minlength=len(whole)))
    found, times = add_equal((pair[link] << 16) + (held >> 32)[member], times[link] * repeats[member])
    yield _postings(found & 0xFFFF, found >> 16, times, len(texts)).assign(key=None, groups_sha256=None)


def _blocks(batches: Iterable[pd.DataFrame], most: int) -> Iterator[tuple[list, list]]:
    """Keys and texts in blocks of at most ``most`` documents and ``BLOCK_CHARACTERS``, which
    only a single text can exceed."""
    keys: list = []
    texts: list = []
    size = 0
    for batch in batches:
        for key, text in zip(batch["key"].tolist(), batch["text"].tolist(), strict=True):
            if texts and (size + len(text or "") > BLOCK_CHARACTERS or len(texts) == most):
                yield keys, texts
                keys, texts, size = [], [], 0
            keys.append(key)
            texts.append(text)
            size += len(text or "")
    if texts:
        yield keys, texts


@dataclass(frozen=True)
class PairIndex:
    """``documents``: key, block, slot and measures. ``postings``: per pair and block its
    document count, link count and planes; ``a`` and ``b`` are the token ids."""

    documents: DataFrame
    postings: DataFrame


def index_pairs(
    docs: DataFrame, a: Vocabulary, b: Pieces, key: str = "doc_id", text: str = "text"
) -> PairIndex:
    """Cut every whole text with both vocabularies and store the inverted index of pairs.

    Texts are encoded behind one blank, without special tokens. Null and empty texts have
    no tokens, nor have texts whose tokens do not give back their bytes, as when a
    vocabulary rewrites characters. Repeated rows count as documents of their own. Other
    columns are ignored.
    """
    b_size, most = len(piece_bytes(b)), BLOCK_DOCUMENTS
    key_type = docs.schema[key].dataType.simpleString()

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        for number, (keys, texts) in enumerate(_blocks(batches, most)):
            for kind, rows in enumerate(_index_block(keys, texts, a, b)):
                yield rows.assign(kind=kind, block=first + number).reindex(columns=columns)

    schema = (
        f"kind int, block long, key {key_type}, slot int, n_a long, n_b long, n_groups long, "
        "n_links long, groups_sha256 string, pair long, documents long, links long, planes array<binary>"
    )
    columns = [field.split()[0] for field in schema.split(", ")]
    path = run_folder(docs.sparkSession, "token-pairs")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(index, schema)
    rows.write.partitionBy("kind").parquet(path)
    stored = docs.sparkSession.read.schema(schema).parquet(path)
    return PairIndex(
        stored.where("kind = 0").select("key", "block", "slot", *_MEASURES, "groups_sha256"),
        stored.where("kind = 1").select(
            "pair",
            F.floor(F.col("pair") / b_size).cast("int").alias("a"),
            (F.col("pair") % b_size).cast("int").alias("b"),
            "block",
            "documents",
            "links",
            "planes",
        ),
    )


def pair_counts(index: PairIndex) -> DataFrame:
    """Per linked pair of ids: a, b, the documents that hold it, its links, and whether no
    other pair of the same a is in more documents (ties are all best)."""
    counts = index.postings.groupBy("pair", "a", "b").agg(
        F.sum("documents").alias("documents"), F.sum("links").alias("links")
    )
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    return counts.join(highest, "a").select(
        "pair", "a", "b", "documents", "links", (F.col("documents") == F.col("highest")).alias("best")
    )


def document_scores(index: PairIndex) -> DataFrame:
    """Per document with links (block, slot): n_best, its links whose pair is best for its
    a, and count_sum, the sum of the pair's document count over its links."""

    def score(block: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros((3, BLOCK_DOCUMENTS), np.int64)
        value = np.stack([block["best"], block["count"], np.ones(len(block))]).astype(np.int64)
        planes = block["planes"].tolist()
        for k in range(max(map(len, planes))):
            rows = [i for i, own in enumerate(planes) if len(own) > k]
            members, owners = unpack([planes[i][k] for i in rows])
            carried = value[:, np.array(rows)[owners]] << k
            for total, amount in zip(found, carried, strict=True):
                np.add.at(total, members, amount)
        slots = np.flatnonzero(found[2])
        return pd.DataFrame(
            {"block": block["block"].iloc[0], "slot": slots, "n_best": found[0][slots], "count_sum": found[1][slots]}
        )

    counts = pair_counts(index).select("pair", F.col("documents").alias("count"), "best")
    return (
        index.postings.select("pair", "block", "planes")
        .join(counts, "pair")
        .groupBy("block")
        .applyInPandas(score, "block long, slot int, n_best long, count_sum long")
    )


def alignment_report(
    docs: DataFrame, a: Vocabulary, b: Pieces, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: tokens of both vocabularies, groups and links, how many
    links are best for their a, the sum of their document counts, and a digest of the
    groups. Documents without tokens have zeros and an empty digest.
    """
    index = index_pairs(docs, a, b, key, text)
    return index.documents.join(document_scores(index), ["block", "slot"], "left").select(
        F.col("key").alias(key),
        *_MEASURES,
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
