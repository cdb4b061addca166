"""Token groups, pair counts and scores against a plain count over all documents."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starlog.llm import token_alignment
from starlog.llm.token_alignment import alignment_report, index_pairs, pack, pair_counts, unpack
from starlog.llm.vocabulary import (
    default_byte_level_vocabulary,
    default_pieces,
    encode,
    piece_bytes,
    processor,
    token_bytes,
)
from tests.llm.rows import documents, odd_documents, prose

# Made-up texts: scripts, repeats, marks that look special, and a character that one
# vocabulary writes as a blank.
TEXTS = {
    1: "The quick brown fox.", 2: "the the the the", 3: None, 4: "", 5: "  two  blanks \n",
    6: "<|endoftext|> </s> <s>", 7: "naïve café, Größe", 8: "Привет мир", 9: "東京と大阪 \U0001f600\U0001f600",
    10: "x" * 5_000, 11: "a▁b", 12: "The quick brown fox.", 13: " " * 50_000 + "end", 14: "\x00\x01",
}


def _groups(a: list[int], b: list[int], a_bytes: list[bytes], b_bytes: list[bytes]) -> list[tuple[list, list]]:
    groups, own_a, own_b, i, ends = [], [], [], 0, [0, 0]
    for token in a:
        own_a.append(token)
        ends[0] += len(a_bytes[token])
        while ends[1] < ends[0]:
            own_b.append(b[i])
            ends[1] += len(b_bytes[b[i]])
            i += 1
        if ends[0] == ends[1]:
            groups.append((own_a, own_b))
            own_a, own_b = [], []
    return groups


def _expected(texts: dict) -> dict[int, tuple]:
    """The report, token by token, with the published tokenizer libraries."""
    a, b = default_byte_level_vocabulary(), default_pieces()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    groups = {}
    for key, text in texts.items():
        raw = " " + (text or "")
        cuts = library.encode(raw, add_special_tokens=False).ids, processor(b).encode(text or "")
        joined = [b"".join(t[i] for i in ids) for t, ids in zip((token_bytes(a), piece_bytes(b)), cuts, strict=True)]
        valid = bool(text) and joined == [raw.encode()] * 2
        groups[key] = _groups(*cuts, token_bytes(a), piece_bytes(b)) if valid else []
    links = {k: Counter((x, y) for own_a, own_b in g for x in own_a for y in own_b) for k, g in groups.items()}
    held = Counter(pair for own in links.values() for pair in own)
    highest: dict[int, int] = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    result = {}
    for key, own in links.items():
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups[key])
        result[key] = (
            sum(len(g[0]) for g in groups[key]), sum(len(g[1]) for g in groups[key]), len(groups[key]),
            sum(own.values()), sum(n for p, n in own.items() if held[p] == highest[p[0]]),
            sum(n * held[p] for p, n in own.items()), hashlib.sha256(written.encode()).hexdigest() if written else "",
        )
    return result


@pytest.mark.parametrize("block", [1 << 16, 3])
def test_report_equals_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_DOCUMENTS", block)
    texts = TEXTS | {100 + i: prose(i % 7, 60) for i in range(12)}
    got = alignment_report(documents(spark, texts), default_byte_level_vocabulary(), default_pieces())
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == _expected(texts)


def test_pairs_of_equal_words(spark):
    a, b = default_byte_level_vocabulary(), default_pieces()
    docs = documents(spark, {1: "the the", 2: "the", 3: "The"})
    rows = pair_counts(index_pairs(docs, a, b)).collect()
    got = {(token_bytes(a)[r["a"]], piece_bytes(b)[r["b"]]): (r["documents"], r["links"], r["best"]) for r in rows}
    assert got == {(b" the", b" the"): (2, 3, True), (b" The", b" The"): (1, 1, True)}


def test_containers_keep_their_members():
    rng = np.random.default_rng(1)
    own = [np.flatnonzero(rng.random(900) < share) for share in (0, 0.01, 0.05, 0.07, 0.5, 1)]
    members, owners = unpack(pack(np.concatenate(own), np.array([len(o) for o in own]), 900))
    assert [sorted(members[owners == i].tolist()) for i in range(len(own))] == [o.tolist() for o in own]


@pytest.mark.parametrize("text", [" " * 1_200_000, "a" + "\n" * 20_000 + "b", "\t" * 15_000 + " b"])
def test_long_white_space_is_encoded_like_any(text):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert encode(default_byte_level_vocabulary(), text) == library.encode(text, add_special_tokens=False).ids


def test_odd_rows_and_an_empty_table(spark):
    docs = odd_documents(spark)
    a, b = default_byte_level_vocabulary(), default_pieces()
    assert alignment_report(docs, a, b).count() == docs.count()
    assert alignment_report(docs.limit(0), a, b).count() == 0
