"""Texts that once led operators astray: code, other scripts, numbers in running text.

All numbers, names and texts are made up for the tests.
"""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from starlog.llm import near_duplicates, personal_data, quality_rules, secret_scan
from starlog.llm.near_duplicates import linked_prints, merge_links
from starlog.llm.passage_search import PassageIndex, characters, single
from starlog.llm.token_ledger import TokenLedger
from starlog.session import run_folder
from tests.llm.rows import documents


def _least_edits(passage: str, text: str) -> int:
    """Fewest edits between the passage and any part of the text, by full alignment."""
    a, b = (codes[single(codes)].tolist() for codes in (characters(passage), characters(text)))
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j - 1] + (x != y), previous[j] + 1, row[-1] + 1))
    return min(row)


def _code(seed: int, lines: int, depth: int) -> str:
    rng = random.Random(seed)
    names = ["value", "total", "items", "index", "count", "result", "left", "right"]
    return "\n".join(
        " " * 4 * rng.randint(0, depth) + f"{rng.choice(names)}{rng.randint(0, 99)} = {rng.choice(names)}({rng.randint(0, 999)})"
        for _ in range(lines)
    )


def test_search_equals_full_alignment_of_indented_text():
    passages = [_code(i, 4, 4) for i in range(12)] + ["a ------ b ------ c ...... d"]
    index = PassageIndex(passages)
    rng = random.Random(1)
    texts = []
    for i in range(40):
        copy = list(rng.choice(passages))
        for _ in range(rng.randint(0, 12)):
            copy[rng.randrange(len(copy))] = rng.choice(["x", "", "  "])
        texts.append(_code(100 + i, 2, 5) + "\n" + "".join(copy) + "\n" + _code(200 + i, 2, 5))
    found = {(n, m.passage): m.edits for n, matches in index.search(texts) for m in matches}
    for n, text in enumerate(texts):
        for p, passage in enumerate(passages):
            edits = _least_edits(passage, text)
            assert found.get((n, p)) == (edits if edits <= index.budget[p] else None)


def test_deep_indentation_costs_no_time():
    index = PassageIndex(_code(i, 12, 3) for i in range(164))
    texts = [_code(1_000 + i, 40, 5) for i in range(100)]
    start = time.process_time()
    assert not list(index.search(texts))
    assert time.process_time() - start < 5


def test_account_numbers_are_found_whatever_follows(spark):
    number = "AT61 1904 3002 3457 3201"
    texts = {i: f"IBAN {number}{tail}" for i, tail in enumerate(["", ".", " BIC OPSKATWW", " EUR", " NOW 2024"])}
    texts[9] = "IBAN AT61 1904 3002 3457 3202 BIC OPSKATWW"
    found = personal_data.find_personal_data(documents(spark, texts)).collect()
    got = {r["doc_id"]: [(s["start"], s["found"]) for s in r["spans"] if s["kind"] == "account"] for r in found}
    assert got == {i: [(5, number)] if i < 9 else [] for i in texts}


def test_names_with_numbers_are_no_secrets_but_random_strings_are(spark):
    harmless = [
        "the-quick-brown-fox-2024-review",
        "blog/2024/05/how-we-built-our-new-platform",
        "src/main/java/Utf8JsonWriterFactory2Test",
    ]
    rng = random.Random(5)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    drawn = ["".join(rng.choice(alphabet) for _ in range(32)) for _ in range(200)]
    rows = secret_scan.find_secrets(documents(spark, dict(enumerate(harmless + drawn)))).collect()
    reported = {r["doc_id"] for r in rows if r["spans"]}
    assert not reported & {0, 1, 2}
    assert len(reported) >= 190


def test_ordinary_texts_of_other_scripts_are_kept(spark):
    good = {
        1: "Вчера вечером мы долго гуляли по старому городу и говорили о книгах, которые читали летом. "
        "Потом пошёл дождь, и пришлось вернуться домой раньше, чем хотелось.",
        2: "कल शाम हम पुराने शहर में देर तक घूमे और उन किताबों के बारे में बात की जो हमने गर्मियों में पढ़ी थीं। "
        "फिर बारिश होने लगी और हमें जल्दी घर लौटना पड़ा।",
        3: "어제 저녁 우리는 오래된 도시를 천천히 걸으며 여름에 읽은 책들에 대해 오래 이야기했다. "
        "그러다 비가 내리기 시작해서 생각보다 일찍 집으로 돌아와야 했다. 그래도 참 즐거운 하루였다.",
    }
    bad = {11: "КУПИТЕ СЕЙЧАС СКИДКА " * 12, 12: "अभी खरीदें " * 30, 13: "### $$$ 지금 *** %%% 구매 &&& " * 9}
    rows = quality_rules.quality_report(documents(spark, good | bad)).collect()
    assert {r["doc_id"] for r in rows if r["kept"]} == set(good)


def test_a_batch_without_changes_is_committed_once(spark):
    schema = "source string, lang string, tokenizer string, old_tokens long, new_tokens long, batch string"
    ledger = TokenLedger(spark, run_folder(spark, "ledger-test"))
    one = spark.createDataFrame([("web", "en", "v1", None, 5, "own batch")], schema)
    assert ledger.commit("a", one.limit(0))
    assert not ledger.commit("a", one)
    assert ledger.totals().count() == 0
    assert ledger.commit("b", one)
    assert [tuple(r) for r in ledger.totals().collect()] == [("web", "en", "v1", 1, 5)]


@pytest.mark.parametrize("shard_size", [60, 200])
def test_scattered_fingerprints_are_dealt_until_shards_fit(spark, monkeypatch, shard_size):
    """Overfull shards get fresh trees; variants, made for dense families, stay unused."""

    def unused(prints, bits):
        assert prints.isEmpty()
        return prints.selectExpr("print AS a", "print AS b")

    monkeypatch.setattr(near_duplicates, "SHARD_SIZE", shard_size)
    monkeypatch.setattr(near_duplicates, "SAMPLE", 64)
    monkeypatch.setattr(near_duplicates, "links_by_variants", unused)
    rng = np.random.default_rng(3)
    points = rng.integers(0, 1 << 63, 3_000, dtype=np.uint64)
    near = points[:500] ^ (np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64))
    prints = np.unique(np.concatenate([points, near])).view(np.int64)
    df = spark.createDataFrame([(int(p),) for p in prints], "print long")
    got = {r["a"]: r["b"] for r in merge_links(linked_prints(df)).collect()}
    pairs = zip(points[:500].view(np.int64).tolist(), near.view(np.int64).tolist(), strict=True)
    assert got == {max(p): min(p) for p in pairs}
