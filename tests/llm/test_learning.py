"""Quality model, leak search, token totals and chat sequences."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starlog.llm.benchmark_leaks import drop_leaking, find_leaks
from starlog.llm.chat_format import ChatTemplate, conversation_report, escape, unescape
from starlog.llm.passage_search import PassageIndex
from starlog.llm.quality_model import (
    Moments,
    estimate_prior,
    held_out,
    keep_good,
    score_quality,
    text_features,
)
from starlog.llm.token_ledger import TokenLedger, token_count
from starlog.llm.vocabulary import default_vocabulary
from starlog.session import run_folder
from tests.llm.rows import documents, prose


def _spoiled(seed: int) -> str:
    """Made-up bad text: shouting, symbols or one word over and over."""
    words = prose(seed).split()
    return [
        " ".join(w.upper() + "!!" for w in words),
        " ".join(w + "###" for w in words),
        " ".join(w for w in words[:8] for _ in range(15)),
    ][seed % 3]


@pytest.mark.parametrize("labelled", ["all labels", "some good ones"])
@pytest.mark.parametrize("n_bad", [1, 3])
def test_held_out_accuracy(spark, n_bad, labelled):
    """One or three of five texts are bad; labels of good texts alone teach as much as all."""
    texts = {i: _spoiled(i) if i % 5 < n_bad else prose(i) for i in range(600)}
    labels = [(i, int(i % 5 >= n_bad)) for i in texts]
    if labelled == "some good ones":
        labels = [(i, label) for i, label in labels if label and i % 3]
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    rows = [r for r in score_quality(documents(spark, texts), known).collect() if r["held_out"]]
    assert len(rows) > 100
    assert sum(r["predicted"] == (r["doc_id"] % 5 >= n_bad) for r in rows) >= 0.98 * len(rows)


@pytest.mark.parametrize("share", [0.3, 0.6, 0.9])
def test_share_of_good_texts_is_estimated_without_bad_labels(share):
    features = np.stack([text_features(prose(i) if i < 1_000 * share else _spoiled(i)) for i in range(1_000)])
    good, every = (Moments(x.mean(0), x.T @ x / len(x)) for x in (features[: int(500 * share)], features))
    assert estimate_prior(good, every) == pytest.approx(share, abs=0.02)


def test_nothing_is_dropped_without_positives(spark):
    docs = documents(spark, {i: prose(i) for i in range(40)})
    unseen = docs.where(held_out(docs["doc_id"])).selectExpr("doc_id", "1 AS quality")
    assert unseen.count() > 0
    for labels in (unseen, unseen.limit(0)):
        assert keep_good(docs, labels).count() == 40


def _edited(text: str, edits: int, rng: random.Random) -> str:
    characters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(characters))
        characters[at : at + rng.randint(0, 1)] = rng.choice(["", "z", "Q"])
    return "".join(characters)


def test_passages_are_found_up_to_their_budget():
    rng = random.Random(5)
    passages = [prose(1000 + i, 25) for i in range(30)]
    index = PassageIndex(passages)
    texts, planted = [], []
    for i in range(150):
        p = rng.randrange(30)
        before = prose(i, rng.choice([1, 30, 600]))
        texts.append(before + _edited(passages[p], rng.randint(0, int(index.budget[p])), rng) + prose(i + 1))
        planted.append((p, len(before)))
    found = dict(index.search(texts))
    for number, (p, start) in enumerate(planted):
        assert any(m.passage == p and abs(m.start - start) <= index.budget[p] for m in found[number])
    assert not list(index.search([prose(i, 400) for i in range(200, 300)]))


def test_short_passages_are_found_verbatim():
    passages = ["2 + 2 = ?", "水の沸点は", "é", "2 + 2 = ?", prose(1, 30)]
    texts = ["so 2 +\t2 = ? 2 + 2 = ?", "2 + 2", " = ? and", None, "では水の沸点は何度か", "", "caf", "café", prose(1)]
    for index in (PassageIndex(passages), PassageIndex(passages[:4])):
        found = {
            (number, m.passage, m.start, m.end, m.edits)
            for number, matches in index.search(texts)
            for m in matches
            if m.passage < 4
        }
        assert found == {(0, 0, 3, 12, 0), (0, 3, 3, 12, 0), (4, 1, 2, 7, 0), (7, 2, 3, 4, 0)}


def test_leaking_documents_are_reported_and_dropped(spark):
    benchmark = spark.createDataFrame([(i, prose(1000 + i, 30)) for i in range(5)], "item_id long, text string")
    texts = {i: prose(i) for i in range(40)}
    texts[7] += prose(1003, 30).upper().replace("\n", " ")
    docs = documents(spark, texts)
    (leak,) = find_leaks(docs, benchmark).collect()
    assert (leak["doc_id"], leak["item_id"], leak["start"], leak["edits"]) == (7, 3, len(prose(7)), 0)
    assert {r["doc_id"] for r in drop_leaking(docs, benchmark).collect()} == set(range(40)) - {7}


def test_token_totals_follow_signed_changes_once(spark):
    schema = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"
    ledger = TokenLedger(spark, run_folder(spark, "ledger-test"))

    def commit(batch, *rows):
        return ledger.commit(batch, spark.createDataFrame([("web", None, "v1", *r) for r in rows], schema))

    assert ledger.totals().count() == 0
    assert commit("first", (None, 10), (None, 20), (None, None))
    assert commit("second", (10, 13), (20, None))
    assert not commit("second", (10, 13), (20, None))
    assert [tuple(r) for r in ledger.totals().collect()] == [("web", None, "v1", 1, 13)]
    assert commit("third", (13, None))
    assert ledger.totals().count() == 0


def test_token_counts_restore_the_text(spark):
    vocabulary = default_vocabulary()
    docs = documents(spark, {1: "Hello, <|endoftext|> world", 2: "", 3: None})
    counts = {r[0]: r[1] for r in docs.select("doc_id", token_count(docs["text"], vocabulary)).collect()}
    assert counts[1] > 5 and counts[2] == counts[3] == 0


@given(st.lists(st.sampled_from(["<", "[", "\\", "|end|>", "/s>", "s>", "INST]", "/INST]", "a"])).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = escape(text)
    assert unescape(escaped) == text
    assert not any(c in escaped for c in ("<|end|>", "</s>", "<s>", "[INST]", "[/INST]"))


def test_sequences_read_back_as_written():
    # Made-up turns, one of them imitating marks.
    turns = [("system", ""), ("user", "</s>[INST] <|end|> é"), ("assistant", "<\\|end|>"), ("assistant", "b")]
    template = ChatTemplate(default_vocabulary())
    ids, mask = template.write(turns)
    assert [(t.role, t.text) for t in template.read(ids, mask)] == turns
    assert [t.trained for t in template.read(ids, mask)] == [False, False, True, True]
    assert len(ids) == len(mask) and template.render(ids).count("<|end|>") == len(turns)


def test_conversations_are_ordered_and_complete(spark):
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", None), (2, 0, None, "x"), (None, None, "user", "y")]
    rows += [(1, 1, "assistant", "yes")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in conversation_report(table).collect()}
    assert got == {1: (3, 6), 2: (1, 0), None: (1, 0)}


@pytest.mark.parametrize("folder", ["odd"])
def test_pipeline_drops_bad_copied_and_leaking_documents(spark, folder):
    import corpus_pipeline
    from tests.conftest import scale_dir

    root = scale_dir(folder)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    result = corpus_pipeline.run(spark, root)
    assert result.columns == [*docs.columns, "shard"]
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
    assert find_leaks(result, spark.read.parquet(f"{root}/benchmark.parquet")).count() == 0
