"""Queries keyed on normalized text, against plain Python over the same rows."""

from __future__ import annotations

import itertools
from collections import defaultdict

from starlog.functions.text import normalize_key
from starlog.operators import tags
from starlog.sources.tables import read_table

from tests.conftest import scale_dir


def test_tag_counts_normalized_matches_python(spark):
    for scale in ("sf0.01", "odd"):
        t = read_table(spark, scale_dir(scale), "tags")
        rows = t.select("user_id", "movie_id", "tag").collect()
        want_rows, want_users = defaultdict(int), defaultdict(set)
        for r in rows:
            key = normalize_key(r["tag"])
            if key:
                want_rows[(r["movie_id"], key)] += 1
                want_users[(r["movie_id"], key)].add(r["user_id"])
        got = {(r[0], r[1]): (r[2], r[3]) for r in tags.tag_counts_normalized(t).collect()}
        want = {k: (n, len(want_users[k])) for k, n in want_rows.items()}
        assert got == want


def test_tag_vocabulary_match_matches_python(spark):
    for scale in ("sf0.01", "odd"):
        folder = scale_dir(scale)
        t = read_table(spark, folder, "tags").collect()
        vocab = {r["tag_id"]: r["tag"] for r in read_table(spark, folder, "genome_tags").collect()}
        by_text = {text: tid for tid, text in vocab.items()}
        written = {(r["movie_id"], by_text[normalize_key(r["tag"])]) for r in t if normalize_key(r["tag"]) in by_text}
        sums = defaultdict(lambda: [0, 0.0, 0, 0.0])
        for r in read_table(spark, folder, "genome_scores").collect():
            acc = sums[r["tag_id"]]
            i = 0 if (r["movie_id"], r["tag_id"]) in written else 2
            acc[i] += 1
            acc[i + 1] += r["relevance"]
        scores = read_table(spark, folder, "genome_scores")
        got = {r["tag_id"]: r for r in tags.tag_vocabulary_match(read_table(spark, folder, "tags"), read_table(spark, folder, "genome_tags"), scores).collect()}
        assert set(got) == set(sums)
        for tid, (nt, st, no, so) in sums.items():
            row = got[tid]
            assert (row["tagged_titles"], row["other_titles"], row["tag"]) == (nt, no, vocab.get(tid))
            if nt:
                assert abs(row["tagged_mean_relevance"] - st / nt) < 1e-9
            if no:
                assert abs(row["other_mean_relevance"] - so / no) < 1e-9
