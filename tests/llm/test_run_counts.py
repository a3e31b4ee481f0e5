from collections import defaultdict
from random import Random

import numpy as np

from preyweb.llm import run_counts
from preyweb.llm.arrays import segment_offsets
from tests.support import create_df, collect_rows

SCHEMA = "host, cohort long, owner long, variant long, n_tokens long, tokens"


def test_frequent_ngrams_match_brute_force_despite_bucket_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(run_counts, "_HEADROOM", 1)
    monkeypatch.setattr(run_counts, "_SHARD_RUNS", 500)
    rng = Random(1)
    rows = []
    owners_by_ngram = defaultdict(set)
    for variant in range(200):
        host, owner = rng.choice("ab"), rng.randrange(60)
        tokens = [rng.randrange(25) for _ in range(rng.randrange(40))]
        for _ in range(rng.choice([1, 1, 4])):
            text = " ".join(map(str, tokens))
            rows.append((host, rng.randrange(9), owner, variant, len(tokens), text))
        tokenized_page = np.array(tokens, np.uint64), segment_offsets([len(tokens)])
        for fingerprint in run_counts.fingerprint_ngrams(*tokenized_page, 2)[
            0
        ].tolist():
            owners_by_ngram[host, fingerprint].add(owner)

    def tokenize(batch):
        token_arrays = [
            np.array(text.split(), np.uint64) for text in batch["tokens"].to_pylist()
        ]
        return np.concatenate(token_arrays), segment_offsets(
            list(map(len, token_arrays))
        )

    pages_df = create_df(spark, SCHEMA, rows)
    cohort_assignments = run_counts.assign_variants_to_cohorts(pages_df, min_share=0.05)
    expected = {
        (*key, len(owners)): 1
        for key, owners in owners_by_ngram.items()
        if len(owners) >= 3
    }
    assert 0 < len(expected) < len(owners_by_ngram)
    assert (
        collect_rows(
            run_counts.count_frequent_ngrams(pages_df, cohort_assignments, tokenize, 2)
        )
        == expected
    )
