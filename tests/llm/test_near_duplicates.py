import random
from collections import Counter

import numpy as np
import pytest

from smeltery.llm import near_duplicates
from smeltery.llm.components import connected_components
from smeltery.llm.minhash import MinHash
from smeltery.llm.near_duplicates import (
    BlockSize,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_keeps_extra_columns,
    documents,
    with_doc_ids,
    words,
)
from tests.support import assert_rows_equal, create_df, rows_of


def assert_equals_brute_force(spark, rows, **options):
    result = find_near_duplicates(documents(spark, *rows), **options)
    assert rows_of(result) == Counter(brute_force.near_duplicates(rows))


def apply_random_edits(tokens, num_edits, rng):
    edited = list(tokens)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"e{rng.random()}"
    return edited


def test_signature_collision_rates_match_independent_minhashes():
    minhash, num_pairs = MinHash(), 3_000
    shingle_hashes = np.random.default_rng(1).integers(-(2**63), 2**63, (num_pairs, 80))
    left, right = (
        minhash.signatures(np.full(num_pairs, 70), shingle_sets.flatten())
        for shingle_sets in (shingle_hashes[:, :70], shingle_hashes[:, 10:])
    )
    hash_matches = left == right
    assert hash_matches.mean() == pytest.approx(0.75, abs=0.005)
    assert hash_matches.mean(axis=0).var() == pytest.approx(
        0.75 * 0.25 / len(left), rel=0.15
    )
    band_matches = hash_matches.reshape(minhash.rows, minhash.bands, num_pairs).all(
        axis=0
    )
    assert (
        band_matches.mean() == pytest.approx(0.75**minhash.rows, abs=0.01)
        and band_matches.any(axis=0).all()
    )


def test_edge_case_rows_transitive_matches_and_exact_threshold(spark):
    base = words(1, 104)
    chain = words(2, 400)
    long_doc = words(3, 100_000)
    rows = [
        *with_doc_ids(EDGE_CASE_TEXTS * 2, 100),
        (-1, " ".join(base)),
        (1, " ".join(base[:79])),
        (2, " ".join(base[26:])),
        (None, " ".join(base)),
        *[(3, "\n".join(base).upper())] * 2,
        (4, "few words"),
        (5, "FEW\twords"),
        (5, "a second text"),
        (6, "a second text"),
        (7, "É"),
        (8, "é"),
        *[(60 - step, " ".join(chain[10 * step :][:100])) for step in range(30)],
        (2**40, " ".join(long_doc)),
        (2**41, " ".join(long_doc[10_000:])),
    ]
    assert_equals_brute_force(spark, rows)


@pytest.mark.parametrize(
    "block", [BlockSize(), BlockSize(documents=4), BlockSize(shingles=99)]
)
def test_clusters_near_threshold_match_brute_force_for_any_block_size(spark, block):
    rng, texts = random.Random(1), []
    for seed in range(3):
        variants = [words(seed, 100)]
        for _ in range(40):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randint(2, 4), rng)
            )
        texts += [" ".join(variant[rng.randrange(4) :]) for variant in variants]
    rng.shuffle(texts)
    assert_equals_brute_force(spark, with_doc_ids(texts), block=block)


def test_skewed_clusters_keep_tile_size_and_replication_bounded(spark, monkeypatch):
    rng = random.Random(1)
    base = words(1, 150)
    passage = words(2, 100)
    tile_sizes = []
    texts = [base] * 500 + [
        apply_random_edits(base, rng.randint(1, 6), rng) for _ in range(500)
    ]
    texts += [passage + words(f"own{i}", 30) for i in range(500)]
    rng.shuffle(texts)
    original_verify = near_duplicates._verify

    def verify_spy(tiles, *args):
        tile_sizes.extend(
            count for *_, count in tiles.groupBy("hub", "tile").count().collect()
        )
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    assert_equals_brute_force(
        spark, with_doc_ids(map(" ".join, texts)), block=BlockSize(documents=32)
    )
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 10 * len(texts)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = " ".join(words(1, 50))
    rows = [
        (2, text),
        (1, text + " more"),
        (1, text + " more"),
        (3, None),
        (4, None),
        (None, text),
    ]
    docs_df = documents(spark, *rows)
    docs_df = docs_df.select(docs_df.columns[::-1])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), *rows[2:])
    assert_keeps_extra_columns(deduplicated_df, docs_df)


def test_no_documents(spark):
    assert find_near_duplicates(documents(spark)).isEmpty()


def test_connected_components_on_long_chain_star_and_random_graph(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *[(node, 5_000) for node in range(1_000, 3_000)]]
    edges += [tuple(rng.sample(range(300, 700), 2)) for _ in range(250)]
    edges_df = create_df(
        spark, "one bigint, other bigint", *edges, *edges[:9], (-1, -1), (-2, None)
    )
    assert dict(
        connected_components(edges_df).collect()
    ) == brute_force.smallest_reachable(edges)
