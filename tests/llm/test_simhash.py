import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tellerline.llm.simhash import (
    SimHashSettings,
    covering_masks,
    drop_near_duplicates,
    cluster_fingerprints,
    cluster_near_duplicates,
)
from tests.builders import table
from tests.llm.plain import (
    fingerprint,
    find_connected_components,
    reference_simhash_components,
)
from tests.llm.texts import (
    assert_preserves_extra_columns,
    documents,
    make_edge_case_rows,
    sort_null_safe,
    make_random_text,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def make_near_duplicate_rows() -> list[tuple]:
    original = make_random_text(1, 700)
    variants = [
        (doc_id, f"{original} {make_random_text(doc_id, doc_id % 12)}")
        for doc_id in range(10, 60)
    ]
    return [
        *variants,
        (1, "Two Words"),
        (2, "two\nwords"),
        (3, "one"),
        (4, make_random_text(2, 100)),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    for fixed_mask in (0, covering_masks(0, 2)[0]):
        masks = covering_masks(fixed_mask, radius)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert len(masks) == 2 ** (radius + 1) - 1 and all(
            mask & fixed_mask == fixed_mask != mask for mask in masks
        )
        assert all(
            any(mask & sum(bits) == 0 for mask in masks)
            for bits in combinations(free_bits, radius)
        )


@pytest.mark.parametrize("bucket_limit", [4, 256])
def test_oversized_buckets_preserve_connected_components(spark, bucket_limit):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bits = [1 << bit for bit in range(0, 64, 3)]
    fingerprints = {
        centre ^ sum(rng.sample(bits, rng.randrange(7)))
        for centre in centres
        for _ in range(200)
    }
    fingerprints_df = table(
        spark, "fingerprint long", [(to_signed_int64(value),) for value in fingerprints]
    )
    clusters = defaultdict(set)
    for row in cluster_fingerprints(
        fingerprints_df, SimHashSettings(bucket_limit=bucket_limit)
    ).collect():
        clusters[row.component].add(row.fingerprint % 2**64)
    expected = {
        component
        for component in find_connected_components(fingerprints, 2).values()
        if len(component) > 1
    }
    assert set(map(frozenset, clusters.values())) == expected


def test_clusters_match_reference_on_near_duplicates_and_edge_cases(spark):
    expected = [
        (doc_id, to_signed_int64(value), component_id)
        for doc_id, value, component_id in reference_simhash_components(
            make_near_duplicate_rows()
        )
    ]
    assert (
        max(
            Counter(
                component_id for _, component_id in {row[1:] for row in expected}
            ).values()
        )
        > 3
    )
    assert sort_null_safe(
        cluster_near_duplicates(documents(spark, make_near_duplicate_rows())).collect()
    ) == sort_null_safe(expected)


def test_keeps_exactly_one_row_per_cluster(spark):
    deduplicated = drop_near_duplicates(
        documents(spark, make_near_duplicate_rows())
    ).collect()
    reference_rows = reference_simhash_components(make_near_duplicate_rows())
    components = find_connected_components({value for _, value, _ in reference_rows}, 2)
    canonical_ids = {
        components[value]: component_id for _, value, component_id in reference_rows
    }
    assert (
        len(deduplicated) == len(canonical_ids)
        and {components[fingerprint(row.text)]: row.doc_id for row in deduplicated}
        == canonical_ids
    )
    assert_preserves_extra_columns(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
