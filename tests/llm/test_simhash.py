import random

import pytest

from tallyworks.llm import queries
from tallyworks.llm.components import connected_components
from tallyworks.llm.simhash import SimHashConfig, find_fingerprint_edges
from tallyworks.session import create_small_dataframe
from tallyworks.sources.datasets import table_path
from tests.comparing import assert_rows, rows_of
from tests.llm.brute_force import hamming_components, components, compute_simhash
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    replace_random_words,
    generate_text,
)


@pytest.mark.parametrize(
    "method",
    [
        SimHashConfig(shard_size=16),
        SimHashConfig(max_distance=3, segment_bits=8, axis_groups=5, shard_size=64),
    ],
)
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, configure, distributed, method
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 500})
    rng, fingerprints = random.Random(3), set()
    for center, size in [
        (0, 4),
        (2**64 - 1, 4),
        *[(rng.getrandbits(64), size) for size in [300] + [3] * 100],
    ]:
        fingerprints |= {
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
            for _ in range(size)
        }
    signed_fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    edges = rows_of(
        find_fingerprint_edges(
            create_small_dataframe(spark, zip(signed_fingerprints), "fingerprint long"),
            method,
        )
    )
    assert components(signed_fingerprints, edges) == hamming_components(
        signed_fingerprints, method.max_distance
    )


def test_connected_components_labels_path_and_star_graphs_by_min_node(spark):
    path_nodes = random.Random(5).sample(range(100, 200), 12)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(900, leaf) for leaf in range(300, 400)],
        (7, 8),
        (8, 7),
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_small_dataframe(spark, [*edges, (1, 1), (2, None)], "a long, b long")
    )
    assert_rows(
        components_df,
        [
            (node, min(component))
            for node, component in expected.items()
            if node != min(component)
        ],
    )


def test_simhash_groups_returns_fingerprint_and_min_doc_id_of_component(spark, root):
    versions = [generate_text(6, 500)]
    for seed in range(8):
        versions.append(replace_random_words(versions[-1], 1, seed))
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(reversed(versions)),
        (20, "Two\nWORDS"),
        (21, "two words "),
        (22, "a b c d e"),
    ]
    make_corpus_df(spark, rows).write.parquet(table_path(root, "documents"))

    fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    groups = hamming_components(value for _, value in fingerprints)
    assert any(len(group) > 2 for group in groups.values())

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in groups[value] and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    ]
    assert_rows(queries.simhash_groups(spark, root), expected)


def test_config_rejects_too_few_axis_groups():
    with pytest.raises(ValueError, match="axis groups"):
        SimHashConfig(max_distance=8, axis_groups=8)
