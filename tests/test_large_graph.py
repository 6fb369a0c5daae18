"""Rerun the graph tests on the code path used when there are too many authors to broadcast."""

import pytest

from colophon.graph import network
from colophon.operators import joins
from tests import test_graph


@pytest.fixture(scope="module")
def as_if_large():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "FEW_ROWS", 0)
        patch.setattr(network, "LINKS_PER_LANE", 10)
        yield


@pytest.mark.parametrize(
    "check",
    [
        test_graph.test_collaboration_distance,
        test_graph.test_area_propagation,
        test_graph.test_pagerank_is_within_its_tolerance_of_the_exact_solution,
        test_graph.test_core_numbers,
        test_graph.test_separation,
        test_graph.test_betweenness,
        test_graph.test_communities_come_close_to_sequential_louvain,
    ],
)
def test_graph_jobs_with_salted_edges(spark, odd_dir, as_if_large, check):
    check(spark, odd_dir)
