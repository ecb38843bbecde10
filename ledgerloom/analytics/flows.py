"""Graph analytics on postings, with edges directed from the debit to the credit account."""

from pyspark.sql import DataFrame

from ledgerloom.functions.money import to_money
from ledgerloom.operators.components import (
    connected_components,
    find_cyclic_components,
    with_min_node_and_size,
)
from ledgerloom.operators.propagation import find_earliest_arrivals, page_rank
from ledgerloom.sources.scratch import Staged

_EDGE_COLUMNS = ("debet_account_rk AS src", "credit_account_rk AS dst")


def find_account_clusters(postings: DataFrame) -> DataFrame:
    """Cluster accounts by connected component of the posting graph.

    Small clusters indicate accounts that transact only with each other.
    """
    clusters = with_min_node_and_size(
        connected_components(postings.selectExpr(*_EDGE_COLUMNS))
    )
    return clusters.selectExpr(
        "node AS account_rk", "least_node AS cluster_id", "size AS cluster_size"
    )


def trace_unknown_funds(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find known accounts reachable from unknown ones, with the earliest date and minimum hops."""
    transfers = postings.filter("debet_amount > 0").selectExpr(
        *_EDGE_COLUMNS, "oper_date AS day"
    )
    known_nodes = accounts.selectExpr("account_rk AS node")
    unknown_nodes = (
        transfers.selectExpr("explode(array(src, dst)) AS node")
        .distinct()
        .subtract(known_nodes)
    )
    return find_earliest_arrivals(transfers, unknown_nodes).selectExpr(
        "node AS account_rk", "first_day AS first_date", "min_hops"
    )


def compute_account_pagerank(postings: DataFrame) -> DataFrame:
    """Compute each account's PageRank in the posting graph."""
    return page_rank(postings.selectExpr(*_EDGE_COLUMNS)).withColumnRenamed(
        "node", "account_rk"
    )


def find_circular_postings(postings: DataFrame) -> DataFrame:
    """Find accounts that transfer the same amount in a cycle within a single day."""
    edges = postings.filter("debet_amount > 0").selectExpr(
        "concat_ws(' ', oper_date, debet_amount) AS graph", *_EDGE_COLUMNS
    )
    return with_min_node_and_size(
        Staged(find_cyclic_components(edges)).rows
    ).selectExpr(
        "date(split_part(graph, ' ', 1)) AS oper_date",
        to_money("split_part(graph, ' ', 2)") + " AS debet_amount",
        "node AS account_rk",
        "least_node AS ring_id",
        "size AS ring_size",
    )
