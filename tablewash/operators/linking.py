"""Record linkage: group records that are transitively connected through shared values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.cells import column
from tablewash.operators.skew import HOT_KEY_ROWS, find_hot_keys, lookup_join
from tablewash.sources.scratch import Scratch, materialize


def link_cases(df: DataFrame, record_column: str, link_column: str) -> DataFrame:
    """Group records into cases, where a case is a set of records transitively connected by non-null link values.

    No record pairs are generated. Each record maps to its smallest link value, and only records with
    multiple values add edges between those values, so a value shared by millions of records adds no edges.

    Returns:
        One row per non-null record, with its ``case_id`` (the smallest record in the case) and the
        case's record and link value counts as ``case_records`` and ``case_links``.
    """
    links_df = df.select(
        column(record_column).alias("record"), column(link_column).alias("link")
    )
    with Scratch(df.sparkSession, "links") as scratch:
        pairs = scratch.store(links_df.filter(F.isnotnull("record")).distinct())
        records = pairs.groupBy("record").agg(
            F.min("link").alias("node"), F.count("link").alias("links")
        )
        edges = lookup_join(
            pairs, records.filter(F.col("links") > 1), ["record"]
        ).select("node", "link")
        components = connected_components(edges)
        joined = lookup_join(records, components, ["node"], "left")
        members = materialize(
            joined.select("record", F.coalesce("component", "node").alias("component")),
            "members",
        )

    cases = (
        members.filter(F.isnotnull("component"))
        .groupBy("component")
        .agg(F.min("record").alias("case_id"), F.count("*").alias("case_records"))
        .join(
            components.groupBy("component").agg(F.count("*").alias("case_links")),
            "component",
            "left",
        )
        .fillna({"case_links": 1})
    )
    return lookup_join(members, cases, ["component"], "left").select(
        F.col("record").alias(record_column),
        F.coalesce("case_id", "record").alias("case_id"),
        F.coalesce("case_records", F.lit(1)).alias("case_records"),
        F.coalesce("case_links", F.lit(0)).alias("case_links"),
    )


def connected_components(
    edges: DataFrame, *, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, given a two-column undirected edge list.

    A component is identified by one of its nodes. Randomised contraction
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020) runs until no edges
    remain: each node merges into the node with the lowest hash among itself and its neighbours. Each
    iteration removes a constant fraction of the nodes, even on a long path. Nodes with more than
    ``hot_key_rows`` neighbours are detected once per iteration and salted in all of that iteration's joins.
    """
    with Scratch(edges.sparkSession, "graph") as scratch:
        graph, edge_count = scratch.store_counted(
            _simplify_graph(edges.toDF("node", "other"))
        )
        iterations = []
        while edge_count:
            endpoints = graph.select(F.explode(F.array("node", "other")).alias("node"))
            hot_keys = (
                find_hot_keys(endpoints, ["node"], hot_key_rows)
                if edge_count > hot_key_rows
                else {}
            )
            node_mapping, relabeled = (
                scratch.store(_merge_targets(graph, len(iterations))),
                graph,
            )
            for _ in ("one end", "the other end"):
                relabeled = lookup_join(relabeled, node_mapping, ["node"], hot=hot_keys)
                relabeled = relabeled.select(
                    F.col("other").alias("node"), F.col("component").alias("other")
                )
            contracted, edge_count = scratch.store_counted(_simplify_graph(relabeled))
            scratch.discard(graph)
            graph = contracted
            iterations.append((node_mapping, hot_keys))

        components = (
            iterations.pop()[0] if iterations else graph.toDF("node", "component")
        )
        for node_mapping, hot_keys in reversed(iterations):
            joined = lookup_join(
                node_mapping.toDF("member", "node"),
                components,
                ["node"],
                "left",
                hot=hot_keys,
            )
            components = joined.select("member", F.coalesce("component", "node")).toDF(
                "node", "component"
            )
        return materialize(components, "components")


def _simplify_graph(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _merge_targets(graph: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into: itself or a neighbour.

    Hashing alone would contract only some leaves of a star graph at a time, so on even iterations a leaf
    always merges into its neighbour. Doing so on every iteration would only swap an isolated edge's endpoints.
    """
    directed_edges = graph.select(
        F.stack(F.lit(2), "node", "other", "other", "node").alias("node", "other")
    )
    neighbours = directed_edges.groupBy("node").agg(
        F.min_by("other", F.xxhash64(F.lit(iteration), "other")).alias("lowest"),
        F.count("*").alias("degree"),
    )
    should_merge = F.xxhash64(F.lit(iteration), "lowest") < F.xxhash64(
        F.lit(iteration), "node"
    )
    if iteration % 2 == 0:
        should_merge |= F.col("degree") == 1
    return neighbours.select(
        "node",
        F.when(should_merge, F.col("lowest"))
        .otherwise(F.col("node"))
        .alias("component"),
    )
