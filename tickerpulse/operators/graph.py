"""Iterative graph jobs over DataFrames: connected components and PageRank.

Both iterate joins and aggregations until a fixed point.  Every few rounds
the state is written to the session's shared checkpoint folder and read
back, so the lineage, and the work a lost executor forces Spark to redo,
stays bounded; the convergence test is a single aggregate per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.session import materialize


def _star_round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star pass over links (node, low) with low < node.

    The large-star pass hangs every greater neighbour of a node on the least
    node of its neighbourhood; the small-star pass then joins the lesser
    neighbours of a node under their least one.  Both keep components as
    they are and roughly halve the depth of every chain.
    """
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    wide = both.filter(F.col("low") > F.col("node")).join(least, "node").select(
        F.col("low").alias("node"), F.col("least").alias("low")
    ).distinct()
    least = wide.groupBy("node").agg(F.min("low").alias("least"))
    hung = wide.join(least, "node").filter(F.col("low") != F.col("least")).select(
        F.col("low").alias("node"), F.col("least").alias("low")
    )
    return hung.unionByName(least.select("node", F.col("least").alias("low"))).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst), taken as undirected.

    ``component`` is the least node of the connected component.  Alternating
    star passes shrink every component to a star around its least node; the
    number of rounds grows with the logarithm of the longest path, not with
    its length, and the loop ends only when a round changes nothing.  Links
    with a null end and links of a node to itself connect nothing.
    """
    low, high = F.least("src", "dst"), F.greatest("src", "dst")
    ends = edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    links = materialize(
        ends.filter(F.col("src") != F.col("dst")).select(high.alias("node"), low.alias("low")).distinct(), "components"
    )
    mark = (F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low")))
    state = links.agg(*mark).first()
    while state[0]:
        links = materialize(_star_round(links), "components")
        before, state = state, links.agg(*mark).first()
        if state == before:
            break
    return links.select("node", F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component, size): component is the least node of its connected component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` and is
    taken as undirected.  Nodes without a link are components of their own.
    """
    labels = nodes.select("node").distinct().join(component_labels(edges), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    labels = materialize(labels, "components")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def hashtag_communities(current_tweets_tags: DataFrame, cooccurrence: DataFrame, min_tweets: int = 5) -> DataFrame:
    """Communities of hashtags: components of the graph of pairs used together in ``min_tweets`` tweets."""
    nodes = current_tweets_tags.select(F.explode("tags").alias("node"))
    edges = cooccurrence.filter(F.col("tweets") >= min_tweets).select(
        F.col("tag_a").alias("src"), F.col("tag_b").alias("dst")
    )
    cc = connected_components(nodes, edges)
    return cc.select(F.col("node").alias("hashtag"), F.col("component").alias("community"), "size")


RETWEET_PATTERN = "^RT @([A-Za-z0-9_]+):"


def retweet_edges(current_tweets: DataFrame) -> DataFrame:
    """(src, dst, weight): author -> '@handle' for each retweet, weight = retweets counted."""
    handle = F.regexp_extract("text", RETWEET_PATTERN, 1)
    rt = current_tweets.filter(F.col("author_id").isNotNull() & (handle != "")).select(
        F.col("author_id").alias("src"), F.concat(F.lit("@"), F.lower(handle)).alias("dst")
    )
    return rt.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def retweet_components(edges: DataFrame) -> DataFrame:
    """(node, component, size): accounts linked by retweets, in any direction and over any number of steps."""
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    return connected_components(nodes, edges)


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    check_every: int = 10,
    max_rounds: int = 2000,
) -> DataFrame:
    """(node, pagerank) over weighted directed edges (src, dst, weight).

    Transitions are proportional to edge weight; the rank of nodes without
    out-edges is spread evenly over all nodes; ranks sum to 1.

    Because dangling rank is spread like the teleport term, the ranks are
    the normalised solution of ``x = (1 - d) / n + d * P^T x`` with the
    dangling rows of P left empty.  Each round then reads the previous
    ranks once (one join and one aggregation, no global scalar), so rounds
    can be chained lazily between checkpoints; the sum is taken once at the
    end.  Iteration stops when ``check_every`` rounds change the ranks by
    less than ``tol`` (L1); ranks that have not settled after ``max_rounds``
    are an error, never a result.
    """
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    trans = materialize(
        edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("w_out")).alias("p")), "pagerank_edges"
    )
    nodes = materialize(
        edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct(),
        "pagerank_nodes",
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("pagerank"))
    base = F.lit((1 - damping) / n)
    x = materialize(nodes.select("node", base.alias("x")), "pagerank")
    rounds = 0
    while rounds < max_rounds:
        prev = x
        for _ in range(check_every):
            inflow = trans.join(x.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
                F.sum(F.col("p") * F.col("x")).alias("inflow")
            )
            x = nodes.join(inflow, nodes.node == inflow.dst, "left").select(
                "node", (base + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("x")
            )
            rounds += 1
        x = materialize(x, "pagerank")
        delta = x.join(prev.withColumnRenamed("x", "old"), "node").agg(
            F.sum(F.abs(F.col("x") - F.col("old"))).alias("l1")
        ).first()["l1"]
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_rounds} rounds")
    total = x.agg(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("pagerank"))
