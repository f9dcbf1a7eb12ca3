"""Connected components of records linked by shared identifiers or by pairs.

Each round maps every node to its smallest neighbour (or itself) and contracts
the links onto the nodes reached.  Links inside a component disappear, so the
work shrinks from round to round, and the number of rounds grows with the
logarithm of the component, not with its longest chain.  Every round is stored in
the shared folder, which cuts the lineage and gives Spark exact sizes to choose
its joins by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.session import save_table


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node of its component.

    ``pairs`` has two columns of one orderable type, the linked nodes, in any
    order and with repeats.  Returns (node, label) for nodes with a link to
    another node; rows with a NULL or with a node linked to itself add nothing.
    """
    first, second = pairs.columns
    links = save_table(pairs.select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))
                       .where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("a") < F.col("b"))), "links")
    labels = None
    while labels is None or not links.isEmpty():
        neighbours = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                                   F.struct(F.col("b").alias("node"), F.col("a").alias("other")))))
        parents = save_table(neighbours.groupBy("node").agg(F.min("other").alias("other"))
                             .select("node", F.least("node", "other").alias("parent")), "parents")
        if labels is None:
            labels = parents.withColumnRenamed("parent", "label")
        else:
            labels = save_table(labels.join(parents.toDF("label", "parent"), "label", "left")
                                .select("node", F.coalesce("parent", "label").alias("label")), "labels")
        moved = links.join(parents.toDF("a", "to_a"), "a").join(parents.toDF("b", "to_b"), "b")
        links = save_table(moved.where(F.col("to_a") != F.col("to_b"))
                           .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                           .distinct(), "links")
    return labels


def min_label_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component, nodes being linked through shared keys.

    ``edges`` has columns (node, key) and ``nodes`` column node.  Every node of
    a key is paired with the key's smallest node, so a key costs one pair for
    each of its nodes however many share it.  Returns (node, label); a node
    without links is its own label.
    """
    hubs = edges.groupBy("key").agg(F.min("node").alias("hub"))
    labels = connected_components(edges.join(hubs, "key").select("node", "hub"))
    return (nodes.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))
