"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, struct

from panelspark.functions.lottery import random_hash
from panelspark.llm.groups import SALT_MASK, join_salted, salt_mask_agg
from panelspark.llm.tables import checkpoint_to_table
from panelspark.runtime import checkpoint


def _choose_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each node with the lowest-ranked node among itself and its neighbours.

    The first iteration ranks by id, which immediately collapses stars centred on their smallest
    node. Each later one uses a new random order, which shrinks any graph by a constant fraction.
    """
    node_key, other_key = (
        struct(
            random_hash([endpoint], iteration, "contraction") * min(iteration, 1),
            col(endpoint).alias("id"),
        )
        for endpoint in ("node", "other")
    )
    label = F.min(least(node_key, other_key)).id
    return edges.groupBy("node").agg(label.alias("label"), salt_mask_agg("other"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicate edges."""
    other_labels = labels.withColumnsRenamed({"node": "other", "label": "other_label"})
    labelled_edges = join_salted(
        join_salted(edges, labels, "node", "other"), other_labels, "other", "node"
    )
    contracted_edges = labelled_edges.select(
        col("label").alias("node"), col("other_label").alias("other")
    )
    return contracted_edges.filter(col("node") != col("other")).distinct()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component`` (smallest node id)."""
    pairs = edge_list.toDF("node", "other").filter(col("node") != col("other"))
    edges = checkpoint(pairs.union(pairs.select("other", "node")))
    label_history: list[DataFrame] = []
    while not label_history or not edges.isEmpty():
        label_history.append(checkpoint(_choose_labels(edges, len(label_history))))
        edges = checkpoint_to_table(_contract_edges(edges, label_history[-1]), "edges")

    labels = label_history.pop().drop(SALT_MASK)
    if not label_history:
        return labels.toDF("node", "component")
    for earlier_labels in reversed(label_history):
        relabelled = earlier_labels.join(labels.toDF("label", "later"), "label", "left")
        labels = relabelled.select("node", coalesce("later", "label").alias("label"))
    labels = checkpoint(labels)
    component_ids = labels.groupBy("label").agg(
        F.min("node").alias("component"), salt_mask_agg("node")
    )
    return join_salted(labels, component_ids, "label", "node").select(
        "node", "component"
    )
