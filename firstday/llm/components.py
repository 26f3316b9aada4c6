"""Connected components of an edge list, by iterative contraction (Łącki, Mirrokni and Włodarczyk 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstday.sources.workspace import Scratch


def connected_components(edges: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Return a materialized `(node, component)` table covering every node in the integer `(a, b)` edges.

    Each component is labelled with one of its node ids. In each iteration, every node is relabelled with the
    lowest-hashing id among itself and its neighbours, and nodes with the same label merge. The hash changes every
    second iteration, so a star converges in two iterations and a path of length n in O(log n). Neighbours are
    aggregated map-side before the shuffle, so high-degree nodes do not cause skew.

    Each iteration is written to Parquet so Spark estimates its size from the files. A checkpoint would inherit its
    plan's estimate, a product over the joined tables whose digit count triples each iteration until memory runs out.
    """
    store = (scratch or Scratch(edges.sparkSession)).store
    edges = store(edges.select("a", "b"))
    mappings = []
    while not edges.isEmpty():
        adjacency = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
        representative = F.min_by("near", F.xxhash64("near", F.lit(len(mappings) // 2)))
        mappings.append(
            store(adjacency.groupBy("node").agg(representative.alias("component")))
        )
        edges = store(
            map_to_components(
                map_to_components(edges, "a", mappings[-1]), "b", mappings[-1]
            )
            .filter("a != b")
            .distinct()
        )
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = store(map_to_components(mapping, "component", components))
    return components


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in a column with their component ids. Nodes missing from `components` are unchanged."""
    joined = df.join(
        components.select(
            F.col("node").alias(column), F.col("component").alias("_name")
        ),
        column,
        "left",
    )
    return joined.withColumn(column, F.coalesce("_name", column)).select(*df.columns)
