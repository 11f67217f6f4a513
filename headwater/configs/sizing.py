"""Cluster processor resource requests into a few standard size classes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest

from headwater.configs.inventory import explode_processors
from headwater.operators.checkpoints import checkpoint
from headwater.operators.clustering import k_means


def assign_size_classes(fetches: DataFrame, num_classes: int = 4) -> DataFrame:
    """Assign each processor that requests cores and memory to one of ``num_classes`` classes.

    K-means runs on a log scale, so doubling a request is the same distance at any size. Each class
    reports the geometric means of its members, and classes are numbered in ascending size order.
    """
    points = checkpoint(
        explode_processors(fetches, "cores", "memory_mb")
        .filter("cores > 0 AND memory_mb > 0")
        .filter(greatest("cores", "memory_mb") < math.inf)
        .selectExpr(
            "pipeline_name", "element_index", "log2(cores) AS x", "log2(memory_mb) AS y"
        )
    )
    assignments = k_means(points, num_classes).assign(points)
    return assignments.selectExpr(
        "pipeline_name",
        "element_index",
        "class_number AS size_class",
        "pow(2, mean[0]) AS class_cores",
        "pow(2, mean[1]) AS class_memory_mb",
    )
