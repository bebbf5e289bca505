"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slant.session import new_path, write_table


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); null ends are ignored.

    A component is named after its smallest node.  Each round gives every
    node the smallest name among its neighbours and then that name's own
    name, so names travel twice as far each time; rounds are written out, so
    lost executors repeat one at most.
    """
    spark = links.sparkSession
    one_way = links.where("a is not null and b is not null").select("a", "b")
    both = one_way.unionAll(one_way.select("b", "a")).distinct()
    both = write_table(both, new_path(spark, "links"))
    names = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("name"))
    names = write_table(names, new_path(spark, "components"))
    while True:
        near = (
            both.join(names, both["b"] == names["node"])
            .groupBy("a")
            .agg(F.min("name").alias("near"))
            .join(names, F.col("a") == F.col("node"))
            .select("node", F.col("name").alias("old"), F.least("name", "near").alias("name"))
        )
        onward = names.select(F.col("node").alias("name"), F.col("name").alias("next"))
        near = near.join(onward, "name").select("node", "old", F.least("name", "next").alias("name"))
        near = write_table(near, new_path(spark, "components"))
        names = near.select("node", "name")
        if near.where("old != name").isEmpty():
            return names.withColumnRenamed("name", "component")
