"""One text per customer, put together from the tables that describe what they buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecforge.functions.text import is_absent


def _present(c: str) -> Column:
    return F.when(~is_absent(c), F.col(c))


def customer_texts(customer: DataFrame, nation: DataFrame, orders: DataFrame, lineitem: DataFrame, part: DataFrame, text: str = "profile_text") -> DataFrame:
    """(c_custkey, ``text``): nation, market segment and the name of each part bought, one per line.

    Names are in code point order, once for each lineitem row. Absent values (NULL,
    '' or 'None') give no line, and a customer without any line has the text ''.
    Equal names are counted before they are brought together, so a customer with
    very many orders costs one entry per different name.
    """
    names = part.select("p_partkey", _present("p_name").alias("name")).where("name is not null")
    bought = lineitem.select("l_orderkey", "l_partkey").join(names, F.col("l_partkey") == F.col("p_partkey"))
    owned = bought.join(orders.select("o_orderkey", "o_custkey").where("o_custkey is not null"), F.col("l_orderkey") == F.col("o_orderkey"))
    counted = owned.groupBy("o_custkey", "name").agg(F.count(F.lit(1)).cast("int").alias("n"))
    lists = counted.groupBy("o_custkey").agg(F.array_sort(F.collect_list(F.struct("name", "n"))).alias("names"))
    lines = F.flatten(F.transform("names", lambda p: F.array_repeat(p["name"], p["n"])))
    lists = lists.select("o_custkey", F.array_join(lines, "\n").alias("bought"))
    places = nation.groupBy("n_nationkey").agg(F.min(_present("n_name")).alias("place"))
    found = customer.select("c_custkey", "c_nationkey", _present("c_mktsegment").alias("segment"))
    found = found.join(places, F.col("c_nationkey") == F.col("n_nationkey"), "left").join(lists, F.col("c_custkey") == F.col("o_custkey"), "left")
    return found.select("c_custkey", F.concat_ws("\n", "place", "segment", "bought").alias(text))
