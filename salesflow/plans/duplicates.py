"""Customer records that probably mean one person, despite typing errors."""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.text import collapse_spaces, fold_key
from salesflow.sources.tables import read_table


def _keys(names: DataFrame, parts: int, ways: list[tuple[int, ...]]) -> DataFrame:
    """One row per name and way, with a hash of two of the name's ``parts`` pieces, read where edits may have moved them.

    A way has the numbers of both pieces, how far each is moved, and how much longer the name is than the one it is compared with.
    """
    fields = ("i", "j", "move_i", "move_j", "longer")
    rows = names.withColumn("way", F.explode(F.array(*(
        F.struct(*(F.lit(value).alias(field) for field, value in zip(fields, way, strict=True))) for way in ways))))
    size = F.length("name") - F.col("way.longer")

    def piece(k, move):
        start, end = (F.floor(part * size / parts).cast("int") for part in (k, k + 1))
        return F.when((start + move >= 0) & (end + move <= F.length("name")), F.substring("name", start + move + 1, end - start))
    return (rows.withColumn("one", piece(F.col("way.i"), F.col("way.move_i"))).withColumn("two", piece(F.col("way.j"), F.col("way.move_j")))
            .where((size >= 0) & F.col("one").isNotNull() & F.col("two").isNotNull())
            .select(*names.columns, F.xxhash64("city", size, "way.i", "way.j", "one", "two").alias("key")))


def similar_names(names: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of different names of one city that at most ``edits`` changed characters tell apart; ``names`` (city, name) has no repeats.

    A name is cut into ``edits`` + 2 pieces, of which such a pair shares two at least, moved by no more characters than were
    edited.  So names meet on two shared pieces rather than on their city, and a long name has no more keys than a short one.
    """
    parts, moves = edits + 2, range(-edits, edits + 1)
    pieces = list(combinations(range(parts), 2))
    ways = [(i, j, a, b, longer) for (i, j), a, b, longer in product(pieces, moves, moves, range(edits + 1))
            if abs(a) + abs(b - a) + abs(longer - b) <= edits]
    shorter = _keys(names, parts, [(i, j, 0, 0, 0) for i, j in pieces]).withColumnRenamed("name", "name_a")
    longer = _keys(names, parts, ways).withColumnRenamed("name", "name_b")
    return (shorter.join(longer.hint("merge"), ["city", "key"])
            .where("length(name_a) < length(name_b) OR name_a < name_b")
            .withColumn("distance", F.levenshtein("name_a", "name_b", edits)).where("distance >= 0")
            .select("city", "name_a", "name_b", "distance").distinct())


def likely_duplicate_customers(spark: SparkSession, base: str, edits: int = 2) -> DataFrame:
    """Pairs of customers with one email, or with one city and names that at most ``edits`` changed characters tell apart.

    Case and extra white space don't matter.  Missing or blank emails and cities equal nothing; a missing name is like no other.
    ``name_distance`` is also given when only the emails are equal.  No side of a join is small for good: all grow with the
    customers.  So they are merged by key in the tasks, rather than gathered in Spark's driver to be broadcast.
    """
    buyers = read_table(spark, base, "buyers").select(
        "customer_id", F.lower(collapse_spaces("customer_name")).alias("name"), fold_key("email").alias("email"), fold_key("city").alias("city"))
    a = buyers.select(*(F.col(c).alias(c if c == "email" else f"{c}_a") for c in buyers.columns))
    b = buyers.select(*(F.col(c).alias(c if c == "email" else f"{c}_b") for c in buyers.columns))
    by_email = a.join(b.hint("merge"), "email").where("customer_id_a < customer_id_b").select(
        "customer_id_a", "customer_id_b", F.lit(True).alias("same_email"), F.levenshtein("name_a", "name_b").alias("distance"))

    names = buyers.where("city IS NOT NULL AND name IS NOT NULL").select("city", "name").distinct()
    alike = similar_names(names, edits).unionAll(names.select("city", "name", "name", F.lit(0)))
    by_name = (alike.join(a.select("customer_id_a", F.col("city_a").alias("city"), "name_a").hint("merge"), ["city", "name_a"])
               .join(b.select("customer_id_b", F.col("city_b").alias("city"), "name_b").hint("merge"), ["city", "name_b"])
               .where("customer_id_a < customer_id_b OR name_a <> name_b AND customer_id_a <> customer_id_b")
               .select(F.least("customer_id_a", "customer_id_b"), F.greatest("customer_id_a", "customer_id_b"), F.lit(False), "distance"))
    return by_email.unionAll(by_name).groupBy(F.col("customer_id_a").alias("customer_a"), F.col("customer_id_b").alias("customer_b")).agg(
        F.max("same_email").alias("same_email"), F.min("distance").alias("name_distance"))


LIKELY_DUPLICATE_CUSTOMERS_SQL = r"""
WITH b AS (SELECT customer_id, lower(regexp_replace(trim(customer_name, E' \t\n\r'), '\s+', ' ', 'g')) AS name,
                  nullif(lower(regexp_replace(trim(email, E' \t\n\r'), '\s+', ' ', 'g')), '') AS email,
                  nullif(lower(regexp_replace(trim(city, E' \t\n\r'), '\s+', ' ', 'g')), '') AS city FROM buyers),
p AS (SELECT x.customer_id AS customer_a, y.customer_id AS customer_b, x.name AS m, y.name AS n, true AS same_email
      FROM b x JOIN b y ON x.email = y.email AND x.customer_id < y.customer_id
      UNION ALL
      SELECT x.customer_id, y.customer_id, x.name, y.name, false
      FROM b x JOIN b y ON x.city = y.city AND x.customer_id < y.customer_id AND abs(length(x.name) - length(y.name)) <= 2
      WHERE levenshtein(x.name, y.name) <= 2)
SELECT customer_a, customer_b, bool_or(same_email) AS same_email, CAST(min(levenshtein(m, n)) AS INTEGER) AS name_distance
FROM p GROUP BY ALL
"""
