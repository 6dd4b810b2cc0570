"""Vector jobs over the embeddings table.

Each embedding becomes an integer vector by mapping every element ``x`` to
``floor(x * 20)``; NULL and NaN elements stay NULL. The jobs are row-local
array expressions, except ``unique_vectors``, which groups by the vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import arrays
from lakeforge.sources.tables import read_table

# Pattern rows searched for by rows_containing.
PATTERNS = [[0, 1], [0, 2]]


def integer_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, v)`` for every embedding that is present."""
    emb = read_table(spark, folder, "embeddings").where(F.col("embedding").isNotNull())
    return emb.select(F.col("vec_id").alias("id"), arrays.bucket_elements("embedding").alias("v"))


# DuckDB form of integer_vectors, shared by the reference queries below.
VECTORS_CTE = """
WITH vec AS (
  SELECT vec_id AS id,
         list_transform(embedding, lambda x: CASE WHEN NOT isnan(CAST(x AS DOUBLE))
                        THEN CAST(floor(CAST(x AS DOUBLE) * 20) AS BIGINT) END) AS v
  FROM embeddings WHERE embedding IS NOT NULL)
"""


def negate_between(spark: SparkSession, folder: str, lo: int = 3, hi: int = 8) -> DataFrame:
    """Each vector with elements strictly between ``lo`` and ``hi`` negated."""
    return integer_vectors(spark, folder).select("id", arrays.negate_between("v", lo, hi).alias("w"))


NEGATE_BETWEEN_SQL = VECTORS_CTE + """
SELECT id, list_transform(v, lambda x: CASE WHEN x > 3 AND x < 8 THEN -x ELSE x END) AS w FROM vec"""


def replace_max(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector with every occurrence of its maximum replaced by zero."""
    return integer_vectors(spark, folder).select("id", arrays.replace_max("v", 0).alias("w"))


REPLACE_MAX_SQL = VECTORS_CTE + """
SELECT id, list_transform(v, lambda x: CASE WHEN x = list_max(v) THEN 0 ELSE x END) AS w FROM vec"""


def outer_product(spark: SparkSession, folder: str) -> DataFrame:
    """All ordered position pairs of each vector with the product of their elements."""
    vec = integer_vectors(spark, folder)
    left = vec.select("id", "v", F.posexplode("v").alias("i", "a"))
    return (left.select("id", "i", "a", F.posexplode("v").alias("j", "b"))
            .select("id", F.col("i").cast("int"), F.col("j").cast("int"), "a", "b",
                    (F.col("a") * F.col("b")).alias("product")))


OUTER_PRODUCT_SQL = VECTORS_CTE + """
SELECT id, CAST(i - 1 AS INT) AS i, CAST(j - 1 AS INT) AS j, v[i] AS a, v[j] AS b, v[i] * v[j] AS product
FROM vec, range(1, len(v) + 1) r1(i), range(1, len(v) + 1) r2(j)"""


def rows_containing(spark: SparkSession, folder: str, patterns=None) -> DataFrame:
    """Vectors holding all pattern elements, or an element of each pattern row."""
    patterns = patterns or PATTERNS
    tested = integer_vectors(spark, folder).select(
        "id", arrays.contains_all("v", patterns).alias("contains_all"),
        arrays.contains_any("v", patterns).alias("contains_any"))
    return tested.where(F.col("contains_all") | F.col("contains_any"))


ROWS_CONTAINING_SQL = VECTORS_CTE + """
SELECT * FROM (
  SELECT id, list_has_all(v, [0, 1, 0, 2]) AS contains_all,
         list_has_any(v, [0, 1]) AND list_has_any(v, [0, 2]) AS contains_any FROM vec)
WHERE contains_all OR contains_any"""


def non_constant_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with at least two different non-NULL elements."""
    return integer_vectors(spark, folder).where(arrays.is_non_constant("v"))


NON_CONSTANT_VECTORS_SQL = VECTORS_CTE + """
SELECT id, v FROM vec WHERE len(list_distinct(list_filter(v, lambda x: x IS NOT NULL))) >= 2"""


def unique_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct vector with its copy count and smallest id, in lexicographic order."""
    return (integer_vectors(spark, folder).groupBy("v")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
            .orderBy("v"))


UNIQUE_VECTORS_SQL = VECTORS_CTE + """
SELECT v, count(*) AS copies, min(id) AS first_id FROM vec GROUP BY v ORDER BY v"""


def diagonal_product(spark: SparkSession, folder: str, size: int = 8) -> DataFrame:
    """Exact product of the non-zero diagonal entries of each ``size`` x ``size`` matrix."""
    vec = integer_vectors(spark, folder).where(F.size("v") == size * size)
    return vec.select("id", arrays.product_of_nonzero(arrays.diagonal("v", size)).alias("product"))


DIAGONAL_PRODUCT_SQL = VECTORS_CTE + """
SELECT id, CAST(list_reduce(list_filter([v[1 + 9 * k] FOR k IN range(8)], lambda x: x IS NOT NULL AND x <> 0),
                            lambda a, b: a * b, CAST(1 AS HUGEINT)) AS DECIMAL(38,0)) AS product
FROM vec WHERE len(v) = 64"""


def multiset_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of two or more vectors holding the same values with the same counts.

    Vectors are grouped by their sorted elements (NULL counted as a value), so
    ``[1, 2, 2, 4]`` and ``[4, 2, 1, 2]`` share a class while ``[1, 1, 2]`` and
    ``[1, 2, 2]`` do not. One row per class: its sorted values, smallest id,
    number of members and whether all members are equal in order too. The
    result grows with the number of classes, never with pairs of members.
    """
    vec = integer_vectors(spark, folder)
    return (vec.groupBy(F.array_sort("v").alias("sorted_values"))
            .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("members"),
                 (F.countDistinct("v") == 1).alias("same_order"))
            .where(F.col("members") >= 2)
            .select("first_id", "members", "same_order", "sorted_values"))


MULTISET_CLASSES_SQL = VECTORS_CTE + """
SELECT min(id) AS first_id, count(*) AS members, count(DISTINCT v) = 1 AS same_order,
       list_sort(v, 'ASC', 'NULLS LAST') AS sorted_values
FROM vec GROUP BY list_sort(v, 'ASC', 'NULLS LAST') HAVING count(*) >= 2"""
