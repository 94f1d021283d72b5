"""Organizations whose names are nearly the same, by the runs of three characters that the names share."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import materialize


def trigrams(name: Column) -> Column:
    """Distinct runs of three characters of the name's lower-case words, two spaces before and one after each word."""
    words = F.filter(F.split(F.lower(name), r"[^\p{L}\p{Nd}]+"), lambda w: w != "")
    runs = F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.length(w) + 1), lambda i: F.concat(F.lit("  "), w, F.lit(" ")).substr(i, F.lit(3))))
    return F.array_distinct(F.flatten(runs))


def similar_organizations(orgs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Pairs of organizations whose names share at least this part of all their trigrams.

    Names with equal trigrams are compared once. Two names can only be similar enough if they share one of their
    rarest trigrams (all but the part that even a full match of the rest could not make up for), so only names that
    meet in one of those are compared, in full.
    """
    bound = F.lit(Decimal(str(min_similarity)))
    named = orgs.select("ein", "name", F.array_sort(trigrams(F.col("name"))).alias("_set")).where(F.size("_set") > 0)
    named = materialize(named.withColumn("_key", F.array_join("_set", "|")))
    sets = named.groupBy("_key").agg(F.first("_set").alias("_set"))
    parts = sets.select("_key", F.explode("_set").alias("_t"))
    often = parts.groupBy("_t").agg(F.count(F.lit(1)).alias("_often"))
    ranked = parts.join(often, "_t").groupBy("_key").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_often", "_t"))), lambda x: x["_t"]).alias("_set"))
    size = F.size("_set")
    rare = F.slice("_set", F.lit(1), (size - F.ceil(bound * size) + 1).cast("int"))
    met = materialize(ranked.withColumn("_rare", rare)).select("*", F.explode("_rare").alias("_t"))
    a, b = met.alias("a"), met.alias("b")
    small, large = F.least(F.size("a._set"), F.size("b._set")), F.greatest(F.size("a._set"), F.size("b._set"))
    close = a.join(b, (F.col("a._t") == F.col("b._t")) & (F.col("a._key") < F.col("b._key")) & (small >= bound * large))
    close = close.where(F.element_at(F.array_intersect("a._rare", "b._rare"), 1) == F.col("a._t")).select(
        F.col("a._key").alias("_key"), F.col("b._key").alias("_other"),
        F.size(F.array_intersect("a._set", "b._set")).alias("shared"), (small + large).alias("_both"))
    close = close.withColumn("total", F.col("_both") - F.col("shared")).where(F.col("shared") >= bound * F.col("total"))
    same = sets.select("_key", F.col("_key").alias("_other"), F.size("_set").alias("shared"), F.size("_set").alias("total"))
    member = named.select("_key", F.struct("ein", "name").alias("_a"))
    other = named.select(F.col("_key").alias("_other"), F.struct("ein", "name").alias("_b"))
    pairs = close.select(*same.columns).unionByName(same).join(member, "_key").join(other, "_other").where(
        (F.col("_key") != F.col("_other")) | (F.col("_a.ein") < F.col("_b.ein")))
    pairs = pairs.select("shared", "total", F.least("_a", "_b").alias("_a"), F.greatest("_a", "_b").alias("_b"))
    return pairs.select(
        F.col("_a.ein").alias("ein_a"), F.col("_b.ein").alias("ein_b"), F.col("_a.name").alias("name_a"),
        F.col("_b.name").alias("name_b"), "shared", "total", (F.col("shared") / F.col("total")).alias("similarity"))


SIMILAR_ORGANIZATIONS_SQL = r"""
WITH words AS (SELECT ein, unnest(regexp_split_to_array(lower(name), '[^\p{L}\p{Nd}]+')) AS w FROM organizations),
tri AS (SELECT DISTINCT ein, substr('  ' || w || ' ', i, 3) AS t FROM (
            SELECT ein, w, unnest(range(1, length(w) + 2)) AS i FROM words WHERE w <> '')),
sizes AS (SELECT ein, count(*) AS n FROM tri GROUP BY ein),
pairs AS (SELECT a.ein AS ein_a, b.ein AS ein_b, count(*) AS shared FROM tri a JOIN tri b ON a.t = b.t AND a.ein < b.ein
          GROUP BY ALL)
SELECT ein_a, ein_b, a.name AS name_a, b.name AS name_b, shared, x.n + y.n - shared AS total,
       shared / (x.n + y.n - shared) AS similarity
FROM pairs JOIN sizes x ON x.ein = ein_a JOIN sizes y ON y.ein = ein_b
JOIN organizations a ON a.ein = ein_a JOIN organizations b ON b.ein = ein_b
WHERE 5 * shared >= 4 * (x.n + y.n - shared)
"""
