"""Web captures judged by the URL lists that held when they were fetched.

Lists change: hosts are added and removed on given days. The dated entries
become validity intervals, and each capture is matched with the entries that
were active at its fetch time, for its own host and every parent domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def intervals(entries: DataFrame) -> DataFrame:
    """``list, domain, since, until`` from dated entries ``list, domain, listed, at``.

    An entry holds from ``at`` until the next entry of the same list and
    domain, for good if there is none; of entries dated alike a listing wins.
    Entries without a list, domain or date are ignored.
    """
    e = (entries.where("list IS NOT NULL AND domain IS NOT NULL AND at IS NOT NULL")
         .groupBy("list", F.lower("domain").alias("domain"), "at").agg(F.coalesce(F.max("listed"), F.lit(False)).alias("listed")))
    upcoming = F.lead("at").over(Window.partitionBy("list", "domain").orderBy("at"))
    return e.withColumn("until", upcoming).where("listed").select("list", "domain", F.col("at").alias("since"), "until")


def _domains(host: Column) -> Column:
    """The host and its parent domains, longest first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def active_lists(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """Every capture with ``_lists``, the sorted names of the lists that held its host when fetched.

    Captures without a readable host or a fetch time are on no list. Hosts are
    matched once per fetch time, so a host that fills a third of all captures
    is not joined capture by capture.
    """
    host = F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    known = captures.withColumn("_host", F.nullif(host, F.lit(""))).withColumn("_at", F.col(fetched))
    asked = known.select("_host", "_at").where("_host IS NOT NULL AND _at IS NOT NULL").distinct()
    held = intervals(entries)
    matched = (asked.withColumn("domain", F.explode(_domains(F.col("_host")))).join(held, "domain")
               .where((F.col("since") <= F.col("_at")) & (F.col("until").isNull() | (F.col("_at") < F.col("until"))))
               .groupBy("_host", "_at").agg(F.sort_array(F.collect_set("list")).alias("_lists")))
    return (known.join(matched, ["_host", "_at"], "left")
            .select(*captures.columns, F.coalesce("_lists", F.array().cast("array<string>")).alias("_lists")))
