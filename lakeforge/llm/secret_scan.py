"""Secrets in text, told apart by how widely the corpus owns them.

Every text is searched for assignments (``password = ...``), access key ids and
long hexadecimal strings. The hash of each value found is then counted over
the distinct repositories and owners whose texts hold it: a value that many
owners hold is a copied example, a value of few owners that looks random is a
live credential. Bare strings elsewhere that equal a live credential are
reported too, though nothing around them names a secret. Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.session import checkpoint_root

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Where a live value can stand by itself: whole runs of value characters that hold a digit and are as long as the
# shortest live value. What stands beside a value may be a value character too, as in AUTH=<value>, /<value>/ or
# id.<value>, so the runs between fewer and fewer of these characters count as well.
BARE = tuple(rf"(?<![A-Za-z0-9{other}])(?=[A-Za-z{other}]*+[0-9])[A-Za-z0-9{other}]{{8,}}+" for other in ("+/_.=-", "+_.-", "_-", ""))
# Finds that are put in place at once; appending to one long list would copy it for every find.
BLOCK_FINDS = 256

KINDS = ("assign", "access", "hex", "reused")
FOUND = "array<struct<start:int,kind:int,end:int,value:string>>"


def _found(text: Column, pattern: str, kind: int, value=lambda m: m, keep=None) -> Column:
    """Matches of ``pattern`` with code point offsets, from the matches and the text between them."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.arrays_zip(matches.alias("m"), F.split(text, pattern, -1).alias("gap")), lambda p: p["m"].isNotNull())
    start = lambda a, p: a["at"] + F.char_length(p["gap"])
    end = lambda a, p: start(a, p) + F.char_length(p["m"])
    step = lambda a, p: F.struct(end(a, p).alias("at"), F.concat(a["out"], F.array(F.struct(
        start(a, p).alias("start"), F.lit(kind).alias("kind"), end(a, p).alias("end"), value(p["m"]).alias("value")))).alias("out"))
    after = lambda at: F.struct(at.alias("at"), F.array().cast(FOUND).alias("out"))
    blocks = F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK_FINDS)), lambda i: F.slice(pairs, i, BLOCK_FINDS))
    placed = F.aggregate(blocks, F.array(after(F.lit(0))), lambda done, block: F.concat(
        done, F.array(F.aggregate(block, after(F.element_at(done, -1)["at"]), step))))
    walk = F.flatten(placed["out"])
    found = F.when(text.rlike(pattern), walk).otherwise(F.array().cast(FOUND))
    return F.filter(found, keep) if keep else found


def _spans(found: Column) -> Column:
    """``kind:start:end`` of sorted finds, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def scan(df: DataFrame, text: str = "text", repository: str = "doc_id", owner: str = "source",
         example_owners: int = 5) -> DataFrame:
    """Every row with a ``_secrets`` struct: counts, spans and the values to hide.

    - ``n_assign``, ``n_access``, ``n_hex``: finds by pattern;
    - ``base`` and ``spans``: their ``kind:start:end`` list, without and with reused
      values (offsets in code points, end exclusive, ordered by start);
    - ``live``: values held by fewer than ``example_owners`` owners that look random;
    - ``n_example``: finds that aren't live.

    NULL text counts as empty and a NULL owner as one owner. Rows are never
    merged, so repeated rows come back as often as they went in.
    """
    checkpoint_root(df.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = lambda v: F.rtrim(v, F.lit("."))
    base = F.concat(
        _found(body, ASSIGN, 0, lambda m: F.regexp_extract(m, ASSIGN, 2), lambda x: F.char_length(x["value"]) >= 6),
        _found(body, ACCESS, 1), _found(body, HEX, 2))
    looked = (df.withColumn("_base", F.sort_array(base))
              .withColumn("_bare", F.concat(*[_found(body, run, 3) for run in BARE]))
              # The scan runs once; what follows reads its stored result.
              .checkpoint().withColumn("_row", F.monotonically_increasing_id()))

    each = looked.select(
        "_row", F.col(repository).alias("_repo"), F.col(owner).alias("_owner"),
        F.explode(F.concat("_base", "_bare")).alias("_x")).withColumn("_hash", F.sha2(trimmed(F.col("_x.value")), 256))
    # Counting in two steps keeps a value that a third of all texts hold from reaching one task row by row.
    held = (each.groupBy("_hash", "_owner", "_repo").agg(F.max(F.col("_x.kind") < 3).alias("_named"))
            .groupBy("_hash", "_owner").agg(F.count(F.lit(1)).alias("_repos"), F.max("_named").alias("_named"))
            .groupBy("_hash").agg(F.count(F.lit(1)).alias("_owners"), F.sum("_repos").alias("_repos"),
                                  F.max("_named").alias("_named")).where("_named"))
    value = F.col("_x.value")
    random = value.rlike("[0-9]") & (F.size(F.array_distinct(F.split(value, ""))) >= 8)
    judged = (each.join(held, "_hash")
              .withColumn("_live", random & (F.col("_owners") < example_owners))
              .where((F.col("_x.kind") < 3) | F.col("_live"))
              .groupBy("_row").agg(F.sort_array(F.collect_set(F.struct("_x.*", "_live"))).alias("_all")))

    out = looked.join(judged, "_row", "left").withColumn("_all", F.coalesce("_all", F.array()))
    # Of runs within each other the longest is reported.
    covers = lambda b, x: (b["start"] <= x["start"]) & (x["end"] <= b["end"])
    inside = lambda x: F.exists("_base", lambda b: covers(b, x)) | F.exists("_reused", lambda b: covers(b, x) & (b != x))
    out = (out.withColumn("_reused", F.filter("_all", lambda x: x["kind"] == 3))
           .withColumn("_all", F.filter("_all", lambda x: (x["kind"] < 3) | ~inside(x))))
    count = lambda kind: F.size(F.filter("_base", lambda x: x["kind"] == kind)).cast("long")
    return out.select(*df.columns, F.struct(
        count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        _spans(F.col("_base")).alias("base"), _spans(F.col("_all")).alias("spans"),
        F.array_distinct(F.transform(F.filter("_all", lambda x: x["_live"]), lambda x: x["value"])).alias("live"),
        F.size(F.filter("_all", lambda x: ~x["_live"])).cast("long").alias("n_example")).alias("_secrets"))


def hide(scanned: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every live value of a scanned row in its text by ``mask``, longer ones first, so that none leaves a part behind."""
    longest = F.array_sort("_secrets.live", lambda a, b: F.char_length(b) - F.char_length(a))
    return scanned.withColumn(text, F.aggregate(longest, F.col(text), lambda t, v: F.replace(t, v, F.lit(mask))))
