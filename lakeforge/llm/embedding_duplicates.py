"""Near-duplicate embeddings by iterative quantisation and Hamming tables.

Vectors of each length have rotations of their own, learned on a bounded
sample, which turn them into binary codes. Codes are cut into substrings, each
the key of one table, and several rotations give independent tables. Vectors of
equal length that share a substring are compared by their original components,
so no link is false and only a missed table loses one. Equal vectors are one
class with a count from the start, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.links import components, in_blocks
from lakeforge.session import checkpoint_root

# Bits of a code from one rotation.
BITS = 64


def learn_rotation(x: np.ndarray, bits: int, seed: int, rounds: int = 30) -> np.ndarray:
    """A projection of rows ``x`` to ``bits`` components whose signs quantise them with little error.

    Alternates between the codes of the rotated principal components and the
    rotation that fits those codes best. The rows aren't centred: about their
    own mean, the near copies that make up a small sample would point apart.
    Rows shorter than ``bits`` get random directions for the rest.
    """
    _, axes = np.linalg.eigh(x.T @ x)
    axes = axes[:, ::-1][:, :bits]
    v = x @ axes
    rng = np.random.default_rng(seed)
    turn = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, w = np.linalg.svd(np.where(v @ turn >= 0, 1.0, -1.0).T @ v)
        turn = (u @ w).T
    return np.hstack([axes @ turn, rng.normal(size=(len(axes), bits - axes.shape[1]))])


def fit(vectors: DataFrame, sample: int = 5000, rotations: int = 4, bits: int = BITS) -> dict[int, np.ndarray]:
    """Projections for every length that two vectors or more have.

    Each length learns from at most ``sample`` of its vectors, chosen by a hash of their components.
    """
    width = F.size("_vec")
    turns = {}
    for (n,) in vectors.groupBy(width.alias("n")).count().where("count > 1").select("n").collect():
        rows = vectors.where(width == n).select("_vec").orderBy(F.xxhash64("_vec")).limit(sample).collect()
        x = np.array([r[0] for r in rows])
        turns[n] = np.hstack([learn_rotation(x, bits, seed) for seed in range(rotations)])
    return turns


def linked_vectors(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   cosine: float = 0.98, table_bits: int = 16, sample: int = 5000, rotations: int = 4) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``df``.

    Vectors link when their labels are equal and their cosine in double
    precision is at least ``cosine``. NULL labels and vectors that are NULL,
    empty, zero or hold NULL or non-finite components link with nothing, nor do
    vectors of unequal length. Rows that repeat an id count as further vectors
    of that id. Wider ``table_bits`` suit more vectors, more ``rotations`` find more.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    rows = df.select(F.col(vec_id).cast("long").alias("_id"), F.col(label).alias("_label"),
                     F.col(vector).cast("array<double>").alias("_v"))
    bad = F.exists("_v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    # Dividing by the largest component first keeps very large and very small vectors in range.
    top = F.array_max(F.transform("_v", F.abs))
    scaled = F.transform("_v", lambda x: x / F.col("_top"))
    length = F.sqrt(F.aggregate("_scaled", F.lit(0.0), lambda a, x: a + x * x))
    usable = (rows.where(F.col("_label").isNotNull() & F.col("_id").isNotNull() & ~F.coalesce(bad, F.lit(True)))
              .withColumn("_top", top).where("_top > 0").withColumn("_scaled", scaled).withColumn("_length", length)
              .select("_id", "_label", F.transform("_scaled", lambda x: x / F.col("_length")).alias("_vec"))
              .withColumn("_same", F.struct(*[F.xxhash64(F.lit(seed), "_label", "_vec").alias(f"h{seed}") for seed in (1, 2)]))
              .checkpoint())
    classes = (usable.groupBy("_same").agg(F.min("_id").alias("_id"), F.count(F.lit(1)).alias("_copies"),
                                           F.any_value("_label").alias("_label"), F.any_value("_vec").alias("_vec"))
               .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    model = spark.sparkContext.broadcast(fit(classes, sample, rotations))
    tables = -(-rotations * BITS // table_bits)

    def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the key of each vector in each table."""
        for batch in batches:
            lengths = pc.list_value_length(batch.column(3))
            for width in model.value.keys() & set(lengths.unique().to_pylist()):
                part = batch.filter(pc.equal(lengths, width))
                signs = matrix(part.column(3)) @ model.value[width] >= 0
                signs = np.pad(signs, ((0, 0), (0, tables * table_bits - signs.shape[1])))
                keys = signs.reshape(len(signs), tables, table_bits) @ (1 << np.arange(table_bits))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * tables, pa.int32()), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "_keys"])

    kind = usable.schema["_label"].dataType.simpleString()
    coded = classes.select("_row", "_id", "_label", "_vec", "_copies").mapInArrow(
        code, f"_row long, _id long, _label {kind}, _vec array<double>, _copies long, _keys array<long>").checkpoint()
    entries = coded.select("_row", "_label", F.size("_vec").alias("_width"), F.posexplode("_keys").alias("_table", "_key"))

    def rerank(group: pa.Table) -> pa.Table:
        """Links of each vector that no earlier table has shown, and enough of them to connect the group."""
        x, first = matrix(group["_vec"]), group["_first"].to_numpy()
        table, within = group["_table"][0].as_py(), group["_lo"][0] == group["_hi"][0]
        keys, ids, copies = (matrix(group["_keys"])[:, :table], group["_id"].to_numpy(), group["_copies"].to_numpy())
        left, right = (np.arange(len(x)),) * 2 if within else (np.flatnonzero(first), np.flatnonzero(~first))
        near = x[left] @ x[right].T >= cosine
        if within:
            near = np.triu(near, 1)
        for key in keys.T:
            near &= key[left][:, None] != key[right]
        count, part, out = np.zeros(len(x), np.int64), np.arange(len(x)), []
        count[left] += near @ copies[right]
        count[right] += copies[left] @ near
        for i, row in zip(left[near.any(axis=1)].tolist(), near[near.any(axis=1)], strict=True):
            others = right[row]
            parts, at = np.unique(part[others], return_index=True)
            out += [(ids[i], ids[j], 0) for p, j in zip(parts.tolist(), others[at].tolist(), strict=True) if p != part[i]]
            part[np.isin(part, parts)] = part[i]
        rows = group["_row"].to_numpy()
        out += [(rows[i], None, count[i]) for i in np.flatnonzero(count).tolist()]
        a, b, n = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "n": pa.array(n, pa.int64())})

    dealt = in_blocks(entries, ["_label", "_width", "_table", "_key"], "_row")
    found = (dealt.join(coded.select("_row", "_id", "_vec", "_copies", "_keys"), "_row")
             .groupBy("_label", "_width", "_table", "_key", "_lo", "_hi").applyInArrow(rerank, "a long, b long, n long").checkpoint())
    degree = found.where("b IS NULL").groupBy(F.col("a").alias("_row")).agg(F.sum("n").alias("n_links"))
    members = usable.select("_id", "_same").join(classes.select("_same", "_row", "_copies", F.col("_id").alias("_node")), "_same")
    # An id that stands for several vectors ties their classes together.
    several = members.groupBy("_id").agg(F.min("_row").alias("_a"), F.max("_row").alias("_b")).where("_a < _b").select("_id")
    ties = members.join(several, "_id", "left_semi").select(F.col("_id").alias("a"), F.col("_node").alias("b"))
    joined = components(found.where("b IS NOT NULL").select("a", "b").unionByName(ties), "a", "b")
    per_id = (members.join(degree, "_row", "left").join(joined, F.col("_node") == F.col("node"), "left").groupBy("_id")
              .agg(F.max(F.coalesce("n_links", F.lit(0)) + F.col("_copies") - 1).alias("n_links"),
                   F.min(F.coalesce("component", "_node")).alias("component")))
    return (rows.select("_id").join(per_id, "_id", "left")
            .select(F.col("_id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "_id").alias("component_id")))
