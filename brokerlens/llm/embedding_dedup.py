"""Near-duplicate embeddings among vectors of one label, by products of quantised tiles.

Each unit vector is kept as 8-bit whole numbers with the exact length of what
rounding took away.  By Cauchy-Schwarz two such errors bound how far the
quantised product can be from the cosine, so a tile pair's product leaves only
vectors that may have a partner above the threshold.  Those alone are compared
again in double precision.

Equal vectors count as one with copies.  A label's vectors are dealt over tiles
of bounded size, so a label with a large share of all rows makes more tasks,
not longer ones, and a tile pair returns one row per vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.llm.components import smallest_reachable
from brokerlens.llm.native_text import read
from brokerlens.paths import new_run_dir, work_root

#: Vectors in a tile, about.
TILE = 4096
#: Rows of a tile that are multiplied at once.
STRIP = 512
#: Pairs compared in double precision at once.
PAIRS = 1 << 16
#: Dimensions whose 8-bit products add up exactly in single precision.
EXACT = 1024


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, scale and error length of unit vectors: ``unit = scale * codes + error``."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - scale[:, None] * codes, axis=1)


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision.  The greatest component is divided out first, so no square overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _quantised(vectors: pa.Array) -> pa.Array:
    """Null for vectors without a direction: null, empty or zero ones and those with null or non-finite components."""
    n = len(vectors)
    dims = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int32)
    out = [None] * n
    for size in np.unique(dims[dims > 0]):
        rows = np.flatnonzero(dims == size)
        flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64())
        block = flat.to_numpy(zero_copy_only=False).reshape(len(rows), size)
        good = np.isfinite(block).all(axis=1) & (block != 0).any(axis=1)
        rows = rows[good]
        codes, scale, error = quantise(_units(block[good]))
        for i, row in enumerate(rows):
            out[row] = (size, codes[i].tobytes(), scale[i], error[i])
    names = ("dims", "codes", "scale", "error")
    return pa.array([None if x is None else dict(zip(names, x, strict=True)) for x in out],
                    pa.struct([("dims", pa.int32()), ("codes", pa.binary()), ("scale", pa.float64()),
                               ("error", pa.float64())]))


def possible(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], similarity: float) -> np.ndarray:
    """Which pairs of quantised vectors may have at least this cosine.

    With x = qx + ex and y = qy + ey, the cosine is qx.qy + ex.y + qx.ey, and
    the last two are at most \\|ex\\| and (1 + \\|ex\\|) \\|ey\\|.
    """
    (p, p_scale, p_error), (q, q_scale, q_error) = a, b
    product = np.zeros((len(p), len(q)))
    for low in range(0, p.shape[1], EXACT):
        product += p[:, low:low + EXACT].astype(np.float32) @ q[:, low:low + EXACT].astype(np.float32).T
    product *= p_scale[:, None] * q_scale[None, :]
    product += p_error[:, None] + (1 + p_error)[:, None] * q_error[None, :]
    return product >= similarity - 1e-9


def _sides(group: pa.Table, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the tile pair's two tiles; the same ones where a tile meets itself."""
    tile = group["tile"].to_numpy()
    return np.flatnonzero(tile == low), np.flatnonzero(tile == high)


def _codes(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer(b"".join(group["codes"].to_pylist()), np.int8).reshape(group.num_rows, -1)
    return codes, group["scale"].to_numpy(), group["error"].to_numpy()


def _candidates(similarity: float) -> Callable[[tuple, pa.Table], pa.Table]:
    """Vectors of a tile pair that may have a partner in it."""
    def find(key: tuple, tiles: pa.Table) -> pa.Table:
        label, dims, low, high = (k.as_py() for k in key)
        tiles = tiles.combine_chunks()
        members = pa.Table.from_struct_array(tiles["members"].combine_chunks().flatten())
        sizes = pc.list_value_length(tiles["members"]).to_numpy()
        members = members.append_column("tile", pa.array(np.repeat(tiles["tile"].to_numpy(), sizes)))
        a, b = _sides(members, low, high)
        codes = _codes(members)
        near = np.zeros(members.num_rows, bool)
        for i in range(0, len(a), STRIP):
            rows = a[i:i + STRIP]
            hit = possible(tuple(x[rows] for x in codes), tuple(x[b] for x in codes), similarity)
            if low == high:
                hit[np.arange(len(rows)), i + np.arange(len(rows))] = False
            near[rows] |= hit.any(axis=1)
            near[b] |= hit.any(axis=0)
        found = members.filter(pa.array(near))
        return pa.table({"label": pa.array([label] * len(found), pa.string()), "dims": pa.array([dims] * len(found), pa.int32()),
                         "low": pa.array([low] * len(found), pa.int32()), "high": pa.array([high] * len(found), pa.int32()),
                         "tile": found["tile"].cast(pa.int32()), "node": found["node"]})
    return find


def _merge(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Labels after x[i] and y[i] came into one group each; a group's label is its smallest member."""
    while True:
        p, q = label[x], label[y]
        if np.array_equal(p, q):
            return label
        np.minimum.at(label, np.maximum(p, q), np.minimum(p, q))
        while not np.array_equal(label, label[label]):
            label = label[label]


def _links(similarity: float) -> Callable[[tuple, pa.Table], pa.Table]:
    """For each vector of a tile pair the rows it links to, and the smallest node that it reaches over links."""
    def find(key: tuple, group: pa.Table) -> pa.Table:
        *_, low, high = (k.as_py() for k in key)
        group = group.combine_chunks().sort_by("node")
        nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        raw = group["embedding"].combine_chunks().flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        unit = _units(raw.reshape(len(nodes), -1))
        codes = quantise(unit)
        a, b = _sides(group, low, high)
        count, label = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for start in range(0, len(a), STRIP):
            rows = a[start:start + STRIP]
            i, j = np.nonzero(possible(tuple(x[rows] for x in codes), tuple(x[b] for x in codes), similarity))
            i, j = rows[i], b[j]
            if low == high:
                i, j = i[i < j], j[i < j]
            for at in range(0, len(i), PAIRS):
                x, y = i[at:at + PAIRS], j[at:at + PAIRS]
                linked = np.einsum("ij,ij->i", unit[x], unit[y]) >= similarity
                x, y = x[linked], y[linked]
                count += np.bincount(x, copies[y], len(nodes)).astype(np.int64)
                count += np.bincount(y, copies[x], len(nodes)).astype(np.int64)
                label = _merge(label, x, y)
        return pa.table({"node": nodes, "links": count, "reached": nodes[label]}).filter(pa.array(count > 0))
    return find


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.98, tile: int = TILE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Two rows of equal label are linked where their cosine in double precision
    reaches ``similarity``; ``n_links`` counts a row's links, ``component_id``
    is the smallest vec_id that it reaches over links, and ``kept`` marks the
    rows that bear it.  Rows without a label, and vectors that are null, empty,
    zero or hold null or non-finite components, are linked with nothing, and
    so are vectors of different lengths.  Repeated rows are linked with each
    other.  Other columns are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    work_root(spark)
    path = new_run_dir(spark, "embeddings")
    quantised = F.arrow_udf(_quantised, "struct<dims:int,codes:binary,scale:double,error:double>")
    (vectors.select("vec_id", F.col("label").cast("string"), "embedding", F.monotonically_increasing_id().alias("row"),
                    quantised("embedding").alias("q"), F.xxhash64("embedding").alias("a"),
                    F.xxhash64(F.lit(1), "embedding").alias("b"))
     .select("vec_id", "label", "embedding", "row", "a", "b", "q.*").write.parquet(path))
    rows = spark.read.parquet(path)

    # Rows with equal label and vector become one node, named after its first row.
    nodes = (rows.where("label IS NOT NULL AND dims IS NOT NULL").groupBy("label", "dims", "a", "b")
             .agg(F.min("row").alias("node"), F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).checkpoint())
    sizes = nodes.groupBy("label", "dims").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles")).checkpoint()
    dealt = (nodes.join(sizes, ["label", "dims"])
             .select("node", "copies", "tiles", F.pmod(F.xxhash64("node"), "tiles").cast("int").alias("tile")))
    dealt = dealt.checkpoint()

    def pairs(of_tiles: DataFrame) -> DataFrame:
        """Each tile once for every tile of its label."""
        return (of_tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
                .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")))

    packed = (dealt.join(rows.select(F.col("row").alias("node"), "label", "dims", "codes", "scale", "error"), "node")
              .groupBy("label", "dims", "tile", "tiles")
              .agg(F.collect_list(F.struct("node", "codes", "scale", "error")).alias("members")))
    candidates = (pairs(packed).select("label", "dims", "low", "high", "tile", "members")
                  .groupBy("label", "dims", "low", "high")
                  .applyInArrow(_candidates(similarity),
                                "label string, dims int, low int, high int, tile int, node bigint").checkpoint())
    links = (candidates.join(dealt.select("node", "copies"), "node")
             .join(rows.select(F.col("row").alias("node"), "embedding"), "node")
             .groupBy("label", "dims", "low", "high")
             .applyInArrow(_links(similarity), "node bigint, links bigint, reached bigint").checkpoint())

    components = smallest_reachable(links.select(F.col("node").alias("a"), F.col("reached").alias("b")))
    placed = (nodes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(components.withColumnRenamed("label", "component"), "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    first = placed.groupBy("component").agg(F.min("first_id").alias("component_id")).checkpoint()
    whole = (placed.join(first, "component")
             .select("label", "dims", "a", "b", "component_id",
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
             .where("n_links > 0").checkpoint())
    return (rows.select("vec_id", "label", "dims", "a", "b").join(whole, ["label", "dims", "a", "b"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_duplicate_vectors(read(spark, base_dir, "embeddings"))
