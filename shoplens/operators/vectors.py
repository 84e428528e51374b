"""Categorical vocabularies and sparse feature vectors, built with Spark ML transformers.

``category_vocabulary`` gives every distinct ``(column, value)`` of a set of
categorical columns one global slot: the slots follow the numeric slots,
each column owns a contiguous block (columns in the given order) and values
are in code-point order inside a block. It is one ``unpivot`` and one
``distinct`` (a single scan for all columns) numbered by ``rank_in_order``.

``encode_features`` turns rows into ``(label, features)``: numeric slots
hold the raw values and each categorical value sets its slot. Each value is
looked up with a join against its column's block of the vocabulary; blocks
are broadcast, smallest first, while their measured sizes add up to no more
than ``BROADCAST_LIMIT_BYTES``, and joined by shuffle beyond. Block offsets
then feed a ``OneHotEncoder`` (whose category counts come from the
vocabulary, not from the data being encoded) and a ``VectorAssembler``; both
run in the JVM, so encoding stays inside Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import rank_in_order

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def assemble_dense(df: DataFrame, label: str, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., label, features``: numeric columns assembled into one vector per row."""
    numeric = [F.col(c).cast("double").alias(f"_{c}_num") for c in columns]
    staged = df.select(*keep, F.col(label).cast("double").alias("label"), *numeric)
    assembler = VectorAssembler(
        inputCols=[f"_{c}_num" for c in columns], outputCol="features", handleInvalid="error"
    )
    return assembler.transform(staged).select(*keep, "label", "features")


def unpivot_categories(df: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """``column, value`` rows, one per row and categorical column.

    ``names`` renames the columns in the output (for example, to their
    hyphenated file names).
    """
    labels = list(names or columns)
    renamed = df.select(*[F.col(c).alias(n) for c, n in zip(columns, labels)])
    return renamed.unpivot([], labels, "column", "value")


def category_counts(df: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """``column, value, count``: frequency of every categorical value."""
    return unpivot_categories(df, columns, names).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("count")
    )


def category_vocabulary(
    df: DataFrame, columns: Sequence[str], first_slot: int, names: Sequence[str] | None = None
) -> DataFrame:
    """``column, value, slot`` with slots ``first_slot..width-1``; see the module notes."""
    labels = list(names or columns)
    position = F.create_map(*[F.lit(x) for i, n in enumerate(labels) for x in (n, i)])
    values = (
        unpivot_categories(df, columns, labels)
        .where(F.col("value").isNotNull())
        .distinct()
        .withColumn("_pos", position[F.col("column")])
    )
    ranked = rank_in_order(values, ["_pos", "value"], rank_col="slot", start=first_slot)
    return ranked.select("column", "value", F.col("slot").cast("int"))


@dataclass
class VocabularyBlocks:
    """Per-column block start and size, one entry per categorical column.

    ``broadcast`` names the columns whose blocks together stay under the limit.
    """

    names: list[str]
    starts: list[int]
    sizes: list[int]
    broadcast: set[str]

    @property
    def width_after(self) -> int:
        return sum(self.sizes)


def vocabulary_blocks(vocab: DataFrame, names: Sequence[str]) -> VocabularyBlocks:
    """Measure the vocabulary: one small row per column plus its total size in bytes."""
    stats = vocab.groupBy("column").agg(
        F.min("slot").alias("start"),
        F.count(F.lit(1)).alias("size"),
        F.sum(F.length("value") + F.lit(16)).alias("bytes"),
    )
    # One row per categorical column: bounded by the schema, not by the data.
    by_name = {r["column"]: r for r in stats.collect()}
    starts, sizes = [], []
    for n in names:
        row = by_name.get(n)
        starts.append(int(row["start"]) if row else 0)
        sizes.append(int(row["size"]) if row else 0)
    # Smallest first, so one large column does not send the others through a shuffle.
    broadcast, total = set(), 0
    for row in sorted(by_name.values(), key=lambda r: (r["bytes"], r["column"])):
        total += row["bytes"]
        if total <= BROADCAST_LIMIT_BYTES:
            broadcast.add(row["column"])
    return VocabularyBlocks(list(names), starts, sizes, broadcast)


def encode_features(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    vocab: DataFrame,
    names: Sequence[str] | None = None,
    label_col: str = "label",
    hot: str = "one",
    keep: Sequence[str] = (),
) -> DataFrame:
    """``label, features`` (plus ``keep`` columns) for every row of ``df``.

    ``hot='one'`` sets a categorical slot to 1.0; ``hot='position'`` stores
    ``len(numeric) + i`` for the i-th categorical column instead. A value
    missing from the vocabulary sets no slot.
    """
    if hot not in ("one", "position"):
        raise ValueError(f"hot must be 'one' or 'position', not {hot!r}")
    labels = list(names or categorical)
    blocks = vocabulary_blocks(vocab, labels)
    rows = df
    index_cols, hot_cols, sizes = [], [], []
    for col, name, start, size in zip(categorical, labels, blocks.starts, blocks.sizes):
        if size == 0:
            # A column without any vocabulary value owns no slot.
            continue
        idx = f"_{col}_idx"
        lookup = vocab.where(F.col("column") == F.lit(name)).select(
            F.col("value").alias(f"_{col}_value"), (F.col("slot") - F.lit(start)).alias(idx)
        )
        if name in blocks.broadcast:
            lookup = F.broadcast(lookup)
        rows = rows.join(lookup, rows[col] == lookup[f"_{col}_value"], "left").drop(f"_{col}_value")
        # Unknown values get the index one past the block, which the encoder drops.
        rows = rows.withColumn(idx, F.coalesce(F.col(idx), F.lit(size)).cast("double"))
        index_cols.append(idx)
        hot_cols.append(f"_{col}_hot")
        sizes.append(size)

    encoded = rows
    if index_cols:
        spark = df.sparkSession
        maxima = spark.createDataFrame([tuple(float(s - 1) for s in sizes)], index_cols)
        encoder = OneHotEncoder(
            inputCols=index_cols, outputCols=hot_cols, handleInvalid="keep", dropLast=True
        ).fit(maxima)
        encoded = encoder.transform(rows)
    num_cols = [f"_{c}_num" for c in numeric]
    for c, n in zip(numeric, num_cols):
        encoded = encoded.withColumn(n, F.col(c).cast("double"))
    assembler = VectorAssembler(inputCols=num_cols + hot_cols, outputCol="_features")
    assembled = assembler.transform(encoded)
    if hot == "position":
        scale = [1.0] * len(numeric)
        for i, size in enumerate(blocks.sizes):
            scale += [float(len(numeric) + i)] * size  # empty blocks add nothing
        product = ElementwiseProduct(
            scalingVec=Vectors.dense(scale), inputCol="_features", outputCol="_scaled"
        )
        assembled = product.transform(assembled).drop("_features").withColumnRenamed(
            "_scaled", "_features"
        )
    return assembled.select(*keep, F.col(label_col).alias("label"), F.col("_features").alias("features"))
