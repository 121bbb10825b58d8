"""Near-duplicate embeddings: an exact range join of vectors by cosine similarity.

1. Equal vectors of a label stand as one with their number, so copies cost nothing.
2. Some vectors, picked by a hash, are pivots. Every vector belongs to the cell of the
   nearest pivot of its label. Two unit vectors of cosine ``c`` or more are at most
   ``r = sqrt(2 - 2c)`` apart. By the triangle inequality, a vector further than ``r``
   from the boundary of its cell with another one has no partner there. Where it is
   nearer, a copy of it visits the other cell. Of two cells only the later one is
   visited, so no pair is compared twice.
3. Cells are compared independently. A cell of many vectors is cut into parts that hold up
   to ``PART_VECTORS`` at home; visitors stream past them in blocks. So memory has a fixed
   bound however many vectors are alike.
4. A part returns the number of links of each vector and only so many of the links
   themselves as keep its vectors connected. Connected vectors form a component.

The result is exact. How much the pivots save depends on the vectors: where topics form
clusters most cells are far apart, while vectors spread evenly over many dimensions are
all near boundaries and visit most cells of their label.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrank.llm.arrays import shared
from salesrank.operators.components import connected_components
from salesrank.session import fresh_dir
from salesrank.sinks.files import materialize
from salesrank.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COSINE = 0.93
CELL_VECTORS = 2048
MOST_PIVOTS = 4096
PART_VECTORS = 8192
VISITOR_ROWS = 512
# More than the rounding errors of a distance between unit vectors.
SLACK = 1e-9


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with its vector scaled to length one, as bytes, and a key of label and vector.

    Both are null for vectors that can't be compared and for rows without a label.
    """
    import xxhash

    for batch in batches:
        units, keys = [], []
        for label, vector in zip(batch.column("label").to_pylist(), batch.column("embedding")):
            unit = key = None
            values = vector.values if vector.is_valid and label is not None else None
            if values is not None and len(values) and not values.null_count:
                raw = values.to_numpy(zero_copy_only=False).astype(np.float64)
                largest = np.abs(raw).max()
                if 0 < largest < np.inf:
                    # Scaled first, so that squares neither overflow nor vanish.
                    raw = raw / largest + 0.0
                    unit = (raw / np.sqrt(raw @ raw)).tobytes()
                    key = xxhash.xxh3_128_digest(f"{label}:".encode() + unit)
            units.append(unit)
            keys.append(key)
        yield pa.record_batch(
            [batch.column("vec_id"), batch.column("label"), pa.array(units, pa.binary()), pa.array(keys, pa.binary())],
            names=["vec_id", "label", "unit", "key"],
        )


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length from their bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


class Pivots:
    """Pivots by label and vector length; a pivot's place in ``units`` names its cell."""

    def __init__(self, rows: list, cosine: float):
        self.reach = np.sqrt(2 - 2 * cosine) + SLACK
        self.groups: dict = {}
        for cell, row in enumerate(rows):
            self.groups.setdefault((row["label"], len(row["unit"])), []).append((cell, np.frombuffer(row["unit"], np.float64)))
        self.groups = {k: (np.array([c for c, _ in v]), np.stack([u for _, u in v])) for k, v in self.groups.items()}

    def cells(self, group: tuple, units: np.ndarray) -> tuple[np.ndarray, list]:
        """The cell of each vector and the later ones that it has to visit."""
        if group not in self.groups:
            return np.full(len(units), -1), [[]] * len(units)
        names, pivots = self.groups[group]
        near = units @ pivots.T
        home = near.argmax(axis=1)
        apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[home]
        # Twice the distance to the boundary, times that of the pivots, is the difference of squared distances.
        beyond = near[np.arange(len(units)), home][:, None] - near
        visits = (beyond <= self.reach * apart + SLACK) & (np.arange(len(names)) > home[:, None])
        return names[home], [names[v] for v in visits]


def _place(pivots):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pivots()
        for batch in batches:
            labels = batch.column("label").to_pylist()
            lengths = np.array([len(u.as_buffer()) for u in batch.column("unit")])
            groups: dict = {}
            for i, group in enumerate(zip(labels, lengths.tolist())):
                groups.setdefault(group, []).append(i)
            cells, visits = np.zeros(batch.num_rows, np.int64), [None] * batch.num_rows
            for group, rows in groups.items():
                for start in range(0, len(rows), VISITOR_ROWS):
                    own = rows[start : start + VISITOR_ROWS]
                    cells[own], to = found.cells(group, _matrix(batch.column("unit").take(pa.array(own))))
                    for i, others in zip(own, to):
                        visits[i] = others
            yield pa.record_batch(
                [
                    *(batch.column(c) for c in ("node", "label", "copies", "unit")),
                    pa.array(lengths, pa.int32()), pa.array(cells, pa.int64()), pa.array(visits, pa.list_(pa.int64())),
                ],
                names=["node", "label", "copies", "unit", "width", "cell", "visits"],
            )

    return place


class Part:
    """The vectors at home in a part of a cell, with their links and classes so far."""

    def __init__(self, cosine: float):
        self.cosine, self.waiting, self.nodes = cosine, [], None

    def settle(self, *rows: np.ndarray) -> None:
        """Take in vectors at home, as ``nodes, copies, units``."""
        self.waiting.append(rows)

    def open(self) -> Iterator[pa.RecordBatch]:
        """Links among the vectors at home, once all have come."""
        if self.nodes is not None or not self.waiting:
            return
        self.nodes, self.copies, self.units = (np.concatenate(x) for x in zip(*self.waiting))
        self.links, self.classes = np.zeros(len(self.nodes), np.int64), np.arange(len(self.nodes))
        for start in range(0, len(self.nodes), VISITOR_ROWS):
            rows = np.arange(start, min(start + VISITOR_ROWS, len(self.nodes)))
            alike = self.units[rows] @ self.units.T >= self.cosine
            alike[np.arange(len(rows)), rows] = False
            self.links[rows] += alike @ self.copies
            yield self._joining(self.nodes[rows], alike, rows)

    def compare(self, nodes: np.ndarray, copies: np.ndarray, units: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Links between visitors and the vectors at home."""
        yield from self.open()
        for start in range(0, len(nodes) if self.nodes is not None else 0, VISITOR_ROWS):
            own = slice(start, start + VISITOR_ROWS)
            alike = units[own] @ self.units.T >= self.cosine
            self.links += copies[own] @ alike
            counts = alike @ self.copies
            yield _found(nodes[own][counts > 0], counts[counts > 0])
            yield self._joining(nodes[own], alike)

    def close(self) -> Iterator[pa.RecordBatch]:
        yield from self.open()
        if self.nodes is not None:
            yield _found(self.nodes[self.links > 0], self.links[self.links > 0])

    def _joining(self, nodes: np.ndarray, alike: np.ndarray, places: np.ndarray | None = None) -> pa.RecordBatch:
        """One link from each vector to every class that it joins; ``places`` are those at home."""
        left, right = [], []
        for i in np.flatnonzero(alike.any(axis=1)).tolist():
            partners = np.flatnonzero(alike[i])
            joined, first = np.unique(self.classes[partners], return_index=True)
            if places is not None:
                own = self.classes[places[i]]
                first = first[joined != own]
                joined = np.union1d(joined, own)
            left.extend([nodes[i]] * len(first))
            right.extend(self.nodes[partners[first]].tolist())
            if len(joined) > 1:
                self.classes[np.isin(self.classes, joined)] = joined[0]
        return _found(np.array(left, np.int64), np.zeros(len(left), np.int64), np.array(right, np.int64))


def _found(nodes: np.ndarray, links: np.ndarray, others: np.ndarray | None = None) -> pa.RecordBatch:
    other = pa.nulls(len(nodes), pa.int64()) if others is None else pa.array(others)
    return pa.record_batch([pa.array(nodes), pa.array(links), other], names=["node", "links", "other"])


def _compare(cosine: float):
    """Link counts and joining links, from rows sorted by cell, part and ``visitor``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, part = None, Part(cosine)
        for batch in batches:
            fields = np.stack([np.asarray(batch.column(c), dtype=np.int64) for c in ("place", "part", "visitor")])
            changes = (np.flatnonzero((fields[:, 1:] != fields[:, :-1]).any(axis=0)) + 1).tolist()
            for start, end in zip([0, *changes], [*changes, batch.num_rows] if batch.num_rows else []):
                *key, visitor = fields[:, start].tolist()
                if key != current:
                    yield from part.close()
                    current, part = key, Part(cosine)
                rows = batch.slice(start, end - start)
                values = np.asarray(rows.column("node")), np.asarray(rows.column("copies")), _matrix(rows.column("unit"))
                if visitor:
                    yield from part.compare(*values)
                else:
                    part.settle(*values)
        yield from part.close()

    return compare


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors ``(vec_id, embedding, label, ...)`` of one label by cosine similarity.

    Returns one row per input row: ``vec_id``; ``n_links``, the number of other rows with
    the same label and a cosine of at least ``cosine``; ``component_id``, the smallest id
    reachable by links; ``kept``, true for the row with that id.

    Rows without a label link with nothing, nor do vectors that are null, empty or zero or
    hold a null or non-finite number, or vectors of different lengths. Rows that repeat an
    id are vectors of their own. Rows without an id are linked and counted, but name no
    component and aren't kept. Other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "label", "embedding").mapInArrow(
        _unit_vectors, vectors.select("vec_id", "label").schema.add("unit", "binary").add("key", "binary")
    )
    single = rows.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.first("label").alias("label"), F.first("unit").alias("unit"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")
    )
    single = materialize(single.withColumn("node", F.monotonically_increasing_id()), fresh_dir(spark, "vectors"))

    count = min(MOST_PIVOTS, single.count() // CELL_VECTORS)
    pivots = single.orderBy(F.xxhash64("key"), "key").limit(count).select("label", "unit").collect() if count else []
    placed_type = "node long, label {}, copies long, unit binary, width int, cell long, visits array<long>"
    placed = single.select("node", "label", "copies", "unit").mapInArrow(
        _place(shared(spark, Pivots(pivots, cosine))), placed_type.format(single.schema["label"].dataType.simpleString())
    )
    placed = materialize(placed, fresh_dir(spark, "placed-vectors"))
    cell = ["label", "width", "cell"]
    parts = F.ceil(F.count(F.lit(1)) / PART_VECTORS)
    cells = placed.groupBy(*cell).agg(parts.alias("parts")).withColumn("place", F.monotonically_increasing_id())
    cells = materialize(cells, fresh_dir(spark, "cells"))

    # A vector is at home in one part of its cell, and visits the later parts and other cells.
    stays = placed.withColumn("visits", F.concat(F.array("cell"), "visits")).select(
        "node", "copies", "unit", "label", "width", F.posexplode("visits").alias("nth", "cell")
    )
    own = F.when(F.col("nth") == 0, F.pmod(F.xxhash64("node"), F.col("parts"))).otherwise(0)
    members = (
        stays.join(cells, cell)
        .withColumn("own", own)
        .withColumn("part", F.explode(F.sequence("own", F.col("parts") - 1)))
        .withColumn("visitor", ((F.col("nth") > 0) | (F.col("part") > F.col("own"))).cast("int"))
    )
    found = (
        members.select("place", "part", "visitor", "node", "copies", "unit")
        .repartition("place", "part")
        .sortWithinPartitions("place", "part", "visitor")
        .mapInArrow(_compare(cosine), "node long, links long, other long")
    )
    found = materialize(found, fresh_dir(spark, "vector-links"))

    pairs = found.where(F.col("other").isNotNull()).select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
    components = connected_components(pairs)
    links = found.where("links > 0").groupBy("node").agg(F.sum("links").alias("links"))
    classed = (
        single.select("key", "node", "copies", "first_id")
        .join(components, "node", "left")
        .join(links, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = classed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = classed.join(smallest, "component").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    known = materialize(known, fresh_dir(spark, "vector-components"))
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.select("vec_id", "key").join(known, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings of a data folder."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
