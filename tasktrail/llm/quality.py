"""Scoring document quality with random Fourier features and calibrated ridge regression.

A document is described by a few statistics of its whole text.  Random cosines of these
approximate a Gaussian kernel, so a linear fit on them separates curved regions.  The fit
needs only sums over the labelled rows, which each partition adds up on its own.  Isotonic
regression on rows kept out of the fit turns the outputs into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasktrail.llm.bytetext import SpanHashes, add_columns

_CLASSES = {
    "upper": range(0x41, 0x5B), "digit": range(0x30, 0x3A), "blank": [0x20, *range(0x09, 0x0E)],
    "stop": b".,;:?", "quote": b"'\"()-", "call": b"!",
    "sign": [b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b not in b".,;:?'\"()-!"],
    "wide": range(0x80, 0x100),
}
STATISTICS = (*_CLASSES, "size", "word_length", "distinct_words", "distinct_lines", "line_length")


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of STATISTICS per text; zeros for an empty one."""
    size = np.diff(offsets)
    per_text = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
    member = {name: np.isin(np.arange(256), list(codes)) for name, codes in _CLASSES.items()}
    shares = [per_text(member[name][data]) / np.maximum(size, 1) for name in _CLASSES]

    def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of runs of `inside` bytes in each text, and how many of them differ."""
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside)[:-1]))
        ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside, False)[1:])) + 1
        row = np.searchsorted(offsets, starts, "right") - 1
        own = SpanHashes(data).of(starts, ends) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        _, first = np.unique(own, return_index=True)
        return np.bincount(row, minlength=len(size)), np.bincount(row[first], minlength=len(size))

    words, kinds = spans(~member["blank"][data])
    lines, line_kinds = spans(data != 0x0A)
    letters = size - per_text(member["blank"][data])
    return np.column_stack([
        *shares, np.log1p(size), np.log1p(letters / np.maximum(words, 1)),
        kinds / np.maximum(words, 1) ** 0.8, line_kinds / np.maximum(lines, 1),
        np.log1p(size / np.maximum(lines, 1))])


@dataclass(frozen=True)
class QualityModel:
    """Everything that scoring needs; a few hundred numbers, whatever the size of the corpus."""

    center: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    outputs: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.center) / self.scale, -6, 6)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(x))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.outputs, self.chances)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to `values` in weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            u[0], u[1], u[2] = (u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def fit_quality(docs: DataFrame, labels: DataFrame, calibrate: str, key: str = "doc_id",
                text: str = "text", label: str = "label", waves: int = 256, width: float = 4.0,
                ridge: float = 1e-3, bins: int = 400) -> QualityModel:
    """Fit on all rows of `labels` (key, label 0 or 1, calibrate) whose document is in `docs`.

    Rows whose boolean column `calibrate` holds calibrate the outputs, the others fit them.  Rows with a
    null key or label are left out; repeated label rows weigh as often as they occur.  With no
    labelled document, every text scores 0.5.
    """
    def compute():
        return lambda data, offsets: (pa.array(list(text_statistics(data, offsets)), pa.list_(pa.float64())),)

    labelled = add_columns(docs.select(F.col(key), F.col(text).alias("text")), "x array<double>", compute)
    labelled = (labelled.select(key, "x")
                .join(labels.where(F.col(label).isNotNull()).select(
                    key, F.col(label).cast("double").alias("y"), F.coalesce(calibrate, F.lit(False)).alias("calibrate")), key)
                .select("x", "y", "calibrate").persist())
    size = len(STATISTICS)
    sums = labelled.agg(*(f(F.col("x")[k]) for k in range(size) for f in (F.avg, F.stddev_pop))).first()
    moments = np.array([x if x is not None else 0.0 for x in sums]).reshape(size, 2)
    rng = np.random.default_rng(11)
    model = QualityModel(moments[:, 0], np.maximum(moments[:, 1], 1e-3), rng.normal(0, 1 / width, (size, waves)),
                         rng.uniform(0, 2 * np.pi, waves), np.zeros(waves + 1),
                         np.array([0.0, 1.0]), np.array([0.5, 0.5]))

    def equations(batches):
        """This partition's sums, one row of the matrix and of the right side each."""
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            x = np.array(batch.column("x").to_pylist(), float).reshape(-1, size)
            z = model.features(x)
            total += z.T @ np.column_stack([z, batch.column("y").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(range(waves + 1), pa.int32()),
                                          pa.array(list(total), pa.list_(pa.float64()))], ["line", "sums"])

    def added(table: pa.Table) -> pa.Table:
        total = np.sum(table.column("sums").to_pylist(), axis=0)
        return pa.table({"line": table.column("line")[:1], "sums": pa.array([total], pa.list_(pa.float64()))})

    lines = (labelled.where("not calibrate").coalesce(256).mapInArrow(equations, "line int, sums array<double>")
             .groupBy("line").applyInArrow(added, "line int, sums array<double>").collect())
    system = np.array([r.sums for r in sorted(lines)]).reshape(-1, waves + 2)
    if not len(system) or not system[-1, -2]:
        labelled.unpersist()
        return model
    n = system[-1, -2]
    weights = np.linalg.solve(system[:, :-1] / n + ridge * np.eye(waves + 1), system[:, -1] / n)
    model = QualityModel(model.center, model.scale, model.directions, model.phases, weights,
                         model.outputs, model.outputs)

    def outputs(batches):
        for batch in batches:
            x = np.array(batch.column("x").to_pylist(), float).reshape(-1, size)
            bin_ = np.clip((model.raw(x) + 0.5) / 2 * bins, 0, bins - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(bin_), batch.column("y")], ["bin", "y"])

    counts = (labelled.where("calibrate").mapInArrow(outputs, "bin int, y double").groupBy("bin")
              .agg(F.avg("y").alias("y"), F.count("*").alias("n")).orderBy("bin").collect())  # `bins` rows at most
    labelled.unpersist()
    if counts:
        chances = isotonic(np.array([r.y for r in counts]), np.array([float(r.n) for r in counts]))
        middles = (np.array([r.bin for r in counts]) + 0.5) / bins * 2 - 0.5
        model = QualityModel(model.center, model.scale, model.directions, model.phases, weights,
                             np.concatenate([[-1.0], middles, [2.0]]),
                             np.concatenate([[0.9 * chances[0]], chances, [0.9 * chances[-1] + 0.1]]))
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """`docs` with `quality`, the calibrated chance (0 to 1) that a text is good.

    Null texts score as empty ones.  An input column named `quality` is replaced.
    """
    def compute():
        return lambda data, offsets: (pa.array(np.clip(model.score(text_statistics(data, offsets)), 0, 1)),)

    return add_columns(docs, "quality double", compute, text)
