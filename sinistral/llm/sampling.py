"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_features(labels: DataFrame, texts: DataFrame, per_label: int, cells: int, present: Callable[[pa.Array], np.ndarray]) -> tuple[np.ndarray, np.ndarray, dict[str, int]]:
    """Labels and feature presence of about ``per_label`` rows of each label, and all rows per label.

    ``labels`` has ``id`` and ``label`` (string, not null), ``texts`` has ``id`` and
    ``text``.  Rows are chosen by a hash of their id against each label's share, so
    the choice is repeatable and no label's rows meet in one task.  The chosen ids,
    about ``per_label`` for each label, are few enough to broadcast.  ``present`` turns a column of
    texts into a boolean matrix of ``cells`` columns; only its bits reach the driver.
    """
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if not counts:
        return np.zeros(0, object), np.zeros((0, cells), bool), counts
    chance = F.create_map(*[F.lit(x) for label, n in sorted(counts.items()) for x in (label, min(1.0, per_label / n))])
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = labels.filter(draw < chance[F.col("label")]).select("id", "label")
    chosen = texts.join(F.broadcast(chosen), "id").select("label", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                bits = np.packbits(present(part.column(1)), axis=1)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([b.tobytes() for b in bits], pa.binary())], ["label", "bits"])

    rows = chosen.mapInArrow(pack, "label string, bits binary").collect()
    counts = {label: counts[label] for label in {r["label"] for r in rows}}
    rows.sort(key=lambda r: (r["label"], bytes(r["bits"])))
    bits = np.frombuffer(b"".join(bytes(r["bits"]) for r in rows), np.uint8).reshape(len(rows), -1)
    return np.array([r["label"] for r in rows], object), np.unpackbits(bits, axis=1, count=cells).astype(bool), counts
