"""Hard negatives: for each anchor and positive, the closest rows of other labels within a score window.

Both the positives and the negatives come from threshold joins of anchors with all
vectors.  For a threshold, a vector's leading components are left out of the
inverted index as long as their norm alone can't reach it.  Partial scores add up over
the index from the last components to the first, and vectors drop out once the norms of what
remains can't lift them over any anchor's threshold.  Thresholds start high and go
down until enough rows are found.

Anchors and vectors are dealt out in cells, so that each anchor meets each vector in exactly
one of them.  The number of cells grows with both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.common import cut
from searchlens.llm.topk import EXACT, products

#: Most vectors and anchors of a cell, and the number of cells that small tables are spread over.
CELL_VECTORS = 64_000
CELL_ANCHORS = 8_000
SPREAD = 32
#: Vectors and anchors compared at a time, and components added up between two prunings.
BLOCK_VECTORS = 4_000
BLOCK_ANCHORS = 250
STEP = 16
#: First threshold as a share of the highest possible score, and what each next one is of the one before.
FIRST_THRESHOLD = 0.7
LOWER = 0.6
#: A threshold below this share of the highest possible score is no longer worth an index.
LAST_THRESHOLD = 0.1
#: No score lies outside these.
LOWEST, HIGHEST = -(2 ** 63 - 1), 2 ** 63 - 1


def leading_norms(vectors: np.ndarray) -> np.ndarray:
    """Norms of the first 0, 1, ... components of each vector, rounded up."""
    squares = np.cumsum(vectors * vectors, axis=1)
    return np.sqrt(np.pad(squares, ((0, 0), (1, 0)))) * (1 + 1e-9)


class InvertedIndex:
    """A block of whole-number vectors, ready to be joined with anchors above a threshold."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.norms = vectors, leading_norms(vectors)
        self.largest = np.abs(vectors).max(initial=0)

    def scores_above(self, anchors: np.ndarray, norms: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every ``anchor, vector, score`` with a score of at least the anchor's ``least``.

        Anchors and vectors are given by place.  ``norms`` are the anchors' leading norms.
        """
        width = self.vectors.shape[1]
        if np.abs(anchors).max(initial=0) * self.largest * max(1, width) >= EXACT:
            scores = np.maximum(products(anchors, self.vectors), LOWEST)  # beyond double precision
            anchor, vector = np.nonzero(scores >= least[:, None])
            return anchor, vector, scores[anchor, vector]
        whole = norms[:, -1]
        reach = np.min(np.divide(least, whole, out=np.full(len(least), -np.inf), where=whole > 0), initial=np.inf)
        # Components before ``start`` can't reach any threshold by themselves and stay out of the index.
        start = (self.norms[:, 1:] < reach).sum(axis=1)
        order = np.argsort(start, kind="stable")
        order = order[start[order] < width]
        start = start[order]
        indexed = np.where(np.arange(width) >= start[:, None], self.vectors[order], 0)
        partial = np.zeros((len(anchors), len(order)))
        for low in range((max(width, 1) - 1) // STEP * STEP, -1, -STEP):
            # Vectors that are not indexed before ``low + STEP`` have no postings here; they come last.
            n = np.searchsorted(start, low + STEP)
            partial[:, :n] += anchors[:, low:low + STEP] @ indexed[:n, low:low + STEP].T
            left = np.maximum(start, low)
            possible = partial + norms[:, left] * self.norms[order, left] >= least[:, None]
            stay = possible.any(axis=0)
            if not stay.all():
                order, start, indexed = order[stay], start[stay], indexed[stay]
                partial, possible = partial[:, stay], possible[:, stay]
        anchor, place = np.nonzero(possible)
        scores = partial[anchor, place]
        # What the index left out is added for the survivors only.
        behind = np.flatnonzero(start[place] > 0)
        for some in np.array_split(behind, len(behind) // 50_000 + 1):
            a, p = anchor[some], place[some]
            omitted = np.where(np.arange(width) < start[p, None], self.vectors[order[p]], 0)
            scores[some] += np.einsum("ij,ij->i", anchors[a], omitted)
        good = scores >= least[anchor]
        return anchor[good], order[place[good]], scores[good].astype(np.int64)


class Windows:
    """The score windows of one anchor and the best ``k`` vectors found in each so far."""

    def __init__(self, floors: list[int], ceilings: list[int], k: int):
        self.k, self.ceilings = k, np.array(ceilings, np.int64)
        self.floors = np.array(floors, np.int64)
        self.best: list[list[tuple[int, int]]] = [[] for _ in floors]  # (-score, id), best first
        self.top, self.floor = max(ceilings, default=LOWEST), min(floors, default=HIGHEST)

    def take(self, scores: np.ndarray, ids: np.ndarray, least: int) -> bool:
        """Keep the best of these vectors, which are all that score ``least`` or more, best first.

        False, with nothing kept, if a window may hold better ones below ``least``.
        """
        first = np.searchsorted(-scores, -self.ceilings)
        last = np.minimum(np.searchsorted(-scores, -self.floors, "right"), first + self.k)
        if least > self.floor and ((last - first < self.k) & (self.floors < least)).any():
            return False
        for i in np.flatnonzero(last > first).tolist():
            hits = slice(first[i], last[i])
            self.best[i] = sorted([*self.best[i], *zip((-scores[hits]).tolist(), ids[hits].tolist())])[:self.k]
            if len(self.best[i]) == self.k:
                self.floors[i] = -self.best[i][-1][0]  # an equal score with a smaller id still counts
        self.floor = self.floors.min()
        return True


def search(anchors: np.ndarray, anchor_ids: np.ndarray, anchor_labels: np.ndarray, windows: list[Windows],
           vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, same_label: bool) -> None:
    """Fill the anchors' windows from a block of vectors, lowering each anchor's threshold until that is done."""
    index, norms = InvertedIndex(vectors), leading_norms(anchors)
    highest = norms[:, -1] * index.norms[:, -1].max(initial=0)
    open_ = np.array([i for i, w in enumerate(windows) if len(w.floors)], int)
    share = FIRST_THRESHOLD
    while len(open_):
        least = np.array([windows[i].floor for i in open_], np.int64)
        if share > LAST_THRESHOLD:
            top = np.array([windows[i].top for i in open_], np.float64)
            aim = np.minimum(np.minimum(top, highest[open_]) * share, EXACT)
            least = np.maximum(least, np.floor(aim).astype(np.int64))
        anchor, vector, score = index.scores_above(anchors[open_], norms[open_], least)
        good = ((anchor_labels[open_[anchor]] == labels[vector]) == same_label) & (anchor_ids[open_[anchor]] != ids[vector])
        anchor, vector, score = anchor[good], vector[good], score[good]
        order = np.lexsort((ids[vector], -score, anchor))
        edges = np.searchsorted(anchor[order], np.arange(len(open_) + 1))
        waiting = []
        for i, lowest, a, b in zip(open_.tolist(), least.tolist(), edges, edges[1:]):
            hits = order[a:b]
            if not windows[i].take(score[hits], ids[vector[hits]], lowest):
                waiting.append(i)
        open_, share = np.array(waiting, int), share * LOWER


def whole_numbers(lists: pa.ChunkedArray, scale: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: places of the vectors, and ``floor(scale * x)`` of their components."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    found = {}
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        flat = lists.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        found[length] = own, np.floor(flat.reshape(len(own), length) * scale)
    return found


def _join(k: int, scale: int, same_label: bool, window: tuple[int, int] | None):
    """Grouped Arrow step: the anchors and vectors of a cell to the ``k`` best rows in each of the anchors' windows."""

    result = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")])

    def windows_of(positives: list[dict]) -> Windows:
        if window is None:
            return Windows([LOWEST], [HIGHEST], k)
        # Percentages of a score as whole numbers: the floor rounded up, the ceiling rounded down.
        bounds = [(-(-p["score"] * window[0] // 100), p["score"] * window[1] // 100) for p in positives]
        return Windows([max(low, LOWEST) for low, _ in bounds], [min(high, HIGHEST) for _, high in bounds], k)

    def run(cell: pa.Table) -> pa.Table:
        anchors = cell.filter(cell.column("is_anchor"))
        vectors = cell.filter(pc.invert(cell.column("is_anchor")))
        if not (len(anchors) and len(vectors)):
            return result.empty_table()
        ids, labels = (vectors.column(name).to_numpy() for name in ("vec_id", "label"))
        anchor_ids, anchor_labels = (anchors.column(name).to_numpy() for name in ("vec_id", "label"))
        positives = anchors.column("positives").to_pylist()
        windows = [windows_of(p) for p in positives]
        asked, held = (whole_numbers(table.column("embedding"), scale) for table in (anchors, vectors))
        for length in asked.keys() & held.keys():
            (own_anchors, a), (own_vectors, v) = asked[length], held[length]
            # For positives, rows of one label stand together and meet the anchors of that label only.
            parts = [(np.flatnonzero(anchor_labels[own_anchors] == x), np.flatnonzero(labels[own_vectors] == x))
                     for x in np.unique(anchor_labels[own_anchors])] if same_label else [
                         (np.arange(len(own_anchors)), np.arange(len(own_vectors)))]
            for some, rows in parts:
                for i in range(0, len(some), BLOCK_ANCHORS):
                    x = some[i:i + BLOCK_ANCHORS]
                    q = own_anchors[x]
                    for j in range(0, len(rows), BLOCK_VECTORS):
                        y = rows[j:j + BLOCK_VECTORS]
                        r = own_vectors[y]
                        search(a[x], anchor_ids[q], anchor_labels[q], [windows[n] for n in q], v[y], ids[r], labels[r], same_label)
        found = [(anchor, *((p["id"], p["score"]) if window else (None, None)), i, -score)
                 for anchor, w, given in zip(anchor_ids.tolist(), windows, positives)
                 for best, p in zip(w.best, given or [None]) for score, i in best]
        return pa.table(list(zip(*found)), schema=result) if found else result.empty_table()

    return run


def _dealt(anchors: DataFrame, vectors: DataFrame, sizes: tuple[int, int], step) -> DataFrame:
    """Each anchor with each vector in one of the cells, where ``step`` joins them."""
    columns = max(min(SPREAD, sizes[1]), -(-sizes[1] // CELL_VECTORS), 1)
    rows = max(-(-sizes[0] // CELL_ANCHORS), 1)
    part = lambda n: F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = anchors.withColumn("is_anchor", F.lit(True)).withColumn("row", part(rows)).withColumn("column", every(columns))
    held = vectors.withColumn("is_anchor", F.lit(False)).withColumn("column", part(columns)).withColumn("row", every(rows))
    return asked.unionByName(held, allowMissingColumns=True).groupBy("row", "column").applyInArrow(
        step, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")


def _best(found: DataFrame, k: int, *of: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*of).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for training with contrasts.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on its rows.  A score is the inner product of two vectors whose
    components count as ``floor(scale * x)``.  An anchor's positives are the
    ``positives`` best rows of its label.  For each, the ``negatives`` best rows of
    other labels follow whose score is between the two percentages ``window`` of the
    positive's; a positive without any is left out.  Equal scores go to the smaller id.

    Rows without an id, a label or components, and those with a null or non-finite
    component, take no part; vectors of different lengths don't meet.  Rows that repeat in full
    count once.  Of different rows with one id each is a candidate, though none for its
    own id, and the one with the smallest label and vector is the anchor.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = cut(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(value) > 0) & finite)
                 .withColumn("is_anchor", F.coalesce(F.expr(is_anchor) if isinstance(is_anchor, str) else is_anchor, F.lit(False)))
                 .select("vec_id", F.col("label").cast("long"), "embedding", "is_anchor").distinct())
    anchors = cut(usable.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
                  .select("vec_id", "row.*"))
    usable, sizes = usable.drop("is_anchor"), (anchors.count(), usable.count())
    none = F.lit(None).cast("array<struct<id:bigint,score:bigint>>")
    best = _best(_dealt(anchors.withColumn("positives", none), usable, sizes, _join(positives, scale, True, None)),
                 positives, "anchor_id")
    given = cut(best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives")))
    found = _dealt(anchors.join(given, "vec_id"), usable, sizes, _join(negatives, scale, False, window))
    return _best(found, negatives, "anchor_id", "positive_id", "positive_score").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
