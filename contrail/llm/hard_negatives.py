"""Hard negatives for training embeddings, by exact search over shared lists.

Every anchor looks for the nearest rows of its own label, its positives, and
for each of them the nearest rows of other labels that are not too near: rows
scoring within a band below the positive.

Anchors are clustered by direction.  For each cluster, the rows are sorted once
by the largest score that any member of the cluster could have with them, for a
member of length one: the row's length times the cosine of the smallest
possible angle between them.  Every member walks this shared list and stops as
soon as no later row can change its result, so results are exact.

Rows are searched in blocks, and so are anchors if there are many; the best of
all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.graph import checkpointed

POSITIVES = 5
NEGATIVES = 10
LOWEST_PERCENT, HIGHEST_PERCENT = 30, 90
CLUSTERS = 64
SAMPLED_ANCHORS = 10_000  # anchors that the clusters' centres are fitted on
BLOCK_ROWS = 32_768
STEP_ROWS = 1024  # rows scored at once on a walk


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.sqrt((vectors**2).sum(1, keepdims=True))
    return vectors / np.where(length > 0, length, 1)


def cluster_centres(vectors: np.ndarray, clusters: int = CLUSTERS, rounds: int = 8) -> np.ndarray:
    """Directions of at most ``clusters`` groups of vectors (spherical k-means)."""
    points = _unit(vectors)
    centres = points[np.linspace(0, len(points) - 1, min(clusters, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sums.any(1, keepdims=True), _unit(sums), centres)
    return centres


class SharedList:
    """Rows of a block in the order of their best possible score with a cluster's members."""

    def __init__(self, vectors: np.ndarray, centre: np.ndarray, widest: float):
        length = np.sqrt((vectors**2).sum(1))
        angle = np.arccos(np.clip(_unit(vectors) @ centre, -1, 1))
        # A little slack covers rounding.
        bound = length * np.minimum(np.cos(np.maximum(angle - widest, 0)) + 1e-9, 1)
        self.order = np.argsort(-bound, kind="stable")
        self.bound, self.vectors = bound[self.order], vectors[self.order]

    def walk(self, member: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Steps down the list: row numbers, their scores and the best score that later rows can have."""
        length = float(np.sqrt((member**2).sum()))
        for at in range(0, len(self.order), STEP_ROWS):
            rest = self.bound[at + STEP_ROWS] * length if at + STEP_ROWS < len(self.order) else -np.inf
            yield self.order[at : at + STEP_ROWS], self.vectors[at : at + STEP_ROWS] @ member, rest + 1e-6 * abs(rest)


def _best(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > wanted:  # keep everything tied with the last place
        near = scores >= np.partition(scores, -wanted)[-wanted]
        rows, scores = rows[near], scores[near]
    order = np.lexsort((ids[rows], -scores))[:wanted]
    return rows[order], scores[order]


def _nearest(shared: SharedList, member, fits: np.ndarray, ids: np.ndarray, wanted: int, lowest: float, highest: float):
    """The best ``wanted`` rows that fit and score within the limits."""
    rows, scores = np.empty(0, np.int64), np.empty(0)
    for at, found, rest in shared.walk(member):
        usable = fits[at] & (found >= lowest) & (found <= highest)
        if usable.any():
            rows, scores = _best(np.append(rows, at[usable]), np.append(scores, found[usable]), ids, wanted)
        # Rows that could tie with the last place may have smaller ids, so they are still looked at.
        if rest < lowest or (len(rows) == wanted and rest < scores[-1]):
            break
    return rows, scores


def _search(centres: dict[int, np.ndarray]):
    """Answers the questions of a cell from its rows."""

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        asked = cell["wanted"].notna().to_numpy()
        questions, rows = cell[asked], cell[~asked]
        found = [pd.DataFrame({"id": [], "positive": [], "partner": [], "score": []})]
        if len(questions) and len(rows):
            vectors, members = (np.stack(part["vector"].to_numpy()) for part in (rows, questions))
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            middle = centres.get(vectors.shape[1], _unit(members[:1]))
            cosine = _unit(members) @ middle.T
            cluster = cosine.argmax(1)
            questions = list(questions.itertuples())
            for c in np.unique(cluster):
                inside = np.flatnonzero(cluster == c)
                shared = SharedList(vectors, middle[c], float(np.arccos(np.clip(cosine[inside, c].min(), -1, 1))))
                for k in inside:
                    q = questions[k]
                    fits = ((labels == q.label) == q.same) & (ids != q.id)
                    at, scores = _nearest(shared, members[k], fits, ids, int(q.wanted), q.lowest, q.highest)
                    found.append(pd.DataFrame({"id": q.id, "positive": q.positive, "partner": ids[at], "score": scores}))
        return pd.concat(found)

    return run


def _answers(rows: DataFrame, questions: DataFrame, centres: dict[int, np.ndarray], block_rows: int) -> DataFrame:
    """The best partners of every question, merged from all blocks: id, positive, partner, score and rank."""
    row_blocks, question_blocks = (max(1, -(-table.count() // block_rows)) for table in (rows, questions))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")

    cells = (
        rows.withColumn("r", own(row_blocks)).select("*", every(question_blocks).alias("q"))
        .unionByName(
            questions.withColumn("q", own(question_blocks)).select("*", every(row_blocks).alias("r")), allowMissingColumns=True
        )
        .withColumn("size", F.size("vector"))
    )
    found = cells.groupBy("size", "r", "q").applyInPandas(_search(centres), "id long, positive long, partner long, score double")
    place = F.row_number().over(Window.partitionBy("id", "positive").orderBy(F.desc("score"), "partner"))
    return found.withColumn("score", F.col("score").cast("long")).withColumn("rank", place)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | Column = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest_percent: int = LOWEST_PERCENT,
    highest_percent: int = HIGHEST_PERCENT,
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Negatives of the ``positives`` nearest rows of equal label of every row where ``is_anchor`` holds.

    Components are multiplied by ``scale`` and floored; scores are inner
    products of the results, which are exact below 2**53.  Higher scores come
    first, ties go to the smaller id.  For each anchor and positive, returned
    are the first ``negatives`` rows of other labels whose score is at least
    ``lowest_percent`` and at most ``highest_percent`` of the positive's:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.

    Rows with a NULL id or label, or a vector that is NULL, empty or holds a
    NULL or non-finite component take no part, and vectors only meet those of
    equal length.  Rows that repeat an id are rows of their own, but no row is
    a partner of an anchor with its id, and of anchors that repeat an id one is used.
    """
    finite = F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.col(label_col) if isinstance(label_col, str) else label_col
    usable = checkpointed(
        vectors.select(
            F.col(id_col).cast("long").alias("id"),
            label.cast("long").alias("label"),
            F.col(vector_col).cast("array<double>").alias("raw"),
            F.coalesce(is_anchor, F.lit(False)).alias("asked"),
        )
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("raw") > 0) & finite)
        .select("id", "label", "asked", F.transform("raw", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
    )
    rows = usable.select("id", "label", "vector")
    anchors = usable.where("asked").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(SAMPLED_ANCHORS).select("vector").toPandas()["vector"]
    centres = {size: cluster_centres(np.stack(part.to_numpy())) for size, part in sample.groupby(sample.map(len))}

    def question(same: bool, wanted: int, positive: Column, lowest: Column, highest: Column) -> list[Column]:
        return [
            F.lit(same).alias("same"), F.lit(wanted).alias("wanted"), positive.cast("long").alias("positive"),
            lowest.cast("double").alias("lowest"), highest.cast("double").alias("highest"),
        ]

    nearest = question(True, positives, F.lit(0), F.lit(float("-inf")), F.lit(float("inf")))
    chosen = checkpointed(
        _answers(rows, anchors.select("*", *nearest), centres, block_rows)
        .where(F.col("rank") <= positives)
        .select("id", F.col("partner").alias("positive"), F.col("score").alias("positive_score"), F.col("rank").alias("number"))
    )

    def percent(share: int) -> Column:
        """Floor of a percentage, in whole numbers."""
        part = F.col("positive_score") * share
        return (part - F.pmod(part, F.lit(100))) / 100

    # No row can score between 30 and 90 percent of less than nothing.
    band = question(False, negatives, F.col("number"), -percent(-lowest_percent), percent(highest_percent))
    questions = anchors.join(chosen.where("positive_score >= 0"), "id").select("id", "label", "vector", *band)
    mined = _answers(rows, questions, centres, block_rows).where(F.col("rank") <= negatives)
    return mined.join(chosen.withColumnRenamed("positive", "positive_id"), (mined["id"] == chosen["id"]) & (mined["positive"] == chosen["number"])).select(
        mined["id"].alias("anchor_id"), "positive_id", "rank", F.col("partner").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
