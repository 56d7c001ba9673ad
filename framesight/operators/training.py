"""Train a boosted cascade of Haar-like stumps on labelled gray patches.

Real AdaBoost over a fixed pool of upright Haar-like features (two- and
three-rectangle edges and lines, and checkers, on a 2-pixel grid):

1. Executors equalize each patch, compute every feature normalised by the
   window's contrast (as the detector does), and bin it between the feature's
   global minimum and maximum.  The binned table is checkpointed once.
2. Each round, every partition computes its patches' weights from the model so
   far and adds them into per-(feature, bin, label) histograms with NumPy.  The
   histograms are summed across partitions as DECIMAL, which is exact, so the
   same input always gives the same model whatever the task order.
3. The driver picks the stump with the lowest Real-AdaBoost loss from that
   fixed-size table and appends it to the model.

The result is one stage; a window is a face when its stumps sum to at least 0.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framesight.functions import pixels as P
from framesight.session import materialize

WIN = 24
BINS = 16
# Leaf smoothing, as a share of the mean weight per bin; keeps leaf values
# moderate when a bin holds a single class (few training rows).
SMOOTHING = 0.01
# Weights are summed as integers in units of 2^-32, which makes every sum exact,
# so the model does not depend on how rows are split over tasks.
QUANTUM = 2.0 ** 32
# Patches whose features are computed at once: some 40 kB each for the features and 100 kB for their rectangles.
PART = 256


def feature_pool(win: int = WIN, step: int = 2, sizes=(2, 4, 6, 8)) -> list[tuple]:
    """Upright Haar-like features inside a ``win``×``win`` window, each a tuple of
    (x, y, w, h, weight) rectangles with integer weights."""
    feats = []
    for w in sizes:
        for h in sizes:
            for y in range(0, win, step):
                for x in range(0, win, step):
                    if x + 2 * w <= win and y + h <= win:
                        feats.append(((x, y, w, h, 1), (x + w, y, w, h, -1)))
                    if x + w <= win and y + 2 * h <= win:
                        feats.append(((x, y, w, h, 1), (x, y + h, w, h, -1)))
                    if x + 3 * w <= win and y + h <= win:
                        feats.append(((x, y, w, h, 1), (x + w, y, w, h, -2), (x + 2 * w, y, w, h, 1)))
                    if x + w <= win and y + 3 * h <= win:
                        feats.append(((x, y, w, h, 1), (x, y + h, w, h, -2), (x, y + 2 * h, w, h, 1)))
                    if x + 2 * w <= win and y + 2 * h <= win and w == h:
                        feats.append(((x, y, w, h, 1), (x + w, y, w, h, -1),
                                      (x, y + h, w, h, -1), (x + w, y + h, w, h, 1)))
    return feats


def _tables(feats, row_len: int):
    corners = [[], [], [], []]
    wts, starts = [], []
    for f in feats:
        starts.append(len(wts))
        for (x, y, w, h, wt) in f:
            corners[0].append(y * row_len + x)
            corners[1].append(y * row_len + x + w)
            corners[2].append((y + h) * row_len + x)
            corners[3].append((y + h) * row_len + x + w)
            wts.append(wt)
    return [np.array(c) for c in corners], np.array(wts, dtype=np.float64), np.array(starts)


def patch_features(pixels: list[bytes], feats, win: int = WIN):
    """(features normalised by contrast, passes-contrast flag) for equalized patches."""
    n = len(pixels)
    imgs = np.stack([P.equalize(np.frombuffer(p, dtype=np.uint8).reshape(win, win))
                     for p in pixels]).astype(np.int64)
    ii = np.zeros((n, win + 1, win + 1), dtype=np.int64)
    ii[:, 1:, 1:] = imgs.cumsum(1).cumsum(2)
    sq = np.zeros_like(ii)
    sq[:, 1:, 1:] = (imgs * imgs).cumsum(1).cumsum(2)
    inner = win - 2
    area = inner * inner

    def box(t, x, y, w, h):
        return t[:, y + h, x + w] - t[:, y, x + w] - t[:, y + h, x] + t[:, y, x]

    s1 = box(ii, 1, 1, inner, inner)
    s2 = box(sq, 1, 1, inner, inner)
    nf = np.sqrt((area * s2 - s1 * s1).astype(np.float64))
    ok = nf > 10.0 * area
    (c00, c01, c10, c11), wts, starts = _tables(feats, win + 1)
    flat = ii.reshape(n, -1)
    sums = flat[:, c11] - flat[:, c01] - flat[:, c10] + flat[:, c00]
    vals = np.add.reduceat(sums.astype(np.float64) * wts, starts, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        vals = vals / nf[:, None]
    return vals, ok


def _parts(batches):
    """Batches of patches in parts of at most PART rows, whose feature tables fit in little memory."""
    for pdf in batches:
        for i in range(0, len(pdf), PART):
            yield pdf.iloc[i:i + PART]


def _bin(vals: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Bin index per feature: the number of interior edges ≤ value."""
    out = np.empty(vals.shape, dtype=np.uint8)
    for f in range(vals.shape[1]):
        out[:, f] = np.searchsorted(edges[f, 1:-1], vals[:, f], side="right")
    return out


def _scores(bins: np.ndarray, model: list) -> np.ndarray:
    s = np.zeros(bins.shape[0])
    for (f, k, left, right) in model:
        s += np.where(bins[:, f] < k, left, right)
    return s


def train(patches: DataFrame, rounds: int = 20, bins: int = BINS, win: int = WIN,
          smoothing: float = SMOOTHING) -> list:
    """Boost ``rounds`` stumps on rows (patch_id, pixels, label) of ``win``×``win`` patches.

    Returns the stumps as (rects, threshold, left_value, right_value).
    """
    feats = feature_pool(win)
    nfeat = len(feats)
    rows = patches.select("patch_id", "pixels", F.col("label").cast("int").alias("label"))

    range_schema = T.StructType([T.StructField("f", T.IntegerType()),
                                 T.StructField("lo", T.DoubleType()),
                                 T.StructField("hi", T.DoubleType())])

    def ranges(it):
        low, high = np.full(nfeat, np.inf), np.full(nfeat, -np.inf)
        for pdf in _parts(it):
            v, ok = patch_features(list(pdf["pixels"]), feats, win)
            low = np.minimum(low, v[ok].min(axis=0, initial=np.inf))
            high = np.maximum(high, v[ok].max(axis=0, initial=-np.inf))
        if (low <= high).all():
            yield pd.DataFrame({"f": np.arange(nfeat, dtype=np.int32), "lo": low, "hi": high})

    rg = (rows.mapInPandas(ranges, range_schema).groupBy("f")
          .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).collect())
    lo = np.zeros(nfeat)
    hi = np.ones(nfeat)
    for r in rg:
        lo[r["f"]], hi[r["f"]] = r["lo"], r["hi"]
    edges = np.stack([np.linspace(lo[f], hi[f], bins + 1) for f in range(nfeat)])

    binned_schema = T.StructType([T.StructField("patch_id", T.LongType()),
                                  T.StructField("y", T.IntegerType()),
                                  T.StructField("bins", T.BinaryType())])

    def to_bins(it):
        for pdf in _parts(it):
            v, ok = patch_features(list(pdf["pixels"]), feats, win)
            b = _bin(v[ok], edges)
            y = np.where(pdf["label"].to_numpy()[ok] == 1, 1, -1).astype(np.int32)
            yield pd.DataFrame({"patch_id": pdf["patch_id"].to_numpy()[ok].astype(np.int64), "y": y,
                                "bins": [row.tobytes() for row in b]})

    table = materialize(rows.mapInPandas(to_bins, binned_schema))
    hist_schema = T.StructType([T.StructField("f", T.IntegerType()), T.StructField("b", T.IntegerType()),
                                T.StructField("y", T.IntegerType()), T.StructField("w", T.DoubleType())])
    hist_schema = T.StructType([T.StructField("f", T.IntegerType()), T.StructField("b", T.IntegerType()),
                                T.StructField("y", T.IntegerType()), T.StructField("w", T.LongType()),
                                T.StructField("m", T.DoubleType())])
    model: list = []
    # Weights are exp(margin - shift) with shift at least the largest margin, so
    # every weight is at most 1 and fits the exact DECIMAL sum.  A round can
    # raise a margin by at most its stump's largest leaf, which bounds the next
    # shift from this round's observed maximum.
    shift = 0.0
    for _ in range(rounds):
        current = list(model)

        def hist(it, current=current, shift=shift):
            h = np.zeros(nfeat * bins * 2, dtype=np.int64)
            top = None
            for pdf in _parts(it):
                b = np.stack([np.frombuffer(x, dtype=np.uint8) for x in pdf["bins"]]).astype(np.int64)
                y = pdf["y"].to_numpy()
                m = -y * _scores(b, current)
                wq = np.rint(np.exp(m - shift) * QUANTUM)
                idx = (np.arange(nfeat)[None, :] * bins + b) * 2 + (y > 0).astype(np.int64)[:, None]
                h += np.bincount(idx.ravel(), weights=np.repeat(wq, nfeat), minlength=h.size).astype(np.int64)
                top = m.max() if top is None else max(top, m.max())
            if top is not None:
                h = h.reshape(nfeat, bins, 2)
                f, k, c = np.nonzero(h)
                yield pd.DataFrame({"f": np.append(f, -1).astype(np.int32),
                                    "b": np.append(k, 0).astype(np.int32),
                                    "y": np.append(c, 0).astype(np.int32),
                                    "w": np.append(h[f, k, c], 0).astype(np.int64),
                                    "m": np.append(np.full(len(f), np.nan), top)})

        agg = (table.mapInPandas(hist, hist_schema)
               .groupBy("f", "b", "y")
               .agg(F.sum(F.col("w").cast("decimal(38,0)")).alias("w"),
                    F.max(F.when(~F.isnan("m"), F.col("m"))).alias("m"))
               .toPandas())
        if agg.empty:
            break
        top = agg[agg["f"] == -1]
        agg = agg[agg["f"] >= 0]
        H = np.zeros((nfeat, bins, 2))
        H[agg["f"].to_numpy(), agg["b"].to_numpy(), agg["y"].to_numpy()] = \
            np.array([float(v) for v in agg["w"]]) / QUANTUM
        total = H.sum()
        eps = smoothing * total / (2 * bins)
        cum = np.cumsum(H, axis=1)
        left = np.concatenate([np.zeros((nfeat, 1, 2)), cum[:, :-1, :]], axis=1)
        right = cum[:, -1:, :] - left
        z = (np.sqrt(left[..., 0] * left[..., 1]) + np.sqrt(right[..., 0] * right[..., 1]))
        z[:, 0] = np.inf
        f, k = np.unravel_index(int(np.argmin(z)), z.shape)
        lv = 0.5 * np.log((left[f, k, 1] + eps) / (left[f, k, 0] + eps))
        rv = 0.5 * np.log((right[f, k, 1] + eps) / (right[f, k, 0] + eps))
        model.append((int(f), int(k), float(lv), float(rv)))
        shift = float(top["m"].iloc[0]) + max(abs(lv), abs(rv))
    return [(feats[f], float(edges[f, k]), lv, rv) for (f, k, lv, rv) in model]


def model_rows(stumps: list, stage_threshold: float = 0.0) -> list[dict]:
    return [dict(stage=0, stage_threshold=stage_threshold, stump=i,
                 rects=[dict(x=r[0], y=r[1], w=r[2], h=r[3], weight=float(r[4])) for r in rects],
                 threshold=thr, left_value=lv, right_value=rv)
            for i, (rects, thr, lv, rv) in enumerate(stumps)]


def cascade_xml(stumps: list, win: int = WIN, stage_threshold: float = 0.0) -> str:
    """The model in the cascade XML layout the detector's model table reads."""
    weak = "".join(
        f"<_><internalNodes>0 -1 {i} {thr!r}</internalNodes><leafValues>{lv!r} {rv!r}</leafValues></_>"
        for i, (_, thr, lv, rv) in enumerate(stumps))
    feats = "".join("<_><rects>" + "".join(f"<_>{x} {y} {w} {h} {wt}.</_>" for (x, y, w, h, wt) in rects)
                    + "</rects></_>" for rects, _, _, _ in stumps)
    return ('<?xml version="1.0"?>\n<opencv_storage><cascade>'
            f"<height>{win}</height><width>{win}</width><stages><_>"
            f"<stageThreshold>{stage_threshold!r}</stageThreshold><weakClassifiers>{weak}"
            f"</weakClassifiers></_></stages><features>{feats}</features></cascade></opencv_storage>\n")
