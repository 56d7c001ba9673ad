"""The vectorised window search against a window-by-window brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from framesight.functions import cascade as C
from framesight.functions import pixels as P
from framesight.sources import models as M


def naive_resize(g, w, h):
    H, W = g.shape
    out = np.zeros((h, w), dtype=np.int64)
    for oy in range(h):
        ny = (2 * oy + 1) * H - h
        y0, ay = ny // (2 * h), ((ny % (2 * h)) * 256 + h) // (2 * h)
        y1 = min(y0 + 1, H - 1)
        for ox in range(w):
            nx = (2 * ox + 1) * W - w
            x0, ax = nx // (2 * w), ((nx % (2 * w)) * 256 + w) // (2 * w)
            x1 = min(x0 + 1, W - 1)
            acc = ((256 - ax) * (256 - ay) * int(g[y0, x0]) + ax * (256 - ay) * int(g[y0, x1])
                   + (256 - ax) * ay * int(g[y1, x0]) + ax * ay * int(g[y1, x1]))
            out[oy, ox] = (acc + 32768) >> 16
    return out


def naive_scan(eq, model, scale=1.1, min_size=(30, 30)):
    H, W = eq.shape
    found = []
    i = 0
    while True:
        s = scale ** i
        i += 1
        bw, bh = int(np.rint(model.win_w * s)), int(np.rint(model.win_h * s))
        if bw > W or bh > H:
            break
        if bw < min_size[0] or bh < min_size[1]:
            continue
        w, h = int(np.rint(W / s)), int(np.rint(H / s))
        img = naive_resize(eq, w, h)
        step = 2 if s < 2 else 1
        for y in range(0, h - model.win_h + 1, step):
            for x in range(0, w - model.win_w + 1, step):
                inner = img[y + 1:y + model.win_h - 1, x + 1:x + model.win_w - 1]
                a = inner.size
                nf = np.sqrt(float(a * int((inner * inner).sum()) - int(inner.sum()) ** 2))
                if not nf > 10 * a:
                    continue
                ok = True
                for thr, stumps in model.stages:
                    total = 0.0
                    for st in stumps:
                        f = sum(wt * float(img[y + ry:y + ry + rh, x + rx:x + rx + rw].sum())
                                for rx, ry, rw, rh, wt in st.rects) / nf
                        total += st.left if f < st.threshold else st.right
                    if not total >= thr:
                        ok = False
                        break
                if ok:
                    found.append((int(np.rint(x * s)), int(np.rint(y * s)), bw, bh))
    return sorted(found)


@pytest.fixture(scope="module")
def cascades(spark, sf001):
    from framesight.sources import read_cascade_files
    return M.collect_cascades(M.model_table(read_cascade_files(spark, sf001)))


def test_resize_matches_formula():
    g = (np.arange(37 * 53).reshape(37, 53) * 7919 % 256).astype(np.uint8)
    for w, h in [(40, 28), (53, 37), (21, 15)]:
        assert np.array_equal(P.resize(g, w, h).astype(np.int64), naive_resize(g, w, h))


def test_scan_matches_brute_force(cascades, data_root):
    t = pq.read_table(str(data_root / "sf0.01" / "image_frames.parquet")).to_pylist()
    frames = [r for r in t if r["height"] > 0 and r["height"] <= 72][:3]
    assert frames
    for r in frames:
        eq = P.equalize(P.to_gray(P.as_image(r["data"], r["height"], r["width"], r["mode"])))
        for path, m in cascades.items():
            size = (max(30, m.win_w), max(30, m.win_h))
            got = sorted(map(tuple, C.scan(eq, m, 1.1, size).tolist()))
            assert got == naive_scan(eq, m, 1.1, size), (path, r["origin"])


def _same_partition(a, b):
    pairs = {}
    for x, y in zip(a.tolist(), b.tolist()):
        if pairs.setdefault(x, y) != y:
            return False
    return len(set(pairs.values())) == len(pairs)


def test_sparse_grouping_equals_dense():
    rng = np.random.default_rng(3)
    for n in (10, 200, 1200):
        for _ in range(4):
            sizes = rng.choice([30, 32, 33, 35, 39, 43, 60], n)
            r = np.column_stack([rng.integers(-5, 120, n), rng.integers(-5, 90, n), sizes,
                                 sizes + rng.integers(0, 3, n)])
            r = np.unique(r, axis=0)
            assert _same_partition(C._components_dense(r), C._components_sparse(r))


def test_frames_searched_together_equal_single_ones(cascades):
    rng = np.random.default_rng(5)
    frames = [P.equalize(rng.integers(0, 256, shape, dtype=np.uint8)) for shape in [(48, 64), (60, 40), (48, 64), (20, 20), (48, 64)]]
    models = [cascades[k] for k in sorted(cascades)]
    for frame, found in zip(frames, C.scan_frames(frames, models)):
        for model, boxes in zip(models, found):
            assert np.array_equal(boxes, C.scan(frame, model))


def test_links_grow_with_candidates_not_with_pairs():
    ys, xs = np.mgrid[0:120, 0:160]
    boxes = np.concatenate([np.column_stack([xs.ravel(), ys.ravel(), np.full((xs.size, 2), size)]) for size in (60, 66)])
    assert len(C._edges(boxes)[0]) <= 8 * len(boxes)
    assert set(C._components(boxes)) == {0}


def test_highest_in_a_rectangle():
    grid = np.random.default_rng(3).integers(0, 1000, (17, 23))
    highest = C._Highest(grid)
    for height, width in ((1, 1), (2, 3), (5, 1), (7, 6), (17, 23)):
        y, x = (v.ravel() for v in np.mgrid[0:18 - height, 0:24 - width])
        want = [grid[a:a + height, b:b + width].max() for a, b in zip(y, x)]
        assert highest.within(y, x, height, width).tolist() == want


def test_distinct_rows_in_order():
    for high in (5, 1 << 40):
        rows = np.random.default_rng(4).integers(-high, high, (200, 2)).repeat(2, axis=0)
        uniq, place = C._distinct(rows)
        assert np.array_equal(uniq, np.unique(rows, axis=0)) and np.array_equal(uniq[place], rows)
