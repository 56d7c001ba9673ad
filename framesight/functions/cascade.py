"""Boosted cascade of Haar-like stumps: multi-scale window search and grouping.

The search follows Viola and Jones (CVPR 2001): the equalized frame is resized
once per scale, summed-area tables give every rectangle sum in O(1), and all
windows of a scale are scored at once with NumPy; only the windows that pass
a stage go on to the next.  Grouping merges overlapping hits into faces.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count
from math import prod

import numpy as np

from framesight.functions.pixels import integral, resize

# Pixels of the frames that are searched together: enough for long arrays, few enough for small tables.
STACK_PIXELS = 1 << 19
# Boxes of two sizes are compared pair by pair up to so many pairs.
FEW_PAIRS = 1 << 12


@dataclass(frozen=True)
class Stump:
    rects: tuple          # ((x, y, w, h, weight), ...)
    threshold: float
    left: float
    right: float


@dataclass(frozen=True)
class Cascade:
    win_w: int
    win_h: int
    stages: tuple         # ((stage_threshold, (Stump, ...)), ...)


def cascade_from_rows(rows) -> Cascade:
    """Build a cascade from model-table rows (one per stump) of one file."""
    rows = sorted(rows, key=lambda r: (r["stage"], r["stump"]))
    stages: dict[int, list] = {}
    thresholds: dict[int, float] = {}
    win = None
    for r in rows:
        win = (int(r["win_w"]), int(r["win_h"]))
        thresholds[r["stage"]] = float(r["stage_threshold"])
        rects = tuple((int(q["x"]), int(q["y"]), int(q["w"]), int(q["h"]), float(q["weight"]))
                      for q in r["rects"])
        stages.setdefault(r["stage"], []).append(
            Stump(rects, float(r["threshold"]), float(r["left_value"]), float(r["right_value"])))
    return Cascade(win[0], win[1],
                   tuple((thresholds[s], tuple(stages[s])) for s in sorted(stages)))


def _rnd(v: float) -> int:
    return int(np.rint(v))


_TABLES: dict = {}


def _stage_tables(model: Cascade, row_len: int):
    key = (id(model), row_len)
    hit = _TABLES.get(key)
    if hit is not None and hit[0] is model:
        return hit[1]
    tables = [(threshold, [(_corners(st, row_len), st.threshold, st.left, st.right) for st in stumps])
              for threshold, stumps in model.stages]
    if len(_TABLES) > 4096:
        _TABLES.clear()
    _TABLES[key] = (model, tables)
    return tables


def _corners(stump: Stump, row_len: int) -> list:
    """What a stump adds up, as (weight, [(factor, place of a corner in a flattened summed-area table)]).

    Rectangles with whole weights are one sum, in which shared corners are read once; sums of integers are
    exact in any order.  Others are weighted one by one.
    """
    sums = []
    whole = all(wt.is_integer() for *_, wt in stump.rects)
    for x, y, w, h, wt in stump.rects:
        if not sums or not whole:
            sums.append((1.0 if whole else wt, {}))
        factor, corners = int(wt) if whole else 1, sums[-1][1]
        for sign, place in ((1, (y + h) * row_len + x + w), (-1, y * row_len + x + w), (-1, (y + h) * row_len + x), (1, y * row_len + x)):
            corners[place] = corners.get(place, 0) + sign * factor
    return [(wt, [(factor, place) for place, factor in corners.items() if factor]) for wt, corners in sums]


def scales_of(rows: int, cols: int, model: Cascade, scale_factor: float = 1.1, min_size=(30, 30), max_size=None):
    """(scale, box width, box height, width, height) of every scale at which a frame is searched.

    The last two are the size that the frame is resized to.
    """
    for i in count():
        s = scale_factor ** i
        bw, bh = _rnd(model.win_w * s), _rnd(model.win_h * s)
        if bw > cols or bh > rows:
            return
        if max_size is not None and (bw > max_size[0] or bh > max_size[1]):
            return
        if bw < min_size[0] or bh < min_size[1]:
            continue
        w, h = _rnd(cols / s), _rnd(rows / s)
        if w < model.win_w or h < model.win_h:
            return
        yield s, bw, bh, w, h


@dataclass(frozen=True)
class Windows:
    """Windows of equally large frames that have enough contrast, and the frames' summed-area tables."""
    table: np.ndarray     # flattened, of all frames
    row_len: int
    base: np.ndarray      # each window's place in the table
    norm: np.ndarray      # and its contrast
    frame: np.ndarray
    x: np.ndarray
    y: np.ndarray
    tested: int


def windows_of(frames: np.ndarray, win_w: int, win_h: int, scale: float, stride_switch: float = 2.0) -> Windows:
    """All windows to search in a stack of resized frames (frame, row, column)."""
    n, h, w = frames.shape
    inner_w, inner_h = win_w - 2, win_h - 2
    area = inner_w * inner_h
    step = 2 if scale < stride_switch else 1
    ii = integral(frames, np.int32 if h * w * 255 < 2 ** 31 else np.int64)
    ii2 = integral(np.square(frames, dtype=np.int32))
    last_y, last_x = h - win_h + 1, w - win_w + 1

    def inner(t: np.ndarray) -> np.ndarray:
        y0, y1 = slice(1, last_y + 1, step), slice(1 + inner_h, last_y + 1 + inner_h, step)
        x0, x1 = slice(1, last_x + 1, step), slice(1 + inner_w, last_x + 1 + inner_w, step)
        return (t[:, y1, x1] - t[:, y0, x1] - t[:, y1, x0] + t[:, y0, x0]).astype(np.int64)

    s1, s2 = inner(ii), inner(ii2)
    norm = np.sqrt((area * s2 - s1 * s1).astype(np.float64))
    frame, y, x = np.nonzero(norm > 10.0 * area)
    norm = norm[frame, y, x]
    y, x = y * step, x * step
    return Windows(ii.ravel(), w + 1, (frame * (h + 1) + y) * (w + 1) + x, norm, frame, x, y, s1.size)


def passing(windows: Windows, model: Cascade):
    """Indexes of the windows that pass all stages, and how many pass stage 0.

    Each stump is scored for all surviving windows at once, and a stage's outputs are added in stump order.
    """
    alive = np.arange(windows.base.size)
    base, norm = windows.base, windows.norm
    passed0 = 0
    for k, (stage_threshold, stumps) in enumerate(_stage_tables(model, windows.row_len)):
        if alive.size == 0:
            break
        total = None
        for sums, threshold, left, right in stumps:
            value = None
            for weight, corners in sums:
                part = None
                for factor, place in corners:
                    at = windows.table[place:].take(base)
                    if factor not in (1, -1):
                        at *= abs(factor)
                    if part is None:
                        part = at if factor > 0 else -at
                    elif factor > 0:
                        part += at
                    else:
                        part -= at
                if part is None:
                    part = np.zeros(base.size)
                elif weight != 1:
                    part = part * weight
                value = part if value is None else value + part
            out = np.where(value / norm < threshold, left, right)
            total = out if total is None else total + out
        ok = np.flatnonzero(total >= stage_threshold)
        alive, base, norm = alive[ok], base[ok], norm[ok]
        if k == 0:
            passed0 = alive.size
    return alive, passed0


def search_resized(img: np.ndarray, model: Cascade, scale: float, stride_switch: float = 2.0):
    """Columns and rows of the windows of a resized frame that pass all stages, plus counters.

    Returns (x, y, windows tested, windows that passed stage 0).
    """
    windows = windows_of(img[None], model.win_w, model.win_h, scale, stride_switch)
    found, passed0 = passing(windows, model)
    return windows.x[found], windows.y[found], windows.tested, passed0


def boxes_of(x: np.ndarray, y: np.ndarray, scale: float, width: int, height: int) -> np.ndarray:
    """Boxes (x, y, w, h) in the frame of windows found at a scale."""
    cx = np.rint(x * scale).astype(np.int64)
    cy = np.rint(y * scale).astype(np.int64)
    return np.stack([cx, cy, np.full_like(cx, width), np.full_like(cx, height)], axis=1)


def scan_stats(eq: np.ndarray, model: Cascade, scale_factor: float = 1.1,
               min_size=(30, 30), max_size=None, stride_switch: float = 2.0):
    """Candidate windows of one equalized frame, plus counters.

    Returns (candidates as an int array of (x, y, w, h) rows, windows tested,
    windows that passed stage 0).
    """
    out = [np.zeros((0, 4), dtype=np.int64)]
    tested = passed0 = 0
    for s, bw, bh, w, h in scales_of(*eq.shape, model, scale_factor, min_size, max_size):
        x, y, n, n0 = search_resized(resize(eq, w, h), model, s, stride_switch)
        tested += n
        passed0 += n0
        out.append(boxes_of(x, y, s, bw, bh))
    return np.concatenate(out), tested, passed0


def scan(eq: np.ndarray, model: Cascade, scale_factor: float = 1.1,
         min_size=(30, 30), max_size=None) -> np.ndarray:
    """Candidate boxes (x, y, w, h) of every window that passes all stages."""
    return scan_stats(eq, model, scale_factor, min_size, max_size)[0]


def scan_frames(frames: list[np.ndarray], models: list[Cascade], scale_factor: float = 1.1,
                min_size=(30, 30), max_size=None) -> list[list[np.ndarray]]:
    """What ``scan`` finds in each equalized frame with each model.

    Frames of one size are searched together, up to STACK_PIXELS at a time, and models with windows of
    one size share the resized frames and their summed-area tables.
    """
    found = [[None] * len(models) for _ in frames]
    shapes: dict[tuple, list[int]] = {}
    for i, frame in enumerate(frames):
        shapes.setdefault(frame.shape, []).append(i)
    windows: dict[tuple, list[int]] = {}
    for m, model in enumerate(models):
        windows.setdefault((model.win_w, model.win_h), []).append(m)
    for (rows, cols), members in shapes.items():
        n = max(1, STACK_PIXELS // max(1, rows * cols))
        for part in (members[i:i + n] for i in range(0, len(members), n)):
            stack = np.stack([frames[i] for i in part])
            for (win_w, win_h), alike in windows.items():
                hits = {m: [(np.zeros(0, dtype=np.int64), np.zeros((0, 4), dtype=np.int64))] for m in alike}
                for s, bw, bh, w, h in scales_of(rows, cols, models[alike[0]], scale_factor, min_size, max_size):
                    level = windows_of(resize(stack, w, h), win_w, win_h, s)
                    for m in alike:
                        k = passing(level, models[m])[0]
                        hits[m].append((level.frame[k], boxes_of(level.x[k], level.y[k], s, bw, bh)))
                for m in alike:
                    of, boxes = map(np.concatenate, zip(*hits[m]))
                    boxes = boxes[np.argsort(of, kind="stable")]
                    for i, own in zip(part, np.split(boxes, np.cumsum(np.bincount(of, minlength=len(part)))[:-1])):
                        found[i][m] = own
    return found


def _similar(r: np.ndarray, i0: int, i1: int) -> np.ndarray:
    """Similarity of candidates i0..i1 against all candidates (bool matrix)."""
    x, y, w, h = r.T.astype(np.int32)
    xi, yi, wi, hi = (v[i0:i1, None] for v in (x, y, w, h))
    delta = (np.minimum(wi, w) + np.minimum(hi, h)) // 10
    return ((np.abs(xi - x) <= delta) & (np.abs(yi - y) <= delta)
            & (np.abs((xi + wi) - (x + w)) <= delta) & (np.abs((yi + hi) - (y + h)) <= delta))


def _components_dense(r: np.ndarray, block: int = 2048) -> np.ndarray:
    """Connected components by label propagation over the dense similarity matrix."""
    n = len(r)
    lab = np.arange(n)
    blocks = [(i, min(i + block, n)) for i in range(0, n, block)]
    sims = [_similar(r, i0, i1) for i0, i1 in blocks]
    while True:
        # Labels grow with the order of rows by label, so a row's first similar one in that order has the least.
        order = np.argsort(lab, kind="stable")
        new = np.concatenate([lab[order[sim[:, order].argmax(axis=1)]] for sim in sims])
        new = _jump(new)
        if np.array_equal(new, lab):
            return lab
        lab = new


def _jump(lab: np.ndarray) -> np.ndarray:
    while True:
        j = lab[lab]
        if np.array_equal(j, lab):
            return lab
        lab = j


def _distinct(r: np.ndarray):
    """The distinct rows in ascending order, and each row's place among them."""
    low, spans = r.min(axis=0), [int(v) + 1 for v in np.ptp(r, axis=0)]
    if prod(spans) >= 1 << 63:
        uniq, inv = np.unique(r, axis=0, return_inverse=True)
        return uniq, inv.ravel()
    # One number per row sorts much faster than rows do.
    _, first, inv = np.unique(np.ravel_multi_index((r - low).T, spans), return_index=True, return_inverse=True)
    return r[first], inv


class _Highest:
    """The highest value in any rectangle of a grid, from tables of blocks whose sides are powers of two."""

    def __init__(self, grid: np.ndarray):
        self.blocks = {(0, 0): grid}

    def _table(self, i: int, j: int) -> np.ndarray:
        """The highest value in the 2**i × 2**j cells down and right of each cell."""
        if (i, j) not in self.blocks:
            if i:
                half, step = self._table(i - 1, j), 1 << (i - 1)
                self.blocks[i, j] = np.maximum(half[:-step], half[step:])
            else:
                half, step = self._table(0, j - 1), 1 << (j - 1)
                self.blocks[i, j] = np.maximum(half[:, :-step], half[:, step:])
        return self.blocks[i, j]

    def within(self, y: np.ndarray, x: np.ndarray, height: int, width: int) -> np.ndarray:
        """The highest value in the ``height`` × ``width`` cells down and right of each place; four blocks cover them."""
        i, j = height.bit_length() - 1, width.bit_length() - 1
        table = self._table(i, j)
        flat, place = table.ravel(), y * table.shape[1] + x
        down, right = (height - (1 << i)) * table.shape[1], width - (1 << j)
        high = flat[place]
        for more in {down, right, down + right} - {0}:
            np.maximum(high, flat[place + more], out=high)
        return high


def _edges(r: np.ndarray):
    """Pairs (i, j) of similar boxes that connect all that similarity connects, without comparing all pairs.

    Two boxes can only be similar when their widths and heights differ by at most twice the tolerance.
    For a pair of sizes, the boxes of one size that are similar to a box of the other lie in a rectangle
    of places.  A quarter of it is no wider than the tolerance, so the boxes of one size in a quarter are
    similar among themselves, and one link to any of them does for all.  Of boxes of one size the one
    with the highest index is linked, which leaves no two similar ones apart.
    """
    x0, y0 = r[:, 0].min(), r[:, 1].min()
    x = r[:, 0] - x0
    y = r[:, 1] - y0
    gw, gh = int(x.max()) + 1, int(y.max()) + 1
    sizes, inv = _distinct(r[:, 2:4])
    members = [np.flatnonzero(inv == g) for g in range(len(sizes))]
    ei, ej = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for b in range(len(sizes)):
        wb, hb = int(sizes[b][0]), int(sizes[b][1])
        ib = members[b]
        highest = None
        for a in range(b + 1):
            wa, ha = int(sizes[a][0]), int(sizes[a][1])
            ia = members[a]
            d = (min(wa, wb) + min(ha, hb)) // 10
            dw, dh = wa - wb, ha - hb
            u0, u1 = max(-d, dw - d), min(d, dw + d)
            v0, v1 = max(-d, dh - d), min(d, dh + d)
            if u0 > u1 or v0 > v1:
                continue
            if len(ia) * len(ib) <= FEW_PAIRS:
                du = x[ib][None, :] - x[ia][:, None]
                dv = y[ib][None, :] - y[ia][:, None]
                pi, pj = np.nonzero((du >= u0) & (du <= u1) & (dv >= v0) & (dv <= v1))
                ei.append(ia[pi])
                ej.append(ib[pj])
                continue
            if highest is None:
                # Room for quarters that begin left of or above the first box.
                room = (wb + hb) // 10
                grid = np.full((gh + 2 * room, gw + 2 * room), -1, dtype=np.int32)
                grid[y[ib] + room, x[ib] + room] = ib
                highest = _Highest(grid)
            across, down = (u1 - u0 + 1) // 2, (v1 - v0 + 1) // 2
            for u in {u0, u1 - across}:
                for v in {v0, v1 - down}:
                    j = highest.within(y[ia] + v + room, x[ia] + u + room, down + 1, across + 1)
                    ei.append(ia[j >= 0])
                    ej.append(j[j >= 0].astype(np.int64))
    return np.concatenate(ei), np.concatenate(ej)


def _components_sparse(r: np.ndarray) -> np.ndarray:
    """Connected components from the edge list, by min-label propagation."""
    n = len(r)
    ei, ej = _edges(r)
    lab = np.arange(n)
    while True:
        new = lab.copy()
        np.minimum.at(new, ei, lab[ej])
        np.minimum.at(new, ej, lab[ei])
        new = _jump(new)
        if np.array_equal(new, lab):
            return lab
        lab = new


def _components(r: np.ndarray, dense_limit: int = 600) -> np.ndarray:
    """Component labels of candidates under the similarity relation.

    Small inputs use the dense matrix; in larger ones identical boxes are merged first and the
    size-aware sparse search follows.
    """
    if len(r) <= dense_limit:
        return _components_dense(r)
    uniq, inv = _distinct(r)
    return _components_sparse(uniq)[inv]


def group(cands: np.ndarray, min_neighbors: int, cols: int, rows: int):
    """Merge candidates into faces: list of (x, y, w, h, neighbors), sorted.

    Candidates are similar when each edge differs by at most (min width + min
    height)/10; groups are connected components and are kept with more than
    ``min_neighbors`` members, boxed by the rounded mean.  A kept box lying
    inside another kept box grown by 20% per side is dropped when the outer
    group has more than max(3, inner count) members or the inner fewer than 3.
    Boxes are clipped to the frame.  With ``min_neighbors`` 0 every candidate
    is a face of its own.
    """
    r = np.asarray(cands, dtype=np.int64).reshape(-1, 4)
    if min_neighbors <= 0:
        boxes = [(int(a), int(b), int(c), int(d), 1) for a, b, c, d in r]
    else:
        boxes = []
        if len(r):
            labels = _components(r)
            uniq, inv, counts = np.unique(labels, return_inverse=True, return_counts=True)
            sums = np.stack([np.bincount(inv, weights=side) for side in r.T], axis=1)
            large = counts > min_neighbors
            means = np.rint(sums[large] / counts[large, None]).astype(np.int64)
            kept = [(tuple(mean), n) for mean, n in zip(means.tolist(), counts[large].tolist())]
            for i, (b1, n1) in enumerate(kept):
                inside = False
                for j, (b2, n2) in enumerate(kept):
                    if i == j:
                        continue
                    dx, dy = _rnd(b2[2] * 0.2), _rnd(b2[3] * 0.2)
                    if (b1[0] >= b2[0] - dx and b1[1] >= b2[1] - dy
                            and b1[0] + b1[2] <= b2[0] + b2[2] + dx
                            and b1[1] + b1[3] <= b2[1] + b2[3] + dy
                            and (n2 > max(3, n1) or n1 < 3)):
                        inside = True
                        break
                if not inside:
                    boxes.append((*b1, n1))
    faces = []
    for (x, y, w, h, n) in boxes:
        x0, y0 = max(x, 0), max(y, 0)
        x1, y1 = min(x + w, cols), min(y + h, rows)
        if x1 > x0 and y1 > y0:
            faces.append((x0, y0, x1 - x0, y1 - y0, n))
    faces.sort(key=lambda f: (f[0], f[1], f[2], f[3]))
    return faces
