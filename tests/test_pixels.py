"""Per-frame kernels against hand-worked vectors and properties."""

import numpy as np
from hypothesis import given, settings, strategies as st

from framesight.functions import cascade as C
from framesight.functions import pixels as P


def test_grayscale_vectors():
    bgr = np.array([[[255, 0, 0], [0, 255, 0], [0, 0, 255], [255, 255, 255]]], dtype=np.uint8)
    assert P.to_gray(bgr).tolist() == [[29, 150, 76, 255]]
    assert P.to_gray(np.array([[[10, 20, 30, 40]]], dtype=np.uint8)).tolist() == [[22]]
    g = np.array([[10, 20], [20, 30]], dtype=np.uint8)
    assert P.to_gray(g) is g


def test_equalize_vectors():
    assert P.equalize(np.array([[10, 20, 20, 30]], dtype=np.uint8)).tolist() == [[0, 170, 170, 255]]
    assert P.equalize(np.array([[7, 7, 7, 7]], dtype=np.uint8)).tolist() == [[7, 7, 7, 7]]
    ties = P.equalize(np.arange(7, dtype=np.uint8)[None])
    assert ties.tolist() == [[0, 42, 85, 128, 170, 212, 255]]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 255), min_size=1, max_size=200))
def test_equalize_keeps_level_order(values):
    g = np.array(values, dtype=np.uint8)[None]
    e = P.equalize(g)[0]
    order = np.argsort(g[0], kind="stable")
    assert np.all(np.diff(e[order].astype(int)) >= 0)
    if len(set(values)) > 1:
        assert e.min() == 0 and e.max() == 255
    else:
        assert np.array_equal(e, g[0])


def test_resize_identity_and_constant():
    g = np.arange(48 * 64, dtype=np.int64).reshape(48, 64).astype(np.uint8)
    assert np.array_equal(P.resize(g, 64, 48), g)
    c = np.full((30, 40), 77, dtype=np.uint8)
    assert np.all(P.resize(c, 17, 13) == 77)


def test_grouping_vectors():
    r = np.array([[10, 10, 30, 30], [12, 10, 30, 30], [14, 13, 30, 30]])
    assert C.group(r, 2, 200, 200) == [(12, 11, 30, 30, 3)]
    assert C.group(r[:2], 2, 200, 200) == []
    chain = np.array([[0, 0, 30, 30], [6, 0, 30, 30], [12, 0, 30, 30]])
    assert C.group(chain, 2, 200, 200) == [(6, 0, 30, 30, 3)]
    nested = np.array([[0, 0, 90, 90]] * 5 + [[30, 30, 30, 30]] * 3)
    assert C.group(nested, 2, 200, 200) == [(0, 0, 90, 90, 5)]


def test_grouping_clips_and_sorts():
    r = np.array([[50, 5, 30, 30]] * 3 + [[-4, -2, 30, 30]] * 3)
    faces = C.group(r, 2, 64, 48)
    assert faces == [(0, 0, 26, 28, 3), (50, 5, 14, 30, 3)]
    raw = C.group(np.array([[5, 5, 30, 30], [1, 1, 30, 30]]), 0, 64, 48)
    assert [f[:4] for f in raw] == [(1, 1, 30, 30), (5, 5, 30, 30)]


def test_contrast_test_rejects_constant_frame():
    model = C.Cascade(20, 20, ((-1.0, (C.Stump(((2, 2, 4, 4, 1.0),), 0.0, 0.0, 0.0),)),))
    flat = np.full((48, 64), 100, dtype=np.uint8)
    assert len(C.scan(flat, model, 1.1, (20, 20))) == 0
    noisy = (np.arange(48 * 64).reshape(48, 64) * 37 % 251).astype(np.uint8)
    assert len(C.scan(noisy, model, 1.1, (20, 20))) > 0


def test_ellipse_ring():
    m = P.ellipse_ring_mask(60, 60, 10, 20, 31, 40)
    a, b = 15, 20
    cx, cy = 25, 40
    ys, xs = np.nonzero(m)
    dx, dy = xs - cx, ys - cy
    assert np.all(dx * dx * (b + 2) ** 2 + dy * dy * (a + 2) ** 2 <= (a + 2) ** 2 * (b + 2) ** 2)
    assert np.all(dx * dx * (b - 2) ** 2 + dy * dy * (a - 2) ** 2 > (a - 2) ** 2 * (b - 2) ** 2)
    assert not m[cy, cx]
    assert m[cy, cx - a] and m[cy - b, cx]


def test_annotate_keeps_alpha_and_paints_magenta():
    img = np.full((40, 40, 4), 9, dtype=np.uint8)
    out = P.annotate(img, [(5, 5, 30, 30)])
    painted = np.any(out != img, axis=2)
    assert painted.any()
    assert np.all(out[painted][:, :3] == [255, 0, 255])
    assert np.all(out[..., 3] == 9)
    gray = P.annotate(np.zeros((40, 40), dtype=np.uint8), [(5, 5, 30, 30)])
    assert set(np.unique(gray)) == {0, 255}


@settings(max_examples=25, deadline=None)
@given(st.sampled_from([0, 16, 24]), st.integers(1, 9), st.integers(1, 9), st.data())
def test_png_round_trip(type_, rows, cols, data):
    n = rows * cols * P.CHANNELS[type_]
    px = bytes(data.draw(st.lists(st.integers(0, 255), min_size=n, max_size=n)))
    back, r, c, t = P.decode_png(P.encode_png(px, rows, cols, type_))
    assert (back, r, c, t) == (px, rows, cols, type_)
