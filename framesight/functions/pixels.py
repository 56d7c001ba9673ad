"""Per-frame pixel kernels (NumPy).

These run inside Arrow-batched UDFs on executors, one frame at a time, with
integer arithmetic so results are exact and reproducible.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

CHANNELS = {0: 1, 16: 3, 24: 4}

# ITU-R BT.601 luma weights in 15-bit fixed point, for blue, green and red.
LUMA_B, LUMA_G, LUMA_R = 3735, 19235, 9798


def as_image(pixels: bytes, rows: int, cols: int, type_: int) -> np.ndarray:
    """View raw bytes as (rows, cols) for gray or (rows, cols, channels)."""
    ch = CHANNELS[type_]
    a = np.frombuffer(pixels, dtype=np.uint8, count=rows * cols * ch)
    return a.reshape(rows, cols) if ch == 1 else a.reshape(rows, cols, ch)


def to_gray(img: np.ndarray) -> np.ndarray:
    """8-bit gray: (3735·B + 19235·G + 9798·R + 16384) >> 15; gray passes through."""
    if img.ndim == 2:
        return img
    b = img[..., 0].astype(np.int32)
    g = img[..., 1].astype(np.int32)
    r = img[..., 2].astype(np.int32)
    return ((LUMA_B * b + LUMA_G * g + LUMA_R * r + 16384) >> 15).astype(np.uint8)


def histogram(gray: np.ndarray) -> np.ndarray:
    return np.bincount(gray.ravel(), minlength=256).astype(np.int64)


def round_half_even_div(num: np.ndarray, den: int) -> np.ndarray:
    """Exact integer num/den rounded half to even (num ≥ 0, den > 0)."""
    q, r = np.divmod(num, den)
    twice = 2 * r
    up = (twice > den) | ((twice == den) & (q % 2 == 1))
    return q + up


def equalizing_levels(hist: np.ndarray) -> np.ndarray | None:
    """New level for each gray level: v → rnd(255·(cdf(v) − c0)/(N − c0)).

    c0 is the count of the darkest level present; None for a constant frame, which stays as it is.
    """
    cdf = np.cumsum(hist)
    n = int(cdf[-1])
    c0 = int(hist[np.flatnonzero(hist)[0]]) if n else 0
    if n == c0:
        return None
    return np.clip(round_half_even_div(255 * (cdf - c0), n - c0), 0, 255).astype(np.uint8)


def equalize(gray: np.ndarray) -> np.ndarray:
    """Histogram equalization (see ``equalizing_levels``)."""
    levels = equalizing_levels(histogram(gray))
    return gray if levels is None else levels[gray]


def _axis_weights(src: int, dst: int):
    """Source indices and 8-bit weights of the bilinear resize along one axis."""
    x = np.arange(dst, dtype=np.int64)
    n = (2 * x + 1) * src - dst
    i0 = n // (2 * dst)
    a = ((n % (2 * dst)) * 256 + dst) // (2 * dst)
    i1 = np.minimum(i0 + 1, src - 1)
    return i0, i1, a


def _blend(gray: np.ndarray, rows, cols) -> np.ndarray:
    y0, y1, ay = rows
    x0, x1, ax = (v.astype(np.int32) for v in cols)
    ay = ay.astype(np.int32)[:, None]
    g = gray.astype(np.int32)
    g = g.take(y0, axis=-2) * (256 - ay) + g.take(y1, axis=-2) * ay
    return ((g.take(x0, axis=-1) * (256 - ax) + g.take(x1, axis=-1) * ax + 32768) >> 16).astype(np.uint8)


def resize(gray: np.ndarray, w: int, h: int) -> np.ndarray:
    """Integer bilinear resize to w × h with 8-bit weights per axis, of one picture or a stack of them."""
    H, W = gray.shape[-2:]
    if w == W and h == H:
        return gray
    return _blend(gray, _axis_weights(H, h), _axis_weights(W, w))


def resize_part(part: np.ndarray, top: int, left: int, reach: int, shape: tuple[int, int], w: int, h: int):
    """What ``resize`` makes of a part of a picture of ``shape``: (first row, first column, pixels).

    ``part`` lies at ``top`` and ``left`` and holds one more row and column than the ``reach`` it stands
    for, where the picture has them.  Parts that cover a picture side by side give each pixel once.
    """
    first, axes = [], []
    for start, src, dst in ((top, shape[0], h), (left, shape[1], w)):
        i0, i1, a = _axis_weights(src, dst)
        low, high = np.searchsorted(i0, (start, start + reach))
        first.append(int(low))
        axes.append((i0[low:high] - start, i1[low:high] - start, a[low:high]))
    return *first, _blend(part, *axes)


def integral(img: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Summed-area table with a zero first row and column, of one picture or a stack of them."""
    ii = np.zeros((*img.shape[:-2], img.shape[-2] + 1, img.shape[-1] + 1), dtype=dtype)
    inner = ii[..., 1:, 1:]
    np.cumsum(img, axis=-2, dtype=dtype, out=inner)
    np.cumsum(inner, axis=-1, out=inner)
    return ii


def ellipse_ring_mask(rows: int, cols: int, x: int, y: int, w: int, h: int) -> np.ndarray:
    """Pixels of the 4-pixel-thick outline drawn around a face box.

    With a = w div 2, b = h div 2 and (dx, dy) the offset from (x + a, y + b),
    in(p, q) means dx²·q² + dy²·p² ≤ p²·q²; the ring is in(a+2, b+2) and not
    in(a−2, b−2).
    """
    a, b = w // 2, h // 2
    cx, cy = x + a, y + b
    ys = np.arange(max(0, cy - b - 3), min(rows, cy + b + 4), dtype=np.int64)
    xs = np.arange(max(0, cx - a - 3), min(cols, cx + a + 4), dtype=np.int64)
    mask = np.zeros((rows, cols), dtype=bool)
    if len(xs) == 0 or len(ys) == 0:
        return mask
    dx = (xs - cx)[None, :]
    dy = (ys - cy)[:, None]

    def inside(p: int, q: int) -> np.ndarray:
        return dx * dx * q * q + dy * dy * p * p <= p * p * q * q

    mask[np.ix_(ys, xs)] = inside(a + 2, b + 2) & ~inside(a - 2, b - 2)
    return mask


def annotate(img: np.ndarray, faces) -> np.ndarray:
    """Paint a magenta outline (B=255, G=0, R=255; 255 on gray) around each face.

    Alpha bytes are kept; all other bytes are unchanged.
    """
    out = img.copy()
    rows, cols = img.shape[:2]
    for (x, y, w, h) in faces:
        m = ellipse_ring_mask(rows, cols, int(x), int(y), int(w), int(h))
        if out.ndim == 2:
            out[m] = 255
        else:
            out[m, 0] = 255
            out[m, 1] = 0
            out[m, 2] = 255
    return out


def blacken(img: np.ndarray, faces) -> np.ndarray:
    """Set all gray or colour bytes inside the face boxes to 0; alpha bytes are kept."""
    out = img.copy()
    for (x, y, w, h) in faces:
        box = out[y:y + h, x:x + w]
        (box if out.ndim == 2 else box[..., :3])[:] = 0
    return out


def crop(gray: np.ndarray, x: int, y: int, w: int, h: int) -> bytes:
    return np.ascontiguousarray(gray[y:y + h, x:x + w]).tobytes()


def _png_chunk(tag: bytes, data: bytes) -> bytes:
    return (struct.pack(">I", len(data)) + tag + data
            + struct.pack(">I", zlib.crc32(tag + data) & 0xFFFFFFFF))


def encode_png(pixels: bytes, rows: int, cols: int, type_: int, level: int = 6) -> bytes:
    """PNG bytes of a frame: gray stays gray, BGR becomes RGB, BGRA becomes RGBA."""
    img = as_image(pixels, rows, cols, type_)
    if img.ndim == 2:
        color, body = 0, img
    elif img.shape[2] == 3:
        color, body = 2, img[..., ::-1]
    else:
        color, body = 6, img[..., [2, 1, 0, 3]]
    body = np.ascontiguousarray(body).reshape(rows, -1)
    raw = np.zeros((rows, body.shape[1] + 1), dtype=np.uint8)
    raw[:, 1:] = body
    ihdr = struct.pack(">IIBBBBB", cols, rows, 8, color, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + _png_chunk(b"IHDR", ihdr)
            + _png_chunk(b"IDAT", zlib.compress(raw.tobytes(), level))
            + _png_chunk(b"IEND", b""))


def decode_png(data: bytes):
    """(pixels in B,G,R(,A) order, rows, cols, type) of a PNG written by ``encode_png``.

    Handles 8-bit gray, RGB and RGBA with any of the five row filters.
    """
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    pos, idat = 8, b""
    cols = rows = color = None
    while pos < len(data):
        (n,) = struct.unpack(">I", data[pos:pos + 4])
        tag = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + n]
        if tag == b"IHDR":
            cols, rows, depth, color = struct.unpack(">IIBB", body[:10])
            assert depth == 8
        elif tag == b"IDAT":
            idat += body
        pos += 12 + n
    ch = {0: 1, 2: 3, 6: 4}[color]
    raw = np.frombuffer(zlib.decompress(idat), dtype=np.uint8).reshape(rows, cols * ch + 1)
    out = np.zeros((rows, cols * ch), dtype=np.int32)
    for r in range(rows):
        f, line = raw[r, 0], raw[r, 1:].astype(np.int32)
        prev = out[r - 1] if r else np.zeros(cols * ch, dtype=np.int32)
        if f == 0:
            out[r] = line
        elif f == 2:
            out[r] = (line + prev) & 255
        else:
            cur = np.zeros(cols * ch, dtype=np.int32)
            for i in range(cols * ch):
                left = cur[i - ch] if i >= ch else 0
                up = prev[i]
                ul = prev[i - ch] if i >= ch else 0
                if f == 1:
                    pred = left
                elif f == 3:
                    pred = (left + up) // 2
                else:
                    p = left + up - ul
                    pa, pb, pc = abs(p - left), abs(p - up), abs(p - ul)
                    pred = left if pa <= pb and pa <= pc else (up if pb <= pc else ul)
                cur[i] = (line[i] + pred) & 255
            out[r] = cur
    img = out.astype(np.uint8).reshape(rows, cols, ch) if ch > 1 else out.astype(np.uint8)
    if ch == 3:
        img = img[..., ::-1]
    elif ch == 4:
        img = img[..., [2, 1, 0, 3]]
    return np.ascontiguousarray(img).tobytes(), rows, cols, {1: 0, 3: 16, 4: 24}[ch]
