"""Frames with planted face-like patterns, derived from the ``events`` table.

Each kept event (event_id divisible by 20) becomes a 96×48 BGR frame holding
k = (event_id div 20) mod 3 patterns of 36×36: a bright square with two dark
eye bars and a dark mouth bar.  A small cascade written for this pattern must
find exactly k faces in each frame.
"""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

# A hand-made 20×20 cascade that responds to the planted pattern, in the
# common XML layout (stage 0: eyes darker than the band above them; stage 1:
# bright nose bridge between the eyes, and eyes darker than the cheeks below).
PATTERN_MODEL_XML = """<?xml version="1.0"?>
<opencv_storage><cascade>
  <height>20</height><width>20</width>
  <stages>
    <_><stageThreshold>1</stageThreshold><weakClassifiers>
      <_><internalNodes>0 -1 0 0.125</internalNodes><leafValues>0 1</leafValues></_>
    </weakClassifiers></_>
    <_><stageThreshold>2</stageThreshold><weakClassifiers>
      <_><internalNodes>0 -1 1 0.0625</internalNodes><leafValues>0 1</leafValues></_>
      <_><internalNodes>0 -1 2 0.03125</internalNodes><leafValues>0 1</leafValues></_>
    </weakClassifiers></_>
  </stages>
  <features>
    <_><rects><_>2 9 16 4 1.</_><_>2 5 16 4 -1.</_></rects></_>
    <_><rects><_>8 5 4 4 2.</_><_>3 5 4 4 -1.</_><_>13 5 4 4 -1.</_></rects></_>
    <_><rects><_>6 10 8 3 1.</_><_>6 14 8 3 -1.</_></rects></_>
  </features>
</cascade></opencv_storage>
"""


def planted_frame(event_id: int, user_id: int) -> tuple[np.ndarray, int]:
    x = np.arange(96)[None, :, None]
    y = np.arange(48)[:, None, None]
    c = np.arange(3)[None, None, :]
    k = (event_id // 20) % 3
    u = x % 48 - (4 + user_id % 5)
    v = y - (4 + user_id % 3)
    face = (x // 48 < k) & (u >= 0) & (u <= 35) & (v >= 0) & (v <= 35)
    eyes = (v >= 9) & (v <= 15) & (((u >= 5) & (u <= 13)) | ((u >= 22) & (u <= 30)))
    mouth = (v >= 25) & (v <= 29) & (u >= 11) & (u <= 24)
    base = np.where(~face, 100, np.where(eyes | mouth, 30, 200))
    return (base + (7 * x + 13 * y + event_id) % 16 + 5 * c).astype(np.uint8), k


def planted_frames(events_path: str) -> pd.DataFrame:
    ev = pq.read_table(events_path, columns=["event_id", "ts", "user_id"]).to_pandas()
    ev = ev[ev["event_id"] % 20 == 0].sort_values("event_id")
    rows = []
    for e, ts, u in zip(ev["event_id"], ev["ts"], ev["user_id"]):
        img, k = planted_frame(int(e), int(u))
        rows.append(dict(frame_id=int(e), camera_id=f"cam-{int(u) % 4}",
                         frame_ts=pd.Timestamp(ts).floor("ms"), rows=48, cols=96, type=16,
                         pixels=img.tobytes(), k=k, partition=int(u) % 4, offset=int(e)))
    return pd.DataFrame(rows)
