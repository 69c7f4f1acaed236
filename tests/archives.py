"""Generated recording archives for tests (made up for the tests, including the broken ones)."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime, timezone

import numpy as np

META_HEADER = "version,device name,recording epoch time,recording time,recording timezone,platform,appVersion,device id"


def sensor_csv(t, cols: dict) -> str:
    names = ["time", "seconds_elapsed"] + list(cols)
    lines = [",".join(names)]
    for i, ti in enumerate(t):
        vals = [str(int(ti)), f"{(ti - t[0]) / 1e9:.4f}"] + [repr(float(cols[c][i])) for c in cols]
        lines.append(",".join(vals))
    return "\n".join(lines) + "\n"


def archive(seconds: float = 2.0, platform: str = "iOS", device: str = "Phone A", version: str = "1.20",
            rec_time: str = "2026-02-02_00-00-00", drop=(), short=None, no_qw=False, empty=False,
            shift=False, no_meta=False, repeat: int | None = None, value: float | None = None, start_ns: int = 1_770_000_000_000_000_000) -> bytes:
    n = 0 if empty else int(seconds * 100) + 1
    t = start_ns + np.arange(n, dtype=np.int64) * 10_000_000
    if repeat:
        t[repeat] = t[repeat - 1]
    members = {}
    for sensor in ("Accelerometer", "Gyroscope", "Gravity"):
        tt = t[:-1] if short == sensor else t
        tt = tt.copy()
        if shift and sensor == "Gravity" and len(tt) > 3:
            tt[3] += 1
        base = {a: (np.full(len(tt), value) if value is not None else np.sin(np.arange(len(tt)) / 10 + k))
                for k, a in enumerate(("z", "y", "x"))}
        members[sensor] = sensor_csv(tt, base)
    axes = ["qz", "qy", "qx", "qw", "roll", "pitch", "yaw"]
    if no_qw:
        axes.remove("qw")
    members["Orientation"] = sensor_csv(t, {a: (np.full(n, value) if value is not None else np.cos(np.arange(n) / 9 + k))
                                            for k, a in enumerate(axes)})
    if not no_meta:
        members["Metadata"] = (META_HEADER + "\n" + f"3,{device},1770000000000,{rec_time},UTC,{platform},{version},id-123\n")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            if name not in drop:
                zf.writestr(f"{name}.csv", text)
    return buf.getvalue()


def files_frame(spark, entries: list[tuple[str, bytes, str]]):
    rows = [(p, datetime.fromisoformat(m).replace(tzinfo=timezone.utc), len(c), bytearray(c)) for p, c, m in entries]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
