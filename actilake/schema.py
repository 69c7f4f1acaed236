"""Column names, label codes and table schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 signal channels in tensor order: three-axis accelerometer, gyroscope and gravity
# (z, y, x), then the seven orientation values.
CHANNELS: tuple[str, ...] = (
    "accelerometer_z", "accelerometer_y", "accelerometer_x",
    "gyroscope_z", "gyroscope_y", "gyroscope_x",
    "gravity_z", "gravity_y", "gravity_x",
    "orientation_yaw", "orientation_qx", "orientation_qz",
    "orientation_roll", "orientation_qw", "orientation_qy", "orientation_pitch",
)

# The twelve channels a flat CSV export carries (orientation z, y, x hold yaw, qx, qz).
FLAT_CHANNELS: tuple[str, ...] = CHANNELS[:12]

# Tags stored on every sample besides the session key.
TAGS: tuple[str, ...] = (
    "label", "measurement_group", "device_name", "platform",
    "app_version", "recording_time", "device_id",
)

# Fixed class ids of the five activities (not frequency ordered).
LABELS: tuple[str, ...] = ("walking", "running", "sitting", "standing", "climbing")

# Sensor CSV members of a recording archive and the value columns each must hold.
SENSOR_AXES: dict[str, tuple[str, ...]] = {
    "Accelerometer": ("z", "y", "x"),
    "Gyroscope": ("z", "y", "x"),
    "Gravity": ("z", "y", "x"),
    "Orientation": ("yaw", "qx", "qz", "roll", "qw", "qy", "pitch"),
}
SENSORS: tuple[str, ...] = tuple(SENSOR_AXES)
AXIS_COLUMNS: tuple[str, ...] = ("z", "y", "x", "yaw", "qx", "qz", "roll", "qw", "qy", "pitch")

# Channels whose sign Android phones report inverted relative to iOS.
ANDROID_FLIPPED: tuple[str, ...] = (
    "accelerometer_z", "accelerometer_y", "accelerometer_x",
    "gravity_z", "gravity_y", "gravity_x",
    "orientation_yaw", "orientation_pitch",
)

STORE_SCHEMA = T.StructType(
    [T.StructField("file_hash", T.StringType()), T.StructField("time_ns", T.LongType())]
    + [T.StructField(t, T.StringType()) for t in TAGS]
    + [T.StructField(c, T.DoubleType()) for c in CHANNELS]
)

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("file_hash", T.StringType()), T.StructField("source_path", T.StringType())]
    + [T.StructField(t, T.StringType()) for t in TAGS]
    + [T.StructField("ingest_batch", T.LongType()), T.StructField("imported_at", T.TimestampType())]
)

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])
