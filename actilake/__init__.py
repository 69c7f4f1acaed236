"""actilake: activity-recognition data jobs for phone motion-sensor recordings on Spark.

Recordings arrive as ZIP archives of sensor CSVs. The jobs in this package import them into
a wide measurement store, prepare smoothed fixed-length segments, extract spectral and
correlation features, build leakage-free scaled training partitions, train and evaluate
classifiers and label new recordings. Every job is a lazy DataFrame plan; Python runs only
inside Arrow-batched tasks for ZIP decoding and a few array kernels.
"""

from actilake.config import PrepConfig, SplitConfig

__all__ = ["PrepConfig", "SplitConfig"]
