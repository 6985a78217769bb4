"""riskline: binary risk prediction on Spark.

Cleaning, splitting, fitted preprocessing, classifiers, calibration (decision
thresholds, conformal bands, novelty detection), evaluation, profiling, prediction
logs and monitoring, all expressed as DataFrame jobs over labelled tables that are
described by task and field specs.
"""

__version__ = "0.1.0"
