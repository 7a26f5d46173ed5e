"""Day-over-day quality checks for online retail listing and search snapshots, on Spark."""

__version__ = "0.1.0"
