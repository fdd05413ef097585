"""Extract, load, model and monitor daily exchange rates on Apache Spark."""

__version__ = "0.1.0"
