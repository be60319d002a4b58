"""Supply-chain cleaning, star-schema loading and reporting on Apache Spark."""

__version__ = "0.1.0"
