"""Rail punctuality, passenger complaints and rainfall, loaded and analysed with Apache Spark."""

__version__ = "0.1.0"
