"""Spark jobs that turn monthly cab trip files into an hourly zone warehouse and its reports."""

__version__ = "0.1.0"
