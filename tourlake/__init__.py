"""Tourlake: load, model, audit and report golf tournament results on Spark."""

__version__ = "0.1.0"
