"""Wages, food prices and GDP over time, computed with Spark."""
