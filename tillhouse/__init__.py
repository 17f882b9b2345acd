"""Tillhouse: a retail data platform built on PySpark.

It ingests customers, products and purchases, cleans them through RAW, STAGE and curated layers,
applies order and account changes as set-based jobs, and maintains batch and streaming sales reports.
"""

__version__ = "0.1.0"
