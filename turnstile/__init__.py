"""Membership, payment and booking analytics on Spark.

Reports, validated bulk writes and data-quality audits for gyms and studios,
expressed as DataFrame plans over Parquet tables.
"""

from turnstile.model import AS_OF, Tables, WriteResult

__all__ = ["AS_OF", "Tables", "WriteResult"]
