"""Runnable jobs: each takes a Spark session and a folder of input tables.

Parameters default to the deployment the tables describe (its stable token,
wrapped token and pool); every job accepts overrides.
"""
