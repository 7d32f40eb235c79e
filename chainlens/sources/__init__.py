"""Readers for raw logs, header responses, fact tables and JSON-RPC nodes."""
