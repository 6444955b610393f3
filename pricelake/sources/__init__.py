"""Readers and writers: delivered tables, TSV text, the bronze/silver/gold lake."""
