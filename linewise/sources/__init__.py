"""Readers (Parquet line tables, raw text files, typed delimited, header-CSV and fixed-width
feeds) and writers (key/value text, lines, Parquet, results that grow by parts)."""
