"""Readers and writers for stored tables, CSV and JSON files, workbook grids, downloads and web pages."""
