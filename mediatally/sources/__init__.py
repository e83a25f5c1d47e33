"""Readers and writers for tables, warehouses, various file formats, stored tables and reports."""
