"""Readers and writers for tables, directories, downloads, archives, CSVs, requests and logs."""
