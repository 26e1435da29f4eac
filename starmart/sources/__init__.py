"""Readers and writers: the ERP export, warehouse folders and CSV files."""
