"""Readers and batch writers: tables, topics, brokers, text files and databases."""
