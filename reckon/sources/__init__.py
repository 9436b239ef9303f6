"""Readers for the tables, text files and headerless CSV feeds the jobs consume."""
