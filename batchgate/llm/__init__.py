"""Preparation of training text: cleaning, deduplication, decontamination, scoring and packing.

Each operator takes and returns DataFrames. Nothing outside this subpackage
imports it.
"""
