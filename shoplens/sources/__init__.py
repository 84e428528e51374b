"""Readers and writers for the formats the jobs consume and produce, SQL over named
DataFrames, and filesystem checks for multi-part saves."""
