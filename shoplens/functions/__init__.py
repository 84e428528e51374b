"""Column expressions: delimited fields, strict numbers, first tokens and JSON checks."""
