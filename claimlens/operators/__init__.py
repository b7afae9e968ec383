"""Operators: the audit's stages, connected components, approximate aggregates,
JSON schema inference and the risk model, each a function of DataFrames."""
