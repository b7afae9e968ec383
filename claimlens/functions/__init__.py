"""Column expressions and types: UTC days, code lists, comment templates,
declared types and nested claim documents."""
