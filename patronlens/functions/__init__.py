"""Column-level rules: text tokens, XML fields, dates and purchase typing."""
