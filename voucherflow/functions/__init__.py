"""Column expressions for parsing and formatting names, payloads, responses, paths and documents."""
